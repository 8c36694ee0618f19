"""The audit log, on runs that are made up for the tests."""

from datetime import datetime

import pytest

from tallyhouse.plans.audit import Job, apply_run_reports, job_log, logged_run
from tallyhouse.session import run_concurrently
from tests.comparison import collect_sorted
from tests.samples import make_df


def test_reported_runs_overwrite_or_add_and_can_be_applied_again(spark, warehouse):
    def stored(job_id: int) -> dict:
        return {"job_id": job_id, "command": "old", "rows_count": 1}

    def run(run_id: int, job_id: int, day: int, **outcome) -> dict:
        when = datetime(2025, 6, day)
        return {
            "run_id": run_id,
            "job_id": job_id,
            "command": "new",
            "finished_at": when,
            **outcome,
        }

    log = job_log(warehouse)
    log.upsert(make_df(spark, "job_log", map(stored, [1, 1, 2, 2])))
    runs = [
        run(7, 1, 2, rows_count=5),
        run(8, 1, 1),
        run(9, 3, 1, rows_count=5, error_text=""),
    ]
    timings = [
        {"timing_id": 1, "run_id": 7, "step_no": 1, "step": "шаг", "seconds": 3661.9}
    ]

    for _ in range(2):
        apply_run_reports(
            log,
            make_df(spark, "job_runs", runs),
            make_df(spark, "step_timings", timings),
        )
        assert collect_sorted(log.read()) == [
            *[(1, "new", 5, " ", '{"шаг": "01:01:01"}')] * 2,
            *[(2, "old", 1, None, None)] * 2,
            (3, "new", 0, "", '{"error": ""}'),
        ]


def test_jobs_that_end_at_the_same_time_are_all_logged(spark, warehouse):
    def finish(job_id: int) -> None:
        with logged_run(warehouse, Job(job_id, "job", ["first", "second"])) as run:
            run.rows_count, run.seconds = job_id, {"second": 86401, "first": 0.9}

    log = job_log(warehouse)
    run_concurrently(
        spark, *(lambda job_id=job_id: finish(job_id) for job_id in range(4))
    )
    status = '{"first": "00:00:00", "second": "00:00:01"}'
    assert collect_sorted(log.read()) == [
        (job_id, "job", job_id, " ", status) for job_id in range(4)
    ]


def test_an_interrupted_job_is_logged_as_failed(warehouse):
    with pytest.raises(KeyboardInterrupt), logged_run(warehouse, Job(5, "job", [])):
        raise KeyboardInterrupt
    assert collect_sorted(job_log(warehouse).read(), "job_id", "errore") == [
        (5, "KeyboardInterrupt")
    ]
