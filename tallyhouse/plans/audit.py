"""Audit log with one row per job, recording the step durations or error of its latest run."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.reports.runs import NO_ERROR, latest_runs, build_log_rows
from tallyhouse.schemas import JOB_LOG
from tallyhouse.sources.tables import UpsertTable
from tallyhouse.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """Job metadata for the audit log. ``steps`` sets the order in which durations are listed."""

    job_id: int
    command: str
    steps: Sequence[str]


@dataclass
class Run:
    """Metrics collected during a job run."""

    job: Job
    rows_count: int = 0
    seconds: dict[str, float] = field(default_factory=dict)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        start_time = time.monotonic()
        yield
        self.seconds[name] = time.monotonic() - start_time
        logger.info("%s: %s took %.1f s", self.job.command, name, self.seconds[name])

    def step_times(self) -> dict[str, str]:
        completed = [name for name in self.job.steps if name in self.seconds]
        return {
            name: time.strftime("%H:%M:%S", time.gmtime(self.seconds[name]))
            for name in completed
        }


def job_log(warehouse: Warehouse) -> UpsertTable:
    """Return the job log table, creating it if it does not exist."""
    log = warehouse.table(UpsertTable, warehouse.audit, "logs", key=["job_id"])
    log.create(JOB_LOG)
    return log


def get_job_log_entry(log: UpsertTable, job_id: int) -> DataFrame:
    """Return the log row for a job, or an empty DataFrame if the job has never run."""
    return log.read().filter(col("job_id") == job_id)


def apply_run_reports(log: UpsertTable, runs: DataFrame, timings: DataFrame) -> None:
    """Upsert each job's latest reported run into the log.

    Rows are never deleted: if a pre-existing log has duplicate rows for a job, all of them are
    overwritten.
    """
    row_counts = log.read().groupBy("job_id").count()
    latest = build_log_rows(latest_runs(runs), timings).join(
        row_counts, "job_id", "left"
    )
    replicated = latest.selectExpr("*", "explode(sequence(1, coalesce(count, 1)))")
    log.upsert(replicated.select(*JOB_LOG.names))


@contextmanager
def logged_run(warehouse: Warehouse, job: Job) -> Iterator[Run]:
    """Log the block as a run of ``job``. On failure, log the error and re-raise it."""
    log, run = job_log(warehouse), Run(job)
    try:
        yield run
    except BaseException as error:
        message = str(error) or type(error).__name__
        try:
            _record(log, job, 0, message, {"error": message})
        except Exception:
            logger.exception("could not log the failure of %s", job.command)
        raise
    _record(log, job, run.rows_count, NO_ERROR, run.step_times())


def _record(
    log: UpsertTable, job: Job, row_count: int, error: str, status: dict[str, str]
) -> None:
    values = (
        job.job_id,
        job.command,
        row_count,
        error,
        json.dumps(status, ensure_ascii=False),
    )
    columns = (lit(v).cast(f.value_type).alias(f.name) for f, v in zip(JOB_LOG, values))
    log.upsert(log.spark.range(1, numPartitions=1).select(*columns))
