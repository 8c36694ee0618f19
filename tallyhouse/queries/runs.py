"""Audit log queries and reports on job runs and steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.audit import apply_run_reports, job_log
from tallyhouse.reports import runs
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.tables import FIRST_LOAD
from tallyhouse.warehouse import Warehouse

VALID_TIMINGS_SQL = (
    "(SELECT * FROM step_timings WHERE seconds >= 0 AND isfinite(seconds))"
)
ELAPSED_TIME_SQL = (
    "(TIME '00:00:00' + to_seconds(floor(fmod(seconds, 86400))))::VARCHAR"
)
_RUNS_SQL = "(SELECT DISTINCT * FROM job_runs)"
_RUN_WINDOW_SQL = "(PARTITION BY job_id ORDER BY finished_at, run_id)"


def _json_string_sql(expr: str) -> str:
    escaped = "if(c < ' ', lower(to_json(c)::VARCHAR), to_json(c)::VARCHAR)[2:-2]"
    return (
        f"""'"' || array_to_string([{escaped} FOR c IN split({expr}, '')], '') || '"'"""
    )


_ERROR_STATUS_SQL = f"""'{{"error": ' || {_json_string_sql("error_text")} || '}}'"""

RUN_STATUS_SQL = f"""
SELECT run_id, count(*)::INT AS steps,
    '{{' || string_agg(entry, ', ' ORDER BY step_no, timing_id) || '}}' AS etl_status
FROM (
    SELECT *, {_json_string_sql("step")} || ': "' || {ELAPSED_TIME_SQL} || '"' AS entry FROM {VALID_TIMINGS_SQL}
    QUALIFY timing_id = max(timing_id) OVER (PARTITION BY run_id, step)
) GROUP BY run_id"""


def run_status_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each run's step timings as a JSON status string."""
    return runs.status_json(read_dataset(spark, data_dir, "step_timings"))


ERROR_EVENTS_SQL = f"""
SELECT run_id, finished_at, job_id, command, 0::BIGINT AS rows_count, error_text AS errore,
    {_ERROR_STATUS_SQL} AS etl_status
FROM {_RUNS_SQL} WHERE error_text IS NOT NULL"""


def run_error_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log row for each failed run."""
    return runs.error_events(read_dataset(spark, data_dir, "job_runs"))


LATEST_RUNS_SQL = f"""
SELECT job_id, run_id, finished_at, command,
    if(error_text IS NULL, coalesce(rows_count, 0), 0) AS rows_count,
    coalesce(error_text, ' ') AS errore
FROM {_RUNS_SQL}
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY finished_at DESC, run_id DESC) = 1"""

UPSERTED_LOG_SQL = f"""
SELECT * FROM job_log WHERE job_id NOT IN (SELECT job_id FROM job_runs)
UNION ALL
SELECT job_id, command, rows_count, errore,
    if(error_text IS NULL, coalesce(etl_status, '{{}}'), {_ERROR_STATUS_SQL})
FROM ({LATEST_RUNS_SQL}) JOIN (SELECT run_id, error_text FROM {_RUNS_SQL}) USING (run_id)
LEFT JOIN ({RUN_STATUS_SQL}) USING (run_id)
LEFT JOIN (SELECT job_id FROM job_log) USING (job_id)"""


def run_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each job's latest reported run into the audit log and return the log."""
    log = job_log(Warehouse.temporary(spark))
    log.changes.append(read_dataset(spark, data_dir, "job_log"), FIRST_LOAD)
    report_dfs = (
        read_dataset(spark, data_dir, name) for name in ("job_runs", "step_timings")
    )
    apply_run_reports(log, *report_dfs)
    return log.read()


LOGGED_STEP_TIMES_SQL = """
WITH entries AS (
    SELECT log_row, job_id, command, entry.key AS step, entry.value ->> '$' AS clock
    FROM (SELECT *, row_number() OVER () AS log_row FROM job_log),
        json_each(if(try(json_type(etl_status)) = 'OBJECT', etl_status, '{}')) entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY log_row, entry.key)
)
SELECT job_id, command, step, epoch(clock::TIME)::INT AS seconds,
    clock = max(clock) OVER (PARTITION BY log_row) AS slowest
FROM entries
WHERE step != 'error' AND regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"""


def logged_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse step durations from the audit log and flag each job's slowest step."""
    return runs.logged_step_times(read_dataset(spark, data_dir, "job_log"))


STEP_TIME_PROFILE_SQL = f"""
SELECT step, count(*) AS attempts, count(DISTINCT run_id) AS runs, avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(seconds) AS max_seconds
FROM {VALID_TIMINGS_SQL} GROUP BY step"""


def step_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for each step across all runs."""
    return runs.step_time_profile(read_dataset(spark, data_dir, "step_timings"))


ROWS_ADDED_PER_RUN_SQL = f"""
SELECT run_id, job_id, finished_at, rows_count,
    rows_count - lag(rows_count) OVER {_RUN_WINDOW_SQL} AS rows_added
FROM {_RUNS_SQL} WHERE error_text IS NULL AND rows_count IS NOT NULL"""


def rows_added_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the number of rows added by each run from the reported cumulative row counts."""
    return runs.rows_added_per_run(read_dataset(spark, data_dir, "job_runs"))


FAILURE_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER {_RUN_WINDOW_SQL} AS n FROM {_RUNS_SQL}
), streaks AS (
    SELECT *, n - max(if(error_text IS NULL, n, 0)) OVER (PARTITION BY job_id ORDER BY n) AS streak
    FROM numbered
)
SELECT job_id, coalesce(any_value(logged), false) AS logged, count(n) AS runs,
    count(error_text) AS failures, coalesce(arg_max(streak, n), 0) AS current_streak,
    coalesce(max(streak), 0) AS longest_streak,
    max(finished_at) FILTER (error_text IS NULL) AS last_success_at
FROM streaks FULL JOIN (SELECT DISTINCT job_id, true AS logged FROM job_log) USING (job_id)
GROUP BY job_id"""


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's current and longest streaks of consecutive failures."""
    return runs.failure_streaks(
        *(read_dataset(spark, data_dir, name) for name in ("job_runs", "job_log"))
    )
