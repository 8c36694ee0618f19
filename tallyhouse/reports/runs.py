"""Job monitoring reports built from run reports, step timings and the audit log.

The data is skewed toward a few jobs and steps, so order-dependent calculations use ``number_rows``
over the whole table instead of a window partitioned by job or step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, when

from tallyhouse.functions.dates import format_duration
from tallyhouse.functions.sql_text import literal
from tallyhouse.functions.text import parse_json_entries, to_json_string
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.operators.numbering import number_rows

# Sentinel written to the log's error column for a successful run.
NO_ERROR = " "

_RUN_ORDER = ["finished_at", "run_id"]
_ELAPSED_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return each job's latest run by finish time, regardless of arrival order."""
    return last_per_key(runs, ["job_id"], _RUN_ORDER)


def with_run_outcomes(runs: DataFrame) -> DataFrame:
    """Add the log's ``rows_count`` and ``errore``. Any error text, even empty, means failure."""
    return runs.withColumns(
        {
            "rows_count": expr("IF(error_text IS NULL, coalesce(rows_count, 0), 0)"),
            "errore": expr(f"coalesce(error_text, {literal(NO_ERROR)})"),
        }
    )


def filter_valid_timings(timings: DataFrame) -> DataFrame:
    """Keep finite, non-negative durations. Spark orders NaN above infinity, so it is dropped."""
    return timings.filter("seconds >= 0 AND seconds < double('inf')")


def status_json(timings: DataFrame) -> DataFrame:
    """Serialize each run's step durations as JSON in step order, keeping the latest attempts."""
    steps = last_per_key(
        filter_valid_timings(timings), ["run_id", "step"], ["timing_id"]
    )
    entry = format_string(
        '%s: "%s"', to_json_string("step"), format_duration("seconds")
    )
    sorted_entries = "sort_array(collect_list(struct(step_no, timing_id, entry))).entry"
    return (
        steps.withColumn("entry", entry)
        .groupBy("run_id")
        .agg(
            expr("int(count(*)) AS steps"),
            expr(
                f"concat('{{', array_join({sorted_entries}, ', '), '}}') AS etl_status"
            ),
        )
    )


def error_events(runs: DataFrame) -> DataFrame:
    """Build a log row for each failed run."""
    failed_runs = with_run_outcomes(runs.filter("error_text IS NOT NULL").distinct())
    return failed_runs.select(
        "run_id", "finished_at", "job_id", "command", "rows_count", "errore"
    ).withColumn("etl_status", _error_status_json())


def build_log_rows(runs: DataFrame, timings: DataFrame) -> DataFrame:
    """Build a log row per run with its step durations or error. ``runs`` must be deduplicated."""
    run_timings = lookup(timings, runs.select("run_id"), ["run_id"], "left_semi")
    is_failed = F.col("error_text").isNotNull()
    status = when(is_failed, _error_status_json()).otherwise(
        expr("coalesce(etl_status, '{}')")
    )
    log_rows = with_run_outcomes(runs).join(status_json(run_timings), "run_id", "left")
    return log_rows.withColumn("etl_status", status)


def logged_step_times(job_log: DataFrame) -> DataFrame:
    """Parse step durations from each log row's status and flag that row's slowest steps.

    A status that is not a single valid JSON object yields no rows. Duplicate keys resolve to their
    last value.
    """
    sorted_entries = "sort_array(transform(entries, (each, i) -> struct(each.key, i AS i, each.value)))"
    timing_entries = f"""filter(entries, (each, i) -> each.key != 'error' AND each.value RLIKE r'{_ELAPSED_TIME_PATTERN}'
        AND each.key IS DISTINCT FROM get(entries, i + 1).key)"""
    seconds = "aggregate(split(each.value, ':'), 0, (so_far, part) -> so_far * 60 + int(part))"
    steps = f"transform({timing_entries}, each -> struct(each.key AS step, {seconds} AS seconds))"
    # Use inline_outer: with inline, Spark infers a non-empty filter that reparses the status for
    # every entry.
    return (
        job_log.select(
            "job_id", "command", parse_json_entries("etl_status").alias("entries")
        )
        .selectExpr("job_id", "command", f"{sorted_entries} AS entries")
        .selectExpr("job_id", "command", f"{steps} AS steps")
        .selectExpr("*", "array_max(steps.seconds) AS longest")
        .selectExpr("job_id", "command", "longest", "inline_outer(steps)")
        .filter("step IS NOT NULL")
        .selectExpr(
            "job_id", "command", "step", "seconds", "seconds = longest AS slowest"
        )
    )


def step_time_profile(timings: DataFrame) -> DataFrame:
    """Return each step's attempts, runs, mean and max duration, and exact median and p95."""
    attempts = filter_valid_timings(timings).select(
        "step", "seconds", "timing_id", "run_id"
    )
    ranked = number_rows(attempts, ["step", "seconds", "timing_id"], "place")
    step_stats = ranked.groupBy("step").agg(
        expr("count(*) AS attempts"),
        expr("count(DISTINCT run_id) AS runs"),
        expr("avg(seconds) AS mean_seconds"),
        expr("max(seconds) AS max_seconds"),
    )

    def rank_expr(percentile: int) -> str:
        rank = f"min(place) + ({percentile} * count(*) - 1) DIV 100"
        return f"struct({percentile} AS percent, {rank} AS place)"

    target_ranks = ranked.groupBy("step").agg(
        expr(f"inline(array({rank_expr(50)}, {rank_expr(95)}))")
    )
    percentiles = (
        target_ranks.join(ranked.select("place", "seconds"), "place")
        .groupBy("step")
        .agg(
            expr("max(seconds) FILTER (WHERE percent = 50) AS median_seconds"),
            expr("max(seconds) FILTER (WHERE percent = 95) AS p95_seconds"),
        )
    )
    return step_stats.join(percentiles, "step").select(
        "step",
        "attempts",
        "runs",
        "mean_seconds",
        "median_seconds",
        "p95_seconds",
        "max_seconds",
    )


def rows_added_per_run(runs: DataFrame) -> DataFrame:
    """Compute each successful run's row count delta from the job's previously reported total."""
    successful_runs = runs.filter("error_text IS NULL AND rows_count IS NOT NULL")
    numbered = number_rows(
        successful_runs.select(
            "run_id", "job_id", "finished_at", "rows_count"
        ).distinct(),
        ["job_id", *_RUN_ORDER],
        "place",
    )
    previous = numbered.selectExpr(
        "job_id", "place + 1 AS place", "rows_count AS rows_before"
    )
    return numbered.join(previous, ["job_id", "place"], "left").selectExpr(
        "run_id",
        "job_id",
        "finished_at",
        "rows_count",
        "rows_count - rows_before AS rows_added",
    )


def failure_streaks(runs: DataFrame, job_log: DataFrame) -> DataFrame:
    """Return current and longest failure streaks and last success per reported or logged job."""
    outcomes = runs.selectExpr(
        "job_id", *_RUN_ORDER, "int(error_text IS NULL) AS succeeded"
    )
    # Gaps and islands: a success and the failures after it share the same running success count.
    streaks = (
        number_rows(
            outcomes.distinct(),
            ["job_id", *_RUN_ORDER],
            "place",
            running={"streak": "succeeded"},
        )
        .groupBy("job_id", "streak")
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(succeeded = 0) AS failures"),
            expr("max(finished_at) FILTER (WHERE succeeded = 1) AS succeeded_at"),
        )
    )
    job_stats = streaks.groupBy("job_id").agg(
        expr("sum(runs) AS runs"),
        expr("sum(failures) AS failures"),
        expr("max_by(failures, streak) AS current_streak"),
        expr("max(failures) AS longest_streak"),
        expr("max(succeeded_at) AS last_success_at"),
    )
    count_cols = ("runs", "failures", "current_streak", "longest_streak")
    logged_jobs = job_log.selectExpr("job_id", "true AS logged").distinct()
    return job_stats.join(logged_jobs, "job_id", "full").selectExpr(
        "job_id",
        "logged IS NOT NULL AS logged",
        *(f"coalesce({col}, 0) AS {col}" for col in count_cols),
        "last_success_at",
    )


def _error_status_json() -> Column:
    return format_string('{"error": %s}', to_json_string("errore"))
