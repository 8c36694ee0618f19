"""Fault injection helpers for failing a job at a specific step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tallyhouse.scratch import scratch_scope
from tallyhouse.streaming import batches


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure in tests."""


@contextmanager
def stop_at(table_class: type, method_name: str, table_name: str) -> Iterator[None]:
    """Patch a method to raise ``InjectedFailure`` when it is called on the named table."""
    original_method = getattr(table_class, method_name)

    def fail_or_delegate(table, *args):
        if table.name == table_name:
            raise InjectedFailure("made-up stop")
        return original_method(table, *args)

    with patch.object(table_class, method_name, fail_or_delegate):
        yield


@contextmanager
def stop_after_batch() -> Iterator[None]:
    """Fail a stream after a micro-batch is processed but before Spark commits it to the checkpoint."""

    @contextmanager
    def fail_after_scope(spark) -> Iterator[None]:
        with scratch_scope(spark):
            yield
        raise InjectedFailure("made-up stop")

    with patch.object(batches, "scratch_scope", fail_after_scope):
        yield


@contextmanager
def after_each_catalog_change(take_snapshot: Callable[[], object]) -> Iterator[list]:
    """Collect a snapshot after each DDL statement to capture the state a failure there would leave."""
    original_sql, snapshots = SparkSession.sql, []

    def run_and_snapshot(spark, statement: str):
        result_df = original_sql(spark, statement)
        if statement.startswith(("ALTER", "CREATE", "DROP")):
            snapshots.append(take_snapshot())
        return result_df

    with patch.object(SparkSession, "sql", run_and_snapshot):
        yield snapshots
