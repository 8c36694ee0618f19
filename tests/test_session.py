"""Tests for running Spark actions concurrently."""

from functools import partial
from threading import Barrier, Event

import pytest

from tallyhouse.session import run_concurrently


def test_each_action_inherits_isolated_copy_of_local_properties(spark):
    sc, write_barrier = spark.sparkContext, Barrier(2)

    def set_and_read_properties(value: str) -> tuple[str, str]:
        sc.setLocalProperty("own", value)
        write_barrier.wait(timeout=60)
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    results = run_concurrently(
        spark,
        partial(set_and_read_properties, "a"),
        partial(set_and_read_properties, "b"),
    )
    assert results == [("yes", "a"), ("yes", "b")]


def test_exception_is_raised_only_after_other_actions_finish(spark):
    finished = Event()

    def run_slow_action() -> None:
        spark.range(10).count()
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert finished.is_set()
