"""Verify that table writes are atomic and that a failed write leaves the table unchanged."""

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tallyhouse.layout import Layout, LayoutError
from tallyhouse.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import CsvTable
from tallyhouse.sources.tables import LoadTable, RefreshTable, UpsertTable
from tests.comparison import (
    get_input_files,
    sort_rows,
    largest_partition_fraction,
    collect_sorted,
)

ID_VALUE_LAYOUT = Layout.of({"id": "bigint", "value": "varchar(9)"}, optional=["value"])


def make_id_value_df(spark, value: str, *ids: int) -> DataFrame:
    return spark.sql(
        f"SELECT explode(array({', '.join(f'{n}L' for n in ids)})) AS id, '{value}' AS value"
    )


def make_failing_df(spark) -> DataFrame:
    """Return a DataFrame whose write fails in one task after the others have written their files."""
    value_expr = "IF(id = 99, raise_error('made-up failure'), 'new') AS value"
    return spark.range(100, numPartitions=4).selectExpr("id", value_expr)


@pytest.fixture
def loads(warehouse) -> LoadTable:
    table = warehouse.table(LoadTable, warehouse.staging, "pairs")
    table.create(ID_VALUE_LAYOUT)
    return table


def test_failed_replace_preserves_existing_data(spark, warehouse):
    table = warehouse.table(RefreshTable, warehouse.mart, "pairs")
    table.replace(make_id_value_df(spark, "first", 1, 2))
    table.replace(make_id_value_df(spark, "second", 3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(spark))
    with pytest.raises(LayoutError):
        table.replace(spark.range(1))
    assert collect_sorted(spark.sql(f"SELECT * FROM {warehouse.mart}.pairs")) == [
        (3, "second")
    ]


def test_failed_append_adds_no_rows(spark, loads):
    load_id = loads.append(make_id_value_df(spark, "old", 1))
    with pytest.raises(Exception, match="made-up failure"):
        loads.append(make_failing_df(spark))
    with pytest.raises(LayoutError):
        loads.append(spark.sql("SELECT 'one' AS id, 'new' AS value"))
    assert collect_sorted(loads.read_loads()) == [(1, "old", load_id)]
    assert loads.layout() == ID_VALUE_LAYOUT


def test_upsert_replaces_rows_by_key_and_compacts_loads(spark, warehouse):
    table = warehouse.table(
        UpsertTable, warehouse.mart, "pairs", key=["id"], most_loads=2
    )
    table.create(ID_VALUE_LAYOUT)
    table.upsert(make_id_value_df(spark, "first", 1, 1, 2, 2))
    initial_files = get_input_files(table.changes.read())
    for value in ("second", "third", "fourth"):
        table.upsert(make_id_value_df(spark, value, 2, len(value)))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(make_failing_df(spark))

    assert collect_sorted(table.read()) == [
        (1, "first"),
        (1, "first"),
        (2, "fourth"),
        (5, "third"),
        (6, "fourth"),
    ]
    assert len(table.changes.load_ids()) <= 2
    assert all(path.exists() for path in initial_files)


def test_csv_table_round_trips_special_characters(spark, warehouse):
    # Generate random strings from characters that CSV readers treat specially.
    rng, alphabet = Random(4), [*"\",\\\r\n \t#'\0\ufeff\x85\u2028a", "\U0001f33f"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(6000)]
    data = [(n, text, texts[-n]) for n, text in enumerate(texts)] + [
        (-1, None, "x" * 200_000)
    ]
    table = warehouse.table(CsvTable, warehouse.staging, "texts")
    table.replace(spark.createDataFrame(data, "id int, middle string, last string"))
    assert collect_sorted(table.read()) == sort_rows(data)


def test_large_partition_is_split_into_csv_files_for_parallel_reads(spark, warehouse):
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "concat('a\\n', id) AS text"
    )
    table = warehouse.table(CsvTable, warehouse.staging, "texts")
    table.replace(df)
    assert largest_partition_fraction(table.read()) <= 0.4
    assert table.read().count() == 250_000 and df.subtract(table.read()).isEmpty()


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: get_input_files(materialize(spark.range(3)))
        )
        assert all(path.exists() for path in scoped_files)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in outer_files | scoped_files
    )
    assert all(path.exists() for path in outer_files) and not any(
        path.exists() for path in scoped_files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
