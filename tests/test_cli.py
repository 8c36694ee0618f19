"""Test the CLI end to end against a new warehouse."""

import pytest

from tallyhouse.cli import main
from tests.comparison import assert_same_rows, collect_sorted
from tests.samples import (
    make_batch_df,
    make_csv_text,
    write_orders_workbook,
    line,
    make_orders_sheet,
    make_workbook,
)


def test_commands_run_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args: object) -> None:
        main(["--root", str(tmp_path / "warehouse"), *map(str, args)])

    inbox = tmp_path / "inbox"
    write_orders_workbook(inbox, "monday.xlsx", line(1), line(2, sales=300))
    (inbox / "people.xlsx").write_bytes(
        make_workbook({"People": [["Person", "Region"], ["Bo", "North"]]})
    )
    (inbox / "late.csv").write_text(
        make_csv_text(make_orders_sheet(line(3, segment="Household")))
    )
    batch_df = make_batch_df(spark, line(4)).withColumnRenamed("row_id", "Row ID")
    batch_df.write.parquet(f"{tmp_path}/rows")

    run_cli("daily", inbox)
    run_cli("load-sheet", inbox, "--sheet", "People", "--table", "people")
    run_cli("load-csv", inbox)
    run_cli("load-rows", tmp_path / "rows")
    run_cli("update-star")
    run_cli("account")
    run_cli(
        "sql",
        "select segment, round(sum(profit) / sum(sales) * 100, 2) from staging.orders group by 1",
    )

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "people.xlsx|no_sheet|" in stdout and "|Trade|6.00|" in stdout
    assert collect_sorted(spark.table("staging.people"), "person", "region") == [
        ("Bo", "North")
    ]
    assert collect_sorted(spark.table("data_mart_layer.sales_fact"), "row_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted(spark.table("etl.logs"), "job_id", "rows_count") == [
        (1001, 3),
        (1002, 4),
    ]


def test_commands_process_exported_tables(spark, exports, tmp_path):
    def run_cli(*args: object) -> None:
        layer_options = [
            f"--{layer}=second_{layer}"
            for layer in ("staging", "core", "mart", "audit")
        ]
        main(["--root", str(tmp_path), *layer_options, *map(str, args)])

    data_dir = f"{exports}/sf0.001"
    run_cli("init")
    run_cli("adopt", f"{data_dir}/staged_orders.parquet")
    for stream in ("rows", "star", "segments", "returns", "runs"):
        run_cli(f"stream-{stream}", data_dir, "--checkpoint", tmp_path / stream)
    run_cli(
        "merge-rows",
        f"{data_dir}/order_sheet.parquet",
        "--ignore",
        "extract_id",
        "received_at",
    )
    run_cli("repair-postal-codes")
    run_cli("fill-from-sheets", data_dir)
    run_cli("log-runs", data_dir)
    run_cli("refresh-monthly")
    run_cli("report", "sales_rollup")
    run_cli("report", "quarterly_sales")

    def get_total_sales(from_clause: str):
        return spark.sql(f"SELECT sum(sales) FROM {from_clause}").first()[0]

    staged_sales = get_total_sales("second_staging.orders")
    assert staged_sales == get_total_sales("second_mart.monthly_product_sales")
    assert staged_sales == get_total_sales("second_mart.sales_rollup WHERE depth = 0")
    assert (
        get_total_sales("second_mart.quarterly_sales")
        == get_total_sales("second_mart.sales_fact")
        > 0
    )
    assert (
        get_total_sales("second_mart.segment_months")
        > get_total_sales("second_mart.returned_orders")
        > 0
    )
    assert not get_total_sales(
        "second_staging.orders WHERE city = 'Burlington' AND postal_code IS NULL"
    )
    log_dfs = (spark.table(f"second_audit.{name}") for name in ("logs", "latest_runs"))
    assert_same_rows(
        *(collect_sorted(df, "job_id", "rows_count", "errore") for df in log_dfs)
    )


def test_command_is_required():
    with pytest.raises(SystemExit):
        main(["--root", "anywhere"])
