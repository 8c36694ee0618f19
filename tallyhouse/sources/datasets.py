"""Readers for exported tables, each a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import JOB_LOG, ORDER_SHEET, ORDERS
from tallyhouse.sources.files import MAX_FILE_AGE

_BYTES_PER_BATCH = 32 * 2**30

# Decoded sheets use spreadsheet types: dates are timestamps and amounts are doubles.
_DECODED_TYPES = {"date": "timestamp_ntz", "decimal(20,4)": "double"}
_DECODED_ORDER_SHEET = ", ".join(
    f"{field.name} {_DECODED_TYPES.get(field.value_type, field.value_type)}"
    for field in ORDER_SHEET
)
_DELIVERY_SCHEMA = "file_id bigint, file_name string, received_at timestamp_ntz"

SCHEMAS = {
    "staged_orders": ORDERS.schema,
    "order_sheet": (
        f"arrival_id bigint, extract_id bigint, received_at timestamp_ntz, {_DECODED_ORDER_SHEET}"
    ),
    "return_sheet": (
        "arrival_id bigint, received_at timestamp_ntz, returned string, order_id string"
    ),
    "people_sheet": "sheet_row bigint, person string, region string",
    "workbooks": f"{_DELIVERY_SCHEMA}, content binary",
    "csv_extracts": f"{_DELIVERY_SCHEMA}, content string",
    "job_runs": (
        "run_id bigint, job_id bigint, command string, finished_at timestamp_ntz, "
        "rows_count bigint, error_text string"
    ),
    "step_timings": "timing_id bigint, run_id bigint, step_no int, step string, seconds double",
    "job_log": JOB_LOG.schema,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added files.

    Micro-batches are limited by size, except for ``order_sheet``. Its rows must be processed in
    arrival order, which may differ from file order, so its loader batches them by arrival.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if name != "order_sheet":
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(dataset_path(data_dir, f"{{{name}}}"))
