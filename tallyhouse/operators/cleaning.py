"""Data cleaning transformations applied to incoming rows before staging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_date, when

from tallyhouse.functions.sql_text import identifier
from tallyhouse.functions.text import column_name
from tallyhouse.functions.values import RawValue, is_temporal_type


@dataclass(frozen=True)
class RepairRule:
    """Set ``column`` to ``value`` where it is missing and the SQL ``condition`` holds."""

    column: str
    condition: str
    value: object

    def needed(self, df: DataFrame) -> Column:
        """Return a non-null boolean column that is true for the rows ``apply`` changes."""
        raw = RawValue(identifier(self.column), dict(df.dtypes)[self.column])
        return expr(f"{raw.missing} AND ({self.condition}) IS TRUE")

    def apply(self, df: DataFrame) -> DataFrame:
        fill_value = lit(self.value).cast(df.schema[self.column].dataType)
        repaired = when(self.needed(df), fill_value).otherwise(
            col(identifier(self.column))
        )
        return df.withColumn(self.column, repaired)


# Branches leave the postal code blank for Burlington. It is filled in regardless of state.
BURLINGTON_POSTAL_CODE = RepairRule("postal_code", "city = 'Burlington'", 5401)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns from sheet headers to column names: ``Sub-Category`` to ``subcategory``."""
    return df.toDF(*map(column_name, df.columns))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, so missing values have a single representation."""
    return df.selectExpr(
        *(
            f"{RawValue(identifier(name), sql_type).to(sql_type)} AS {identifier(name)}"
            for name, sql_type in df.dtypes
        )
    )


def dates_to_iso(df: DataFrame) -> DataFrame:
    """Format every date and timestamp column as a ``yyyy-MM-dd`` string."""
    date_cols = [name for name, sql_type in df.dtypes if is_temporal_type(sql_type)]
    return df.withColumns(
        {name: to_date(identifier(name)).cast("string") for name in date_cols}
    )
