"""Star schema DataFrames: four order line dimensions, a calendar dimension and the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, expr, lit, xxhash64

from tallyhouse.functions import dates
from tallyhouse.jvm import fits_broadcast
from tallyhouse.layout import Layout
from tallyhouse.operators.joins import (
    fits_memory,
    lookup,
    null_safe_join,
    prefilter_by_keys,
)
from tallyhouse.operators.numbering import FIRST_SURROGATE_KEY, number_rows


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member and surrogate ``key`` per distinct tuple of ``attributes``."""

    name: str
    key: str
    attributes: Layout

    @property
    def table_name(self) -> str:
        return f"{self.name}_dim"

    @property
    def hash_name(self) -> str:
        return f"_{self.name}_hash"

    @property
    def layout(self) -> Layout:
        return Layout.of({self.key: "bigint"}) + self.attributes

    def hashed(self, df: DataFrame) -> DataFrame:
        """Replace the attribute columns with a single ``hash_name`` column."""
        cols = self.attributes.names
        return df.withColumn(self.hash_name, xxhash64(*cols)).drop(*cols)

    def hashes_differ(self, members: DataFrame) -> bool:
        return (
            self.hashed(members)
            .groupBy(self.hash_name)
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    def members(self, lines: DataFrame) -> DataFrame:
        """Return the staged lines' distinct attribute tuples, using exact, null-safe comparison."""
        return (
            with_dimension_attributes(lines).select(*self.attributes.names).distinct()
        )

    def counted_members(self, lines: DataFrame) -> DataFrame:
        """Return ``members`` with a ``count`` of order lines per member."""
        return with_dimension_attributes(lines).groupBy(*self.attributes.names).count()

    def new_members(self, members: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the ``members`` that are not in the ``existing`` dimension table."""
        cols = self.attributes.names
        return null_safe_join(
            members, prefilter_by_keys(existing, members, cols), cols, "left_anti"
        )

    def with_keys(
        self, members: DataFrame, first_key: int = FIRST_SURROGATE_KEY
    ) -> DataFrame:
        """Assign surrogate keys in attribute order so that they are deterministic."""
        order_by = [asc_nulls_last(name) for name in self.attributes.names]
        return number_rows(members, order_by, self.key, first_key)

    def build(self, lines: DataFrame) -> DataFrame:
        return self.with_keys(self.members(lines)).select(*self.layout.names)


CUSTOMER = Dimension(
    "customer",
    "cust_id",
    Layout.of({"customer_id": "varchar(8)", "customer_name": "varchar(22)"}),
)
SHIPPING = Dimension("shipping", "ship_id", Layout.of({"shipping_mode": "varchar(14)"}))
GEO = Dimension(
    "geo",
    "geo_id",
    Layout.of(
        {
            "country": "varchar(13)",
            "city": "varchar(17)",
            "state": "varchar(20)",
            "postal_code": "varchar(22)",
        },
        optional=["postal_code"],
    ),
)
# The customer segment is a product dimension attribute, so a product_id occurs once per segment.
PRODUCT = Dimension(
    "product",
    "prod_id",
    Layout.of(
        {
            "product_id": "varchar(50)",
            "product_name": "varchar(127)",
            "category": "varchar(15)",
            "sub_category": "varchar(11)",
            "segment": "varchar(11)",
        }
    ),
)

DIMENSIONS = (CUSTOMER, SHIPPING, GEO, PRODUCT)

# Join the small dimensions first, then the wide one, so later shuffles carry less string data.
_JOIN_ORDER = (SHIPPING, GEO, PRODUCT, CUSTOMER)

FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2030, 1, 1)

CALENDAR = Layout.of(
    {
        "dateid": "int",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "week": "int",
        "date": "date",
        "week_day": "varchar(20)",
        "leap": "varchar(20)",
    }
)

FACT = Layout.of(
    {
        "row_id": "bigint",
        "sales_id": "bigint",
        "cust_id": "bigint",
        "order_date_id": "int",
        "ship_date_id": "int",
        "prod_id": "bigint",
        "ship_id": "bigint",
        "geo_id": "bigint",
        "order_id": "varchar(25)",
        "sales": "decimal(9,4)",
        "profit": "decimal(21,16)",
        "quantity": "int",
        "discount": "decimal(4,2)",
    }
)

# Cast each measure to the fact table's narrower type, yielding null on overflow.
_MEASURE_CASTS = {
    "sales": "try_cast(sales AS DECIMAL(9,4))",
    "profit": "try_cast(profit AS DECIMAL(21,16))",
    "quantity": "try_cast(round(quantity) AS INT)",
    "discount": "try_cast(discount AS DECIMAL(4,2))",
}
# Exclusive bounds for staged measures. Plain comparisons are pushed down to the Parquet scan.
_MEASURE_BOUNDS = {
    "sales": ("-100000", "100000"),
    "profit": ("-100000", "100000"),
    "quantity": ("-2147483648.5", "2147483647.5"),
    "discount": ("-99.995", "99.995"),
}
_MEASURE_RANGE_CHECKS = {
    name: f"{name} > CAST({low} AS DECIMAL(20,4)) AND {name} < CAST({high} AS DECIMAL(20,4))"
    for name, (low, high) in _MEASURE_BOUNDS.items()
}
MEASURES_IN_RANGE = " AND ".join(_MEASURE_RANGE_CHECKS.values())

# The remaining columns of a rejected line can be looked up in staging by row_id.
FACT_REJECTS = Layout.of(
    {"row_id": "bigint", "order_date": "date"}
    | dict.fromkeys(_MEASURE_BOUNDS, "decimal(20,4)")
    | {"faults": "string"}
)


@dataclass(frozen=True)
class StarTables:
    """Tables from one star schema build. ``rejects`` holds staged lines excluded from ``fact``."""

    fact: DataFrame
    members: Mapping[Dimension, DataFrame]
    calendar: DataFrame
    rejects: DataFrame


def with_dimension_attributes(lines: DataFrame) -> DataFrame:
    """Apply the star schema's column names and cast the postal code to a string (``5401.0000``)."""
    renamed = lines.withColumnsRenamed(
        {"ship_mode": "shipping_mode", "subcategory": "sub_category"}
    )
    return renamed.withColumn("postal_code", expr("string(postal_code)"))


def with_fact_measures(lines: DataFrame) -> DataFrame:
    """Cast the measures to the fact table's types. Out-of-range values become null."""
    return lines.withColumns(
        {name: expr(cast_sql) for name, cast_sql in _MEASURE_CASTS.items()}
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines with out-of-range measures, listing those measures in ``faults``."""
    errors = (
        f"IF({sql}, NULL, '{name}:out_of_range')"
        for name, sql in _MEASURE_RANGE_CHECKS.items()
    )
    return lines.filter(f"NOT ({MEASURES_IN_RANGE})").selectExpr(
        *FACT_REJECTS.without("faults").names,
        f"concat_ws(',', {', '.join(errors)}) AS faults",
    )


def with_dimension_keys(
    lines: DataFrame,
    members: Mapping[Dimension, DataFrame],
    member_counts: Mapping[Dimension, DataFrame] | None = None,
) -> DataFrame:
    """Replace each given dimension's attribute columns with its surrogate key.

    ``members`` must cover every line. This lets a large dimension be joined on a hash instead of
    its string attributes, which is exact once the members are checked for hash collisions.

    Pass the lines' ``counted_members`` as ``member_counts`` to avoid a scan for hot keys.
    """
    source_df = with_dimension_attributes(lines)
    joins = []
    for dim in sorted(members, key=_JOIN_ORDER.index):
        dim_df = members[dim]
        keys = dim.attributes.names
        key_counts = (member_counts or {}).get(dim)
        if not fits_broadcast(dim_df) and dim.hashes_differ(dim_df):
            source_df = dim.hashed(source_df)
            dim_df = dim.hashed(dim_df)
            keys = [dim.hash_name]
            key_counts = None if key_counts is None else dim.hashed(key_counts)
        joins.append((dim_df, keys, key_counts))

    joined = source_df
    for dim_df, keys, key_counts in joins:
        if fits_memory(dim_df):
            joined = null_safe_join(joined, broadcast(dim_df), keys, "left").drop(*keys)
        else:
            joined = lookup(joined, dim_df, keys, "left", source_df, key_counts).drop(
                *keys
            )
    return joined


def build_fact_rows(
    lines: DataFrame,
    members: Mapping[Dimension, DataFrame],
    member_counts: Mapping[Dimension, DataFrame],
) -> DataFrame:
    """Build fact rows from lines that already satisfy ``MEASURES_IN_RANGE`` and have ``sales_id``."""
    date_keys = {
        f"{name}_id": dates.date_key(name) for name in ("order_date", "ship_date")
    }
    fact_df = with_fact_measures(lines).withColumns(date_keys)
    return with_dimension_keys(fact_df, members, member_counts).select(*FACT.names)


def calendar(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the calendar dimension from ``start`` to ``end``, inclusive."""
    date_col = dates.date_series(lit(start), lit(end)).alias("date")
    return build_calendar_rows(spark.range(1, numPartitions=1).select(date_col))


def build_covering_calendar(lines: DataFrame) -> DataFrame:
    """Build the default calendar, extended to cover every order and ship date in ``lines``."""
    bounds = lines.selectExpr(
        f"least(DATE '{FIRST_DAY}', min(order_date), min(ship_date)) AS first",
        f"greatest(DATE '{LAST_DAY}', max(order_date), max(ship_date)) AS last",
    )
    return build_calendar_rows(
        bounds.select(dates.date_series("first", "last").alias("date"))
    )


def build_calendar_rows(
    dates_df: DataFrame, whole_leap_years: bool = False
) -> DataFrame:
    """Derive calendar columns from ``date``. See ``leap_flag`` for the default ``leap`` rule."""
    leap_fn = dates.in_leap_year if whole_leap_years else dates.leap_flag
    return dates_df.select(
        dates.date_key("date").alias("dateid"),
        *dates.date_parts("date"),
        "date",
        dates.weekday_name("date").alias("week_day"),
        leap_fn("date").cast("string").alias("leap"),
    )
