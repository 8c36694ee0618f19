"""Deduplicate rows by key and find keys that are not yet in a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

from tallyhouse.functions.sql_text import identifier
from tallyhouse.jvm import fits_broadcast
from tallyhouse.operators.joins import broadcast_if_fits, prefilter_by_keys


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, key_cols, order_by, "min_by")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, key_cols, order_by, "max_by")


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``batch`` rows whose key is not in ``existing``; with ``order_by``, the first per key.

    If the existing keys can be broadcast, the batch is filtered first. Otherwise it is deduplicated
    first to avoid skew in the anti-join. That join needs no shuffle if the batch's keys can be
    broadcast; failing that, integer keys are packed into bitmaps.
    """
    existing_keys = existing.select(identifier(key))
    if fits_broadcast(existing_keys):
        new_rows = batch.join(broadcast(existing_keys), key, "left_anti")
        return first_per_key(new_rows, [key], order_by) if order_by else new_rows
    candidates = first_per_key(batch, [key], order_by) if order_by else batch
    both_large = not fits_broadcast(batch.select(identifier(key)))
    if both_large and isinstance(existing_keys.schema[0].dataType, IntegralType):
        return _bitmap_anti_join(candidates, existing_keys, identifier(key))
    prefiltered = prefilter_by_keys(existing_keys, batch, [key])
    return candidates.join(
        prefiltered if both_large else broadcast(prefiltered.distinct()),
        key,
        "left_anti",
    )


def _bitmap_anti_join(df: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Run an exact anti-join against 64-key bitmaps. Sequential keys shuffle up to 64x less data."""
    word_index = f"shiftright({key}, 6)"
    bit_index = f"int({key} & 63)"
    bitmaps = existing_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    key_exists = expr(f"{word_index} = _word AND bit_get(_bits, {bit_index}) = 1")
    return df.join(broadcast_if_fits(bitmaps), key_exists, "left_anti")


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_fn: str
) -> DataFrame:
    """Deduplicate by aggregation rather than a window, so each task shuffles one row per key."""
    cols = {name: identifier(name) for name in df.columns}
    value_cols = ", ".join(
        quoted for name, quoted in cols.items() if name not in key_cols
    )
    sort_cols = ", ".join(cols[name] for name in order_by)
    return (
        df.groupBy(*(cols[name] for name in key_cols))
        .agg(expr(f"{agg_fn}(struct({value_cols}), struct({sort_cols})) AS _row"))
        .selectExpr(
            *(
                quoted if name in key_cols else f"_row.{quoted}"
                for name, quoted in cols.items()
            )
        )
    )
