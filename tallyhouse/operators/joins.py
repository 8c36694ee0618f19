"""Join helpers that handle skewed keys."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.functions.sketches import merge_bucket
from tallyhouse.functions.sql_text import identifier
from tallyhouse.jvm import get_broadcast_budget, fits_broadcast
from tallyhouse.scratch import materialize
from tallyhouse.session import shuffle_partitions

# Any key outside the top 1,000 accounts for under 0.1% of the rows and is not salted.
_MAX_SALTED_KEYS = 1000

# Memory per broadcast row, excluding string data: one entry, plus one slot per column.
_ENTRY_BYTES, _SLOT_BYTES = 40, 8

# With four bits set per key, this load gives the Bloom filter a false positive rate of about 3%.
_KEYS_PER_WORD = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with about one row per key.

    The join is null-safe. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Spark automatically broadcasts a table within the session's broadcast threshold. For a larger
    table, one scan of the join keys detects hot keys, which are salted: their rows are spread
    across tasks and the matching table row is replicated for each salt. When chaining lookups, pass
    the original input as ``keys_from`` so that the scan does not recompute the earlier joins. Pass
    ``key_counts``, the row ``count`` per key, to skip the scan entirely.
    """
    if fits_broadcast(table):
        salt_counts = {}
    elif key_counts is not None:
        salt_counts = _compute_salt_counts(key_counts, on)
    else:
        salt_counts = _estimate_salt_counts(
            rows if keys_from is None else keys_from, on
        )
    if not salt_counts:
        return null_safe_join(rows, table, on, how)

    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    num_salts = (
        f"IF({_key_hash(on)} IN ({hot_hashes}), map({map_entries})[{_key_hash(on)}], 1)"
    )
    # An input partition holds the same rows when its task is retried, so the salt is deterministic.
    salted = rows.withColumn("_salt", expr(f"spark_partition_id() % {num_salts}"))
    replicated = table.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return null_safe_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    aliases = {name: f"_key_{i}" for i, name in enumerate(on)}
    condition = " AND ".join(
        f"{identifier(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    existing: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``existing`` rows whose join key is in ``batch``.

    Joining a small batch to a large table would shuffle the table. If the batch's keys are within
    the broadcast threshold, a semi-join filters the table at scan time instead. Otherwise a Bloom
    filter is used, which admits some false positives.
    """
    batch_keys = batch.select(*map(identifier, on))
    if fits_broadcast(existing):
        return existing
    if fits_broadcast(batch_keys):
        return null_safe_join(existing, batch_keys, on, "left_semi")
    return _apply_bloom_filter(existing, batch_keys)


def prefilter_join_sides(
    existing: DataFrame, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prefilter both sides of an inner join to drop most unmatched rows."""
    prefiltered = prefilter_by_keys(existing, batch, on)
    return prefiltered, prefilter_by_keys(batch, prefiltered, on)


def fits_memory(table: DataFrame) -> bool:
    """Check whether a table with a flat schema can be broadcast to avoid shuffling a larger one.

    The session's threshold has to allow for estimation errors, so tables above it are measured.
    """
    if fits_broadcast(table):
        return True
    if not (budget := get_broadcast_budget(table.sparkSession)):
        return False
    string_cols = (
        identifier(name) for name, sql_type in table.dtypes if sql_type == "string"
    )
    fixed_size = f"count(*) * {_ENTRY_BYTES + _SLOT_BYTES * len(table.columns)}"
    sizes = table.selectExpr(
        fixed_size, *(f"sum(octet_length({c}) + {_SLOT_BYTES})" for c in string_cols)
    )
    return sum(size or 0 for size in sizes.first()) <= budget


def broadcast_if_fits(table: DataFrame) -> DataFrame:
    return broadcast(table) if fits_memory(table) else table


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that may match ``keys``. False positives rise once the filter hits its size cap."""
    max_words = get_broadcast_budget(rows.sparkSession) // (
        _ENTRY_BYTES + 2 * _SLOT_BYTES
    )
    # Key types must match, because equal values of different types hash differently.
    if not max_words or not set(keys.dtypes) <= set(rows.dtypes):
        return rows
    key_hash = _key_hash(keys.columns)
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = f"shiftrightunsigned({key_hash}, 24) % {num_words}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))" for i in range(4)
    )
    bloom = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return rows.join(broadcast(materialize(bloom)), might_contain, "left_semi")


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, on))})"


def _estimate_salt_counts(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Estimate salt counts by hot key hash, targeting a quarter of an average partition per salt."""
    top_k = expr(f"approx_top_k({_key_hash(on)}, {_MAX_SALTED_KEYS})")
    buckets = rows.groupBy(merge_bucket()).agg(F.count("*"), top_k).collect()
    key_counts = Counter()
    for _, _, top_keys in buckets:
        key_counts.update(dict(top_keys))
    target_size = sum(count for _, count, _ in buckets) / (
        4 * shuffle_partitions(rows.sparkSession)
    )
    hot_keys = key_counts.most_common(_MAX_SALTED_KEYS)
    return {
        key_hash: math.ceil(n / target_size)
        for key_hash, n in hot_keys
        if n > target_size
    }


def _compute_salt_counts(key_counts: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Compute salt counts from exact key counts. At most four keys per partition can be hot."""
    (total,) = key_counts.agg(F.sum("count")).first()
    target_size = (total or 0) / (4 * shuffle_partitions(key_counts.sparkSession))
    hot_keys = key_counts.filter(col("count") > target_size).selectExpr(
        _key_hash(on), "count"
    )
    return {key_hash: math.ceil(n / target_size) for key_hash, n in hot_keys.collect()}
