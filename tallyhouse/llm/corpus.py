"""Document preparation helpers and column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    split,
    translate,
    when,
)

from tallyhouse.operators.keyed import last_per_key
from tallyhouse.scratch import materialize

# At this limit, the broadcast hash table is about 100 MB.
MOST_BROADCAST_IDS = 2_000_000


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null ``doc_id``. Text is shuffled only if duplicate ids exist."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    return last_per_key(valid_docs, ["doc_id"], ["text"])


def select_texts(docs: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document."""
    return deduplicate_by_doc_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate documents and anti-join with ``excluded`` on ``doc_id``, keeping all columns."""
    unique_docs = deduplicate_by_doc_id(docs)
    excluded = prepare_id_filter(excluded.select(col("doc_id").alias("unwanted_id")))
    return unique_docs.join(
        excluded, unique_docs["doc_id"] == excluded["unwanted_id"], "left_anti"
    )


def prepare_id_filter(ids: DataFrame) -> DataFrame:
    """Materialize ids for a join, broadcasting them if small enough to avoid shuffling text."""
    ids = materialize(ids)
    return broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def constant_array(values: Sequence, sql_type: str) -> Column:
    """Build an array of numbers or comma-free strings from one literal to keep the plan small."""
    elements = split(lit(",".join(map(str, values))), ",") if values else array()
    return elements.cast(f"array<{sql_type}>")


def range_partition_id(key: Column, split_points: Sequence[str]) -> Column:
    """Count the ascending ``split_points`` that are <= ``key``, using binary search."""
    bounds = constant_array(split_points, "string")
    steps = [2**power for power in reversed(range(len(split_points).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    return aggregate(constant_array(steps, "int"), lit(0), advance)
