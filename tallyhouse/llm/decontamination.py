"""Benchmark contamination detection using a prefix-filtered set containment join.

Each window of a benchmark item is a set of shingles with offsets. A document span that contains
``needed`` of a window's ``n`` shingles must contain at least one of any ``n - needed + 1`` of them,
so the join uses only that many, choosing the rarest in the corpus. Each matched shingle aligns the
window with the document. If the window fits at that position, its shingles are compared exactly.

Document texts are scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tallyhouse.llm.corpus import lower_ascii, select_texts
from tallyhouse.llm.execution import stored_result
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS_PER_CHUNK = 128


@stored_result
def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    containment: float = 1.0,
    broadcast_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Find where windows of the benchmark ``items`` (item_id, text) occur in the documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches when at least a ``containment`` fraction of its shingles appear at the expected
    offsets; 1 requires an exact match. Words are runs of letters and digits, ignoring ASCII case.
    Tables derived from the items are broadcast up to ``broadcast_bytes``; larger ones use a salted
    join.

    Returns one row per document with ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions
    of the words in any match) and ``item_ids`` as sorted strings. Null and empty texts have no
    words, in both documents and items. An item with a null id can match but is not listed, and
    duplicate items are listed once. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by id.
    """
    if not (0 < containment <= 1 and 1 <= shingle_words <= window_words):
        raise ValueError(
            "need 0 < containment <= 1 and 1 <= shingle_words <= window_words"
        )

    def join_items(
        df: DataFrame, lookup_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        lookup_df = materialize(lookup_df)
        (size_bytes,) = lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
        if (size_bytes or 0) <= broadcast_bytes:
            return df.join(broadcast(lookup_df), key, how)
        return lookup(df, lookup_df, [key], how)

    windows = materialize(_build_item_windows(items, window_words, shingle_words))
    (widths,) = windows.agg(collect_set("width")).first()
    targets = windows.select(explode("shingles").alias("shingle"))
    targets = targets.selectExpr(
        "xxhash64(split(shingle, ' ')) AS hash", "true AS wanted"
    )

    # Always keep each document's first row to preserve its word count.
    shingles = _build_document_shingles(select_texts(docs), widths or [shingle_words])
    scanned = materialize(
        join_items(shingles, targets.distinct(), "hash", "left")
        .filter("wanted OR is_first")
        .drop("hash")
    )
    matches = scanned.filter("wanted").drop("wanted", "is_first")

    radius = window_words - shingle_words
    frame = Window.partitionBy("doc_id").orderBy("place").rangeBetween(-radius, radius)
    probes = matches.withColumn(
        "nearby", collect_list(struct("place", "shingle")).over(frame)
    )
    match_count_sql = (
        "size(filter(nearby, near -> near.shingle = get(shingles, near.place - start)))"
    )
    occurrences = (
        join_items(
            probes,
            _select_rarest_shingles(windows, matches, containment),
            "shingle",
            "inner",
        )
        .withColumn("start", col("place") - col("offset"))
        .filter(
            f"start >= 0 AND start + length <= n_words AND {match_count_sql} >= needed"
        )
        .groupBy("doc_id", "window")
        .agg(
            expr("flatten(collect_set(sequence(start, start + length - 1))) AS places")
        )
    )
    hits = (
        join_items(
            occurrences,
            windows.select("window", "item_id").distinct(),
            "window",
            "inner",
        )
        .groupBy("doc_id")
        .agg(
            array_distinct(flatten(collect_set("places"))).alias("hit_words"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    hit_cols = (
        sort_array(coalesce(name, array())).alias(name) for name in hits.columns[1:]
    )
    word_counts = scanned.filter("is_first").select("doc_id", "n_words")
    return word_counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", *hit_cols
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower_ascii(col("text")), lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _word_ngrams(words: Column, width: Column) -> Column:
    """Return the space-joined ``width``-word n-gram at each position, or null if incomplete."""

    def ngram_at(_: Column, position: Column) -> Column:
        ngram = concat_ws(" ", F.slice(words, position + 1, width))
        return when(position + width <= size(words), ngram)

    return transform(words, ngram_at)


def _build_item_windows(
    items: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    return (
        items.select(col("item_id").cast("string"), _extract_words())
        .withColumn("length", least(size("words"), lit(window_words)))
        .withColumn(
            "window", explode(array_compact(_word_ngrams(col("words"), col("length"))))
        )
        .withColumn("words", split("window", " "))
        .withColumn("width", least("length", lit(shingle_words)))
        .withColumn("shingles", array_compact(_word_ngrams(col("words"), col("width"))))
        .drop("words")
    )


def _build_document_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per word and shingle width, or one per width for a text with no words.

    ``hash`` is computed from the individual words and equals the hash of their array. This lets
    codegen build the ``shingle`` string only for the few rows that pass a broadcast join on the hash.
    """
    is_complete = "at + width <= size(stretch)"
    words = ", ".join(
        f"IF(width > {n}, get(stretch, at + {n}), NULL)" for n in range(max(widths))
    )
    return (
        _split_into_chunks(texts, overlap=max(widths) - 1)
        .selectExpr("*", "posexplode_outer(stretch) AS (at, word)")
        .filter(f"at IS NULL OR at < {_WORDS_PER_CHUNK}")
        .withColumn("width", explode(lit(list(widths))))
        .selectExpr(
            "doc_id",
            "bigint(n_words) AS n_words",
            f"number * {_WORDS_PER_CHUNK} + at AS place",
            f"number = 0 AND coalesce(at, 0) = 0 AND width = {widths[0]} AS is_first",
            f"IF({is_complete}, concat_ws(' ', slice(stretch, at + 1, width)), NULL) AS shingle",
            f"IF({is_complete}, xxhash64({words}), NULL) AS hash",
        )
    )


def _split_into_chunks(texts: DataFrame, overlap: int) -> DataFrame:
    """Split each text's words into numbered chunks so exploded rows never carry a full long text."""
    starts_sql = f"sequence(1, greatest(size(words), 1), {_WORDS_PER_CHUNK})"
    chunks_sql = f"transform({starts_sql}, start -> slice(words, start, {_WORDS_PER_CHUNK + overlap}))"
    return (
        texts.select("doc_id", _extract_words())
        .selectExpr("doc_id", "size(words) AS n_words", f"{chunks_sql} AS stretches")
        .selectExpr(
            "doc_id", "n_words", "posexplode_outer(stretches) AS (number, stretch)"
        )
    )


def _select_rarest_shingles(
    windows: DataFrame, matches: DataFrame, containment: float
) -> DataFrame:
    """Return each distinct window's rarest-first prefix, excluding shingles not in the corpus."""
    min_matches = ceil(size("shingles") * lit(Decimal(str(containment))))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        windows.select("window", "length", "shingles", min_matches.alias("needed"))
        .distinct()
        .select("*", posexplode("shingles").alias("offset", "shingle"))
        .join(matches.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= size(shingles) - needed + 1 AND count > 0")
        .drop("rank", "count")
    )
