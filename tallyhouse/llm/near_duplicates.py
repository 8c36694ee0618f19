"""An exact Jaccard self-join on word shingles, prefix-filtered under multiple global orderings.

Similar sets share a prefix shingle under *any* global ordering of shingles. Documents are bucketed
by their prefix under one ordering, and a candidate pair is kept only if its prefixes also overlap
under the other orderings (Rong et al., "Efficient and scalable processing of string similarity
join", 2013). The remaining candidates are verified against the actual words.

Near-duplicate clusters are never expanded into all their pairs. Identical sets are deduplicated
first. Each document is then compared with a single hub, the member of its buckets with the lowest
``originality``. Only pairs not connected through a hub remain, and large buckets are compared in
tiles of bounded size.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    first,
    posexplode,
    struct,
)

from tallyhouse.llm.arrays import parent_indices, sorted_distinct
from tallyhouse.llm.corpus import prepare_id_filter, select_texts
from tallyhouse.llm.execution import Columns, map_slices, stored_result
from tallyhouse.llm.shingle_orders import (
    BITMAP_WORDS,
    SHINGLES_PER_EXTRA_TOKEN,
    ShingleConfig,
    profile_documents,
)
from tallyhouse.llm.words import LOWERCASE_TABLE, Words
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

# A similar pair's extended prefixes contain more than this many shared shingles, or all of them.
_EXTRA_PREFIX_SQL = f"least(a_size, b_size) div {SHINGLES_PER_EXTRA_TOKEN}"


@stored_result
def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    counters: int = 2**23,
    tile_rows: int = 1000,
) -> DataFrame:
    """Cluster documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles`` (distinct count) and
    ``component_id``, the smallest id in its cluster. Words are split on ASCII whitespace, ignoring
    ASCII case. A text with fewer than ``shingle_words`` words is a single shingle; a null text or
    one with no words matches nothing. Rows with a null id are dropped, and the rest are
    deduplicated by id.

    ``orders``, ``counters`` (one broadcast byte each) and ``tile_rows`` affect only performance.
    """
    if not (0 < threshold <= 1 and shingle_words >= 1 and orders >= 1):
        raise ValueError("need 0 < threshold <= 1, and at least one word and one order")
    shingling = ShingleConfig(
        shingle_words, Fraction(threshold).limit_denominator(10**6), orders, counters
    )
    texts = select_texts(docs)
    profiles = materialize(profile_documents(texts, shingling))
    distinct_sets = materialize(
        profiles.filter("size > 0")
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    members = _build_prefix_buckets(profiles)

    verify = partial(_verified, profiles=profiles, texts=texts, shingling=shingling)
    hub_edges = verify(_find_hub_candidates(members, profiles, shingling.threshold))
    other_edges = verify(
        _find_remaining_candidates(
            members, profiles, hub_edges, shingling.threshold, tile_rows
        )
    )

    components = connected_components(hub_edges.union(other_edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labels = lookup(components, min_ids, ["component"]).selectExpr(
        "node AS set_id", "smallest"
    )
    clusters = distinct_sets.join(labels, "set_id", "left")
    doc_sizes = profiles.select("doc_id", "size", "set_digest")
    return lookup(doc_sizes, clusters, ["set_digest"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(smallest, set_id, doc_id) AS component_id",
    )


@stored_result
def _build_prefix_buckets(profiles: DataFrame) -> DataFrame:
    """Return postings with ``place`` and ``hub`` for prefix tokens shared by distinct sets."""
    set_aggs = (first(name).alias(name) for name in ("originality", "prefix"))
    distinct_sets = profiles.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"), *set_aggs
    )
    tokens = posexplode("prefix").alias("place", "token")
    postings = materialize(distinct_sets.drop("set_digest")).select(
        "doc_id", "originality", tokens
    )
    buckets = materialize(
        postings.groupBy("token")
        .agg(
            count("*").alias("members"),
            F.min(struct("originality", "doc_id")).alias("hub"),
        )
        .filter("members > 1")
        .selectExpr("token", "hub.doc_id AS hub")
    )
    return lookup(postings.drop("originality"), buckets, ["token"], "inner")


def _prefix_columns(rows: DataFrame, name: str) -> DataFrame:
    """Rename ``doc_id`` to ``name`` and prefix all other columns with ``{name}_``."""
    return rows.toDF(
        *(name if col == "doc_id" else f"{name}_{col}" for col in rows.columns)
    )


def _overlap_bound_condition(threshold: Fraction, max_overlap: str) -> str:
    """Build a SQL predicate checking that ``max_overlap`` and the bitmaps allow enough overlap."""
    hamming = " + ".join(
        f"bit_count(a_bitmap[{n}] ^ b_bitmap[{n}])" for n in range(BITMAP_WORDS)
    )
    numer, denom = threshold.as_integer_ratio()
    return (
        f"({max_overlap}) * {denom + numer} >= (a_size + b_size) * {numer} "
        f"AND ({hamming}) * {denom + numer}L <= (a_size + b_size) * {denom - numer}"
    )


def _find_hub_candidates(
    members: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each document ``a`` with its candidate hub ``b`` that has the lowest ``originality``."""
    features = profiles.select("doc_id", "size", "bitmap", "originality")
    return (
        members.filter("doc_id != hub")
        .groupBy(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
        .count()
        .join(_prefix_columns(features, "a"), "a")
        .transform(
            lookup,
            _prefix_columns(features, "b"),
            ["b"],
            "inner",
            members.selectExpr("hub AS b"),
        )
        .filter(
            f"count > {_EXTRA_PREFIX_SQL} AND {_overlap_bound_condition(threshold, 'least(a_size, b_size)')}"
        )
        .groupBy("a")
        .agg(expr("min(struct(b_originality, b)).b AS b"))
    )


def _find_remaining_candidates(
    members: DataFrame,
    profiles: DataFrame,
    hub_edges: DataFrame,
    threshold: Fraction,
    tile_rows: int,
) -> DataFrame:
    """Return pairs that pass the first ordering's prefix filter and belong to different stars.

    A star is the group of documents assigned to the same hub. Members of a bucket's largest star
    need not be compared with each other, so only the other (``loose``) members form the tile rows,
    while all members form the columns. Which document of a pair is loose varies by bucket, so
    shared tokens are counted across both pair orientations.
    """
    features = profiles.join(hub_edges.toDF("doc_id", "star"), "doc_id", "left").select(
        "doc_id", "size", "bitmap", coalesce("star", "doc_id").alias("star")
    )
    members = materialize(members.drop("hub").join(features, "doc_id"))
    buckets = materialize(
        members.groupBy("token", "star")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("total"),
            F.max(struct("count", "star")).alias("largest"),
        )
        .filter("total > largest.count")
        .selectExpr(
            "token",
            "largest.star AS main_star",
            f"ceil((total - largest.count) / {tile_rows}) AS n_rows",
            f"ceil(total / {tile_rows}) AS n_columns",
        )
    )
    members = lookup(members, buckets, ["token"], "inner")
    members = members.withColumn("loose", expr("star != main_star"))

    def assign_tiles(
        rows: DataFrame, side: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return rows.selectExpr(
            "token",
            f"pmod(xxhash64(doc_id), n_{hash_axis}s) AS tile_{hash_axis}",
            f"explode(sequence(0, n_{replicate_axis}s - 1)) AS tile_{replicate_axis}",
            f"doc_id AS {side}",
            *(
                f"{name} AS {side}_{name}"
                for name in ("size", "place", "bitmap", "star", "loose")
            ),
        )

    # Only the first shared tokens must pass, and at most ``_EXTRA_PREFIX_SQL`` precede any of them.
    max_overlap = f"least(a_size - a_place, b_size - b_place) + {_EXTRA_PREFIX_SQL}"
    # At very low thresholds, the total required overlap may be ``_EXTRA_PREFIX_SQL`` or less.
    numer, denom = threshold.as_integer_ratio()
    overlap_cutoff = f"least({_EXTRA_PREFIX_SQL}, ((a_size + b_size) * {numer} - 1) div {denom + numer})"
    return (
        assign_tiles(members.filter("loose"), "a", "row", "column")
        .join(
            assign_tiles(members, "b", "column", "row"),
            ["token", "tile_row", "tile_column"],
        )
        .filter("a_star != b_star AND (a < b OR NOT b_loose)")
        .filter(_overlap_bound_condition(threshold, max_overlap))
        .selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", f"{overlap_cutoff} AS too_few"
        )
        .groupBy("a", "b", "too_few")
        .count()
        .filter("count > too_few")
        .select("a", "b")
    )


@stored_result
def _verified(
    pairs: DataFrame, profiles: DataFrame, texts: DataFrame, shingling: ShingleConfig
) -> DataFrame:
    """Keep pairs that pass every other ordering's prefix filter and the exact Jaccard check."""
    prefixes = profiles.select("doc_id", "other_prefixes")
    overlaps = (
        "zip_with(a_other_prefixes, b_other_prefixes, (x, y) -> arrays_overlap(x, y))"
    )
    candidates = _join_pair_columns(pairs, prefixes).filter(
        f"NOT array_contains({overlaps}, false)"
    )
    return map_slices(
        _join_pair_columns(candidates.select("a", "b"), texts),
        partial(_filter_similar_pairs, shingling),
        "a bigint, b bigint",
    )


def _join_pair_columns(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join both documents' columns onto each pair, shuffling the full table at most once."""
    pairs = materialize(pairs)
    doc_ids = pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
    table = materialize(table.join(prepare_id_filter(doc_ids), "doc_id", "semi"))
    with_a = lookup(pairs, _prefix_columns(table, "a"), ["a"], "inner")
    return lookup(with_a, _prefix_columns(table, "b"), ["b"], "inner", keys_from=pairs)


def _filter_similar_pairs(shingling: ShingleConfig, batch: pa.RecordBatch) -> Columns:
    texts = pa.concat_arrays([batch["a_text"], batch["b_text"]])
    shingle_ids, bounds = Words.split(texts, LOWERCASE_TABLE).shingle_numbers(
        shingling.words
    )

    def count_distinct(groups: np.ndarray, num_groups: int) -> np.ndarray:
        return np.bincount(
            sorted_distinct(groups << 32 | shingle_ids) >> 32, minlength=num_groups
        )

    doc_indices = parent_indices(bounds)
    union_size = count_distinct(doc_indices % len(batch), len(batch))
    overlap = (
        count_distinct(doc_indices, len(texts)).reshape(2, -1).sum(axis=0) - union_size
    )
    numer, denom = shingling.threshold.as_integer_ratio()
    return {
        side: batch[side].filter(overlap * denom >= union_size * numer)
        for side in ("a", "b")
    }
