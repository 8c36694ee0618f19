"""Corpus operators exposed as ``(spark, data_dir)`` queries over a directory of exported tables.

Results contain digests instead of texts and token ids, so they are small enough to compare. Where
a query can be expressed in plain SQL, an adjacent ``*_SQL`` constant gives the DuckDB equivalent.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import find_exact_copies
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.scratch import scratch_path

QUALITY_THRESHOLD = 0.7
N_TOKENS_EXPR = "octet_length(ids) div 4 AS n_tokens"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 25% holdout used to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_is_holdout())


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_TEXT_SQL = "coalesce(text, '')"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of ten or more characters, keeping each only in its first document."""
    return drop_repeated_lines(read_table(spark, data_dir), min_chars=10).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


_STRIPPED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
LINE_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, string_split({_TEXT_SQL}, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split),
keyed AS (SELECT *, {_lower_sql(_STRIPPED_LINE_SQL)} AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts together."""
    return assign_shards(
        read_table(spark, data_dir), shards=24, overhead_bytes=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as range-coded token ids, then read the files back and summarise them."""
    output_dir = scratch_path(spark)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    write_token_files(read_table(spark, data_dir), output_dir, tokenizer_path, end_id=2)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", N_TOKENS_EXPR, "crc32(ids) AS ids_crc32"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, threshold=0.9
    )


SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_lower_sql(_TEXT_SQL)}, '{_NON_WHITESPACE_PATTERN}') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', w[n], w[n + 1], w[n + 2]) FOR n IN range(1, greatest(len(w) - 1, 2))]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM words UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word-level BPE tokenizer, and decode it again."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    return encode_documents(
        read_table(spark, data_dir), tokenizer_path, decode=True
    ).selectExpr(
        "doc_id",
        N_TOKENS_EXPR,
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document's licences. The base columns cover only matches on a licence name."""
    return (
        scan_licenses(read_table(spark, data_dir))
        .withColumn("names", F.expr("filter(matches, match -> match.kind = 'name')"))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(names)) AS n_base",
            "array_min(names.first_word) AS first_word",
            "array_max(names.first_word) AS last_word",
            "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
            "coalesce(array_max(matches.score), 0D) AS score",
        )
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the training labels and score every document."""
    docs = read_table(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_table(spark, data_dir), items, window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


_ALPHANUMERIC_WORDS_SQL = (
    f"regexp_extract_all({_lower_sql(_TEXT_SQL)}, '{_ALPHANUMERIC_WORD_PATTERN}')"
)
_WINDOWS_SQL = (
    "[array_to_string(w[n:n + size - 1], ' ') FOR n IN range(1, len(w) - size + 2)]"
)
BENCHMARK_HITS_SQL = f"""
WITH words AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS w, least(len(w), 10) AS size
    FROM benchmark WHERE size > 0
), wanted AS (SELECT item, unnest({_WINDOWS_SQL}) AS passage FROM items),
present AS (
    SELECT doc_id, size, start, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS start FROM words),
        (SELECT DISTINCT size FROM items)
    WINDOW ahead AS (
        PARTITION BY doc_id, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = size
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM present JOIN wanted USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id."""
    return remove_repeats(read_table(spark, data_dir), min_words=13).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_TEXT_SQL}, '{_NON_WHITESPACE_PATTERN}') w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) place, 1 gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents)
LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and keep the largest id in each group."""
    return find_exact_copies(read_table(spark, data_dir), keep="largest").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_lower_sql(_TEXT_SQL)} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)"""
