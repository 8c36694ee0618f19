"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage but the last returns the filtered documents with their columns
unchanged. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.bpe import encode_documents
from tallyhouse.llm.corpus import drop_documents
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import find_exact_copies
from tallyhouse.llm.execution import stored_result
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.queries import (
    QUALITY_THRESHOLD,
    N_TOKENS_EXPR,
    read_table,
    get_tokenizer_path,
    read_training_labels,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import SETTINGS


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including null texts and texts with no words."""
    scores = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return drop_documents(docs, scores.filter(scores["score"] < QUALITY_THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the lowest id. Null counts as empty."""
    return drop_documents(docs, find_exact_copies(docs).filter("doc_id != keep_id"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster. Null and wordless texts are always kept."""
    clusters = find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return drop_documents(docs, clusters.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    hits = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return drop_documents(docs, hits.filter("size(hit_words) > 0"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids and a hash of the decoded text. Null text yields no ids."""
    encoded = encode_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), decode=True
    )
    return encoded.selectExpr(
        "doc_id", N_TOKENS_EXPR, "ids", "sha2(text, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing results between stages."""
    return _run_stages(read_table(spark, data_dir), data_dir)


@stored_result
def _run_stages(docs: DataFrame, data_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, data_dir))
    return final_stage(docs.sparkSession, docs, data_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
