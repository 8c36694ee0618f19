"""Helpers for building small test corpora. All texts, labels and benchmark items are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "École ÉCOLE straße İstanbul ΟΔΟΣ e\u0301 \u0301",
    "école école straße İstanbul ΟΔΟΣ e\u0301 \u0301",
    "no\u00a0break\u2003 em \x85 next\u2028line \x1c unit \x00 nul 🌿 日本語。",
    "it's we'll <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> 12,345.6 wait... x.,y  \n\n end ",
]

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "words",
    "line",
    "content",
    "keep_id",
    "size",
    "ids",
    "_row",
    "unwanted_id",
)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"\S+", text or "", re.ASCII)


def split_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def generate_text(rng: Random, num_words: int) -> str:
    syllables = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "on")
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) + rng.choice(separators)
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_words = [f"new{rng.randrange(99)}"] * rng.randint(0, 1)
        words[index : index + rng.randint(0, 1)] = new_words
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return spark.createDataFrame(
        _to_arrow_table(rows, doc_id=pa.int64(), text=pa.string())
    )


def create_benchmark_df(spark: SparkSession, items: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(items, item_id=pa.int64(), text=pa.string())
    )


def build_edge_case_corpus() -> tuple[dict[int, str | None], list[tuple], list[tuple]]:
    """Return texts by ID, labels and benchmark items.

    The texts include duplicates, shared passages and one very large document.
    """
    rng = Random(1)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 30)
    question = generate_text(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000) + passage,
        "x" * 30_000,
        "la " * 500,
    ]
    texts += (
        [base_text] * 40
        + [base_text.upper()]
        + [apply_random_edits(rng, base_text, n % 7) for n in range(30)]
    )
    texts += [
        f"  Shared HEADER line\r\n{generate_text(rng, 40)}\n{passage}\nshort"
        for _ in range(12)
    ]
    texts += [
        f"{generate_text(rng, 9)}{question.upper()} under the MIT license",
        "shared header LINE",
    ]
    texts += [generate_text(rng, 50).replace(" ", "!!! ") for _ in range(12)]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 10**6), len(texts) - 2)]
    corpus = dict(zip(rng.sample(doc_ids, len(doc_ids)), texts))
    labels = [
        (doc_id, int("!!!" not in (text or ""))) for doc_id, text in corpus.items()
    ]
    benchmark_items = [(10, question), (9, question[20:]), (9, "One, two")]
    benchmark_items += [(None, "la la"), (3, None), (4, "?")]
    return corpus, [*labels, (None, 1), (-99, 0), (-98, None)], benchmark_items


def write_corpus(
    data_dir: Path, rows: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    """Write a Parquet corpus. Documents span three files and include the conflicting columns."""
    (data_dir / "documents.parquet").mkdir()
    for part in range(3):
        table = _to_arrow_table(rows[part::3], doc_id=pa.int64(), text=pa.string())
        for name in CONFLICTING_COLUMNS:
            table = table.append_column(
                name, pa.array([name] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / "documents.parquet" / f"{part}.parquet")
    pq.write_table(
        _to_arrow_table(labels, doc_id=pa.int64(), quality=pa.int32()),
        data_dir / "labels.parquet",
    )
    benchmark_table = _to_arrow_table(
        benchmark_items, item_id=pa.int64(), text=pa.string()
    )
    pq.write_table(benchmark_table, data_dir / "benchmark.parquet")
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    """Read document texts keyed and sorted by ID, replacing null texts with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def _to_arrow_table(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
