"""Test on a synthetic corpus that each pipeline stage removes only the documents it targets."""

from pathlib import Path
from random import Random

import corpus_pipeline
from tallyhouse.llm.queries import read_table
from tallyhouse.scratch import materialize
from tests.comparison import get_input_files, collect_sorted
from tests.llm.samples import generate_text, read_texts, write_corpus

RESULT_COLUMNS = ["doc_id", "n_tokens", "ids", "decoded_sha256"]


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    rng = Random(5)
    texts = {n: generate_text(rng, 150) for n in range(40)}
    question = generate_text(rng, 20)
    low_quality = {
        n: generate_text(rng, 80).upper().replace(" ", "### ") for n in range(100, 120)
    }
    injected = {
        200: texts[1].capitalize(),
        201: f"{texts[2]} more",
        202: texts[3][:99] + question,
    }
    labels = [(n, int(n in texts)) for n in [*texts, *low_quality][3:-3]]
    data_dir = write_corpus(
        tmp_path,
        list((texts | low_quality | injected).items()),
        labels,
        [(1, question)],
    )

    docs_df, dropped_ids = read_table(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.columns == RESULT_COLUMNS or set(
            collect_sorted(output_df)
        ) <= set(collect_sorted(docs_df))
        dropped_ids.append(
            [
                n
                for (n,) in collect_sorted(
                    docs_df.join(output_df, "doc_id", "anti"), "doc_id"
                )
            ]
        )
        docs_df = output_df
    assert (
        dropped_ids == [list(low_quality), [200], [201], [202], []]
        and docs_df.columns == RESULT_COLUMNS
    )


def test_handles_edge_cases_and_cleans_up_intermediate_files(spark, awkward):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    files_before = list_checkpoint_files()
    result_df = corpus_pipeline.run(spark, awkward.given)
    assert list_checkpoint_files() - files_before == get_input_files(result_df)
    texts = read_texts(awkward.meant)
    output_texts = [texts[doc_id] for (doc_id,) in collect_sorted(result_df, "doc_id")]
    assert len(output_texts) == len(set(output_texts)) > 12 and not any(
        "!!!" in text for text in output_texts
    )


def test_empty_corpus_returns_empty_result(spark, no_documents):
    result_df = corpus_pipeline.run(spark, no_documents)
    assert result_df.columns == RESULT_COLUMNS and result_df.isEmpty()
