"""Test caching in Python workers and verify that eviction does not change results."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import bpe
from tallyhouse.llm.execution import map_slices
from tallyhouse.llm.pieces import ID_TYPE, PieceEncoder
from tallyhouse.llm.queries import get_tokenizer_path


class FakeByteTokenizer:
    """Fake tokenizer that emits one ID per byte and records the pieces it receives."""

    def __init__(self) -> None:
        self.asked = []

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        self.asked += pieces
        return [np.array(list(piece), ID_TYPE).tobytes() for piece in pieces]


@pytest.mark.parametrize("memory_bytes", [0, 300, 5000, 2**20])
def test_encoding_is_correct_with_cache_collisions_and_overflow(memory_bytes):
    encoder = PieceEncoder(FakeByteTokenizer(), memory_bytes)
    rng = Random(memory_bytes)
    for _ in range(200):
        texts = ["".join(rng.choices("ab\0é .", k=rng.randrange(20))) for _ in range(3)]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            bytes(token_ids.tolist()).decode()
            for token_ids in np.split(ids, offsets[1:-1])
        ] == texts
    assert encoder.encode(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


def test_piece_is_encoded_once_until_cache_is_full():
    encoder = PieceEncoder(tokenizer := FakeByteTokenizer(), memory_bytes=1000)
    for text in ("word", "word", "x" * 1000, "word", "word"):
        encoder.encode(pa.array([text]))
    assert tokenizer.asked == [b"word", b"x" * 1000, b"word"]


def test_worker_codec_cache_is_cleared_between_jobs(spark):
    docs_df = spark.range(16, numPartitions=16).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert (
        len(
            bpe.encode_documents(
                docs_df, get_tokenizer_path("word_bpe_49k.json")
            ).collect()
        )
        == 16
    )
    cache_sizes_df = map_slices(
        docs_df,
        lambda _: {"codecs": [bpe._get_codec.cache_info().currsize]},
        "codecs int",
    )
    assert {row.codecs for row in cache_sizes_df.collect()} == {0}
