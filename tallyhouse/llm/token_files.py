"""Read and write a corpus as range-coded token ids, sorted by ascending ``doc_id``.

The output is a directory of Parquet part files, so Spark's commit protocol makes the write atomic
on any file system. Each row is a segment of whole documents. It holds their ids and lengths, the
partition id (``part``), the token offset within that partition, and the ``blocks`` encoded by
``range_coder.py``. A segment has one block unless a single document needs more, and can be decoded
independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, spark_partition_id
from tokenizers.decoders import ByteLevel

from tallyhouse.llm.arrays import to_binary_array, counts_to_offsets
from tallyhouse.llm.corpus import constant_array, select_texts
from tallyhouse.llm.execution import (
    Columns,
    cached_for_step,
    map_partitions,
    slice_batches,
)
from tallyhouse.llm.pieces import (
    ID_TYPE,
    PieceEncoder,
    broadcast_tokenizer,
    load_tokenizer,
)
from tallyhouse.llm.range_coder import MAX_IDS_PER_BLOCK, decode_block, encode_block

_SEGMENT_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "blocks array<binary>"
)
# Blocks are already compressed, and small row groups limit writer and reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#blocks.list.element": "false",
}
_PIECES_PER_CALL = 200


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = MAX_IDS_PER_BLOCK,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new shared directory.

    ``tokenizer_path`` is the JSON file of a byte-level tokenizer from the ``tokenizers`` library.
    A null or empty text encodes to just ``end_id``. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    if not 0 < block_ids <= MAX_IDS_PER_BLOCK:
        raise ValueError(f"block_ids must be between 1 and {MAX_IDS_PER_BLOCK}")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    tokenizer = load_tokenizer(tokenizer_bc.value)
    if tokenizer.normalizer is not None or not isinstance(tokenizer.decoder, ByteLevel):
        raise ValueError(
            f"the tokens of {tokenizer_path} do not stand for a text's own bytes"
        )
    pack = partial(_pack_segments, tokenizer_bc, end_id, block_ids)
    segments = map_partitions(
        select_texts(docs).orderBy("doc_id"), pack, _SEGMENT_SCHEMA
    )
    with_partition_id = segments.withColumn("part", spark_partition_id())
    with_partition_id.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus) and ``ids``.

    Token ids are little-endian unsigned 32-bit integers and include the end id. A corrupt block
    fails the job. A directory written from an empty corpus returns no rows.
    """
    segments = spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(path)
    token_counts = dict(segments.groupBy("part").sum("n_tokens").collect())
    parts = range(max(token_counts, default=0) + 1)
    part_offsets = counts_to_offsets(
        [token_counts.get(part, 0) for part in parts]
    ).tolist()
    start = get(constant_array(part_offsets, "bigint"), col("part")) + col("offset")
    with_start = segments.select(start.alias("start"), "doc_ids", "lengths", "blocks")
    return map_partitions(
        with_start, _unpack_segments, "doc_id bigint, start bigint, ids binary"
    )


@cached_for_step
def _get_encoder(tokenizer_json: str) -> PieceEncoder:
    """Return this Python worker's encoder, which is reused across tasks along with its cache."""
    tokenizer = load_tokenizer(tokenizer_json)
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(added_token.content.encode())

    def encode_pieces(pieces: list[bytes]) -> list[bytes]:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in _concat_pieces(pieces)
        )
        ids = np.fromiter(chain.from_iterable(encodings), ID_TYPE)
        offsets = np.searchsorted(
            counts_to_offsets(byte_lengths[ids]),
            counts_to_offsets(list(map(len, pieces))),
        )
        return to_binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()

    return PieceEncoder(encode_pieces)


def _concat_pieces(pieces: list[bytes]) -> Iterator[str]:
    """Concatenate pieces that meet at a word boundary, which halves their tokenization time."""
    split_points = [
        i
        for i, (previous, piece) in enumerate(pairwise(pieces), 1)
        if not (
            i % _PIECES_PER_CALL and piece[:1].isspace() and previous[-1:].isalnum()
        )
    ]
    for start, end in pairwise([0, *split_points, len(pieces)]):
        yield b"".join(pieces[start:end]).decode()


def _pack_segments(
    tokenizer_bc: Broadcast,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        ids, offsets = _get_encoder(tokenizer_bc.value).encode(batch["text"])
        terminated = np.insert(ids, offsets[1:], end_id)
        starts = offsets + np.arange(len(offsets))
        return zip(batch["doc_id"].to_pylist(), np.split(terminated, starts[1:-1]))

    def build_segment() -> Columns:
        ids = np.concatenate(list(buffer.values()))
        return {
            "offset": [n_written],
            "n_tokens": [n_buffered],
            "doc_ids": [list(buffer)],
            "lengths": [list(map(len, buffer.values()))],
            "blocks": [
                list(
                    map(
                        encode_block,
                        np.split(ids, range(block_ids, n_buffered, block_ids)),
                    )
                )
            ],
        }

    buffer, n_buffered, n_written = {}, 0, 0
    for doc_id, ids in chain.from_iterable(map(tokenize_batch, slice_batches(batches))):
        if buffer and n_buffered + len(ids) > block_ids:
            yield build_segment()
            buffer, n_buffered, n_written = {}, 0, n_written + n_buffered
        buffer[doc_id] = ids
        n_buffered += len(ids)
    if buffer:
        yield build_segment()


def _unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            ids = np.concatenate([decode_block(block.as_py()) for block in blocks])
            offsets = counts_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise ValueError(
                    "a segment's document lengths do not add up to its ids"
                )
            yield {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "ids": to_binary_array(ids, offsets),
            }
