"""BPE encoding and decoding of documents, using the transducers in ``transducers.py``.

Tokenizers are JSON files in the ``tokenizers`` library's format. That library handles
normalization and pre-tokenization, so Unicode behavior matches it exactly; merging and decoding
are implemented here. Token ids are stored in a binary column as little-endian unsigned 32-bit
integers. No text is shuffled.
"""

from __future__ import annotations

import json
import re
import struct
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import to_binary_array, get_byte_buffers
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.execution import Columns, cached_for_step, map_slices
from tallyhouse.llm.pieces import (
    ID_TYPE,
    PieceEncoder,
    broadcast_tokenizer,
    load_tokenizer,
)
from tallyhouse.llm.transducers import MergeTransducer, TextDecoder

_DECODE_CHUNK_SIZE = 2**14
_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``ids``, plus the decoded ``text`` if ``decode``.

    No tokens are added, and there is no truncation or padding. Special tokens in the text map to
    their own ids. Null or empty text yields no ids. Rows with a null ``doc_id`` are dropped, and
    the rest are deduplicated by ``doc_id``.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id bigint, ids binary" + (", text string" if decode else "")
    return map_slices(
        select_texts(docs), partial(_encode_batch, tokenizer_bc, decode), schema
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null and unknown ids produce no text."""
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    tokens_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return map_slices(
        tokens_df, partial(_decode_batch, tokenizer_bc), "doc_id bigint, text string"
    )


class _Codec:
    """Encoder and decoder for a byte-level BPE tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        word_suffix = model.get("end_of_word_suffix") or ""
        _check_supported(config, word_suffix)
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._transducer = MergeTransducer(model["vocab"], merges, word_suffix)
        self._added = {token["content"]: token["id"] for token in added_tokens}
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_at_added = re.compile(
            f"({'|'.join(added_patterns) or '(?!)'})"
        ).split

        tokenizer = load_tokenizer(
            json.dumps(config | {"model": _EMPTY_BPE_MODEL, "added_tokens": []})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = TextDecoder(
            model["vocab"] | self._added, bool(config["decoder"])
        )
        self.encode = PieceEncoder(partial(map, self._encode_piece)).encode

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = []
        for part in self._split_at_added(piece.decode()):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split_words(self._normalize(part)):
                    ids += self._transducer.encode(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        texts = []
        for start, end in pairwise(offsets.tolist()):
            chunk_ranges = pairwise([*range(start, end, _DECODE_CHUNK_SIZE), end])
            texts.append(
                "".join(
                    self._decoder.decode(ids[low:high] for low, high in chunk_ranges)
                )
            )
        return texts


def _check_supported(config: dict, word_suffix: str) -> None:
    model = config["model"]
    decoder = config["decoder"]
    symbols = {
        byte + suffix for byte in ByteLevel.alphabet() for suffix in ("", word_suffix)
    }
    unsupported_flags = ("single_word", "lstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or not symbols <= model["vocab"].keys()
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


# Python workers are reused across tasks, so cache the codec along with its memoized results.
_get_codec = cached_for_step(_Codec)


def _encode_batch(
    tokenizer_bc: Broadcast, decode: bool, batch: pa.RecordBatch
) -> Columns:
    codec = _get_codec(tokenizer_bc.value)
    ids, offsets = codec.encode(batch["text"])
    columns = {"doc_id": batch["doc_id"], "ids": to_binary_array(ids, offsets)}
    return columns | {"text": codec.decode(ids, offsets)} if decode else columns


def _decode_batch(tokenizer_bc: Broadcast, batch: pa.RecordBatch) -> Columns:
    id_bytes, offsets = get_byte_buffers(batch["ids"])
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("ids must be whole 32-bit integers")
    texts = _get_codec(tokenizer_bc.value).decode(
        id_bytes.view(ID_TYPE), offsets // ID_TYPE.itemsize
    )
    return {"doc_id": batch["doc_id"], "text": texts}
