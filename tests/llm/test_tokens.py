"""Test the BPE transducers, range coder and token files with synthetic texts and injected corruption."""

import json
from itertools import count, islice, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models

from tallyhouse.llm.bpe import decode_documents, encode_documents
from tallyhouse.llm.queries import get_tokenizer_path
from tallyhouse.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.transducers import MergeTransducer, TextDecoder
from tests.comparison import collect_sorted
from tests.llm.samples import create_documents_df

TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'aZ9éàßİΣ\u0301\u0345한🌿",
    *("the", "'s", "'ll", "ing", "<|endoftext|>", "<|", "\u1100\u1161"),
]


def generate_random_texts(seed: int) -> list[str]:
    rng = Random(seed)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)
    ]
    return [*texts, "".join(rng.choices("etaoin", k=9000)), "-" * 3001, "é" * 2000]


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = Random(seed)
    tokens = ["a", "b", "a$", "b$"]
    merges = []
    while len(merges) < seed % 10 + 1:
        left, right = rng.choices(tokens, k=2)
        if "$" not in left and left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = dict(zip(tokens, count()))
    reference_bpe = models.BPE(vocabulary, merges, end_of_word_suffix="$")
    transducer = MergeTransducer(vocabulary, merges, "$")
    for letters in [
        *product("ab", repeat=9),
        *(rng.choices("ab", k=400) for _ in range(20)),
    ]:
        word = "".join(letters)
        assert list(transducer.encode(word)) == [
            token.id for token in reference_bpe.tokenize(word)
        ]


def test_lookahead_spans_merge_chain_and_stays_bounded():
    letters = "abcdefgh"
    merges = list(zip(letters, letters[1:]))[::-1]
    vocabulary = dict(zip([*letters, *map("".join, merges)], count()))
    transducer = MergeTransducer(vocabulary, merges)
    assert transducer.lookahead == 7
    assert next(transducer.encode(letters)) != next(transducer.encode(letters[:-1]))

    read_counter = count()
    infinite_stream = (letters[i % 8] for i in read_counter)
    assert len(list(islice(transducer.encode(infinite_stream), 1000))) == 1000
    assert next(read_counter) <= 2000 + 2 * transducer.lookahead + 2


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="two earlier ones"):
        MergeTransducer({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


def test_decoding_is_independent_of_chunk_boundaries():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    decoder = TextDecoder(tokenizer.get_vocab(), byte_level=True)
    rng = np.random.default_rng(0)
    with_unknown_id = np.array([*tokenizer.encode("🌿日本語é").ids, 10**6])
    for ids in [with_unknown_id, *rng.integers(300, size=(99, 9))]:
        expected = tokenizer.decode(ids.tolist())
        assert (
            "".join(decoder.decode(ids[:, None]))
            == "".join(decoder.decode([ids]))
            == expected
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer_on_random_unicode(spark, name):
    tokenizer_path = get_tokenizer_path(name)
    texts = generate_random_texts(1)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    encoded_df = encode_documents(create_documents_df(spark, texts), tokenizer_path)
    assert [
        np.frombuffer(ids, "<u4").tolist() for _, ids in collect_sorted(encoded_df)
    ] == expected
    decoded_texts = [
        text for _, text in collect_sorted(decode_documents(encoded_df, tokenizer_path))
    ]
    assert decoded_texts == tokenizer.decode_batch(expected, skip_special_tokens=False)


def test_rejects_tokenizer_requiring_context_across_word_boundaries(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="beyond the end of a word"):
        encode_documents(create_documents_df(spark, []), str(tmp_path / "other.json"))


@pytest.mark.parametrize("length", [1, 2, 511, 513, 100_003])
@pytest.mark.parametrize("kinds", [1, 3, 200_000])
def test_block_round_trip_is_lossless(length, kinds):
    ids = np.random.default_rng(length).integers(kinds, size=length)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_compresses_predictable_sequences():
    def measure_bits_per_id(ids) -> float:
        block = encode_block(np.array(ids))
        assert decode_block(block).tolist() == list(ids)
        return 8 * len(block) / len(ids)

    # This recurrence visits every ID pair but one, so an order-1 context has no predictive power.
    # Lanes of 511 IDs are out of phase with its period of 960, so they can reuse each other's statistics.
    order2_ids = [0, 1]
    while len(order2_ids) < 391 * 511:
        order2_ids.append((order2_ids[-1] + 7 * order2_ids[-2]) % 31)
    rng = np.random.default_rng(0)
    assert measure_bits_per_id(rng.geometric(0.5, 200_000)) < 2.4
    assert measure_bits_per_id(np.arange(200_000) * 7 % 1000) < 1
    assert (
        measure_bits_per_id(order2_ids) < 1
        and measure_bits_per_id(rng.permutation(order2_ids)) > 4.5
    )


def test_detects_block_truncation_and_bit_flips():
    block = encode_block(np.arange(100) % 7)
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 16]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_files_are_sorted_by_doc_id_and_long_documents_span_blocks(
    spark, tmp_path, as_if_large
):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    texts = generate_random_texts(2)
    output_dir = tmp_path / "tokens"
    write_token_files(
        create_documents_df(spark, texts).repartition(3),
        str(output_dir),
        tokenizer_path,
        7,
        block_ids=3000,
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    expected_ids = [token for encoding in encodings for token in (*encoding.ids, 7)]

    segments = pq.read_table(sorted(output_dir.glob("*.parquet")))["blocks"].to_pylist()
    assert max(map(len, segments)) > 1
    assert [
        token
        for blocks in segments
        for block in blocks
        for token in decode_block(block)
    ] == expected_ids
    rows = collect_sorted(read_token_files(spark, str(output_dir)))
    assert (
        b"".join(ids for _, _, ids in rows) == np.array(expected_ids, "<u4").tobytes()
    )
    end_offsets = np.cumsum([len(encoding) + 1 for encoding in encodings])
    assert [start for _, start, _ in rows] == [0, *end_offsets[:-1]]
