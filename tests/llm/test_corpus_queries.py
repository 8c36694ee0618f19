"""Test corpus queries against SQL, Python or tokenizer output on real, edge-case and empty data."""

import struct
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tests.comparison import assert_matches_sql, collect_sorted
from tests.llm.samples import split_alphanumeric, read_texts, split_on_whitespace

REFERENCE_SQL = {
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.jaccard_join: queries.SIMILARITY_COMPONENTS_SQL,
    queries.decontamination: queries.BENCHMARK_HITS_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.exact_dedup: queries.EXACT_DEDUP_SQL,
}


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(query(spark, corpus.given), REFERENCE_SQL[query], corpus.meant)


def test_sharding_balances_shards_and_colocates_duplicates(spark, corpus):
    texts = read_texts(corpus.meant)
    rows = collect_sorted(queries.sharding(spark, corpus.given))
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    slots_by_shard = defaultdict(list)
    shard_sizes = defaultdict(int)
    group_sizes = defaultdict(int)
    for doc_id, size, _, _, shard, slot, _ in rows:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
        group_sizes[texts[doc_id], shard] += size
    assert len(group_sizes) == len(set(texts.values()))
    assert sorted(slots_by_shard) == list(range(min(24, len(group_sizes))))
    for shard, slots in slots_by_shard.items():
        assert sorted(slots) == list(range(len(slots)))
        assert shard_sizes[shard] <= sum(shard_sizes.values()) / 24 + max(
            group_sizes.values()
        )


def test_token_files_round_trip_token_ids(spark, corpus):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    expected, offset = [], 0
    for doc_id, text in read_texts(corpus.meant).items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert collect_sorted(queries.token_files(spark, corpus.given)) == expected


def test_bpe_round_trip_matches_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in read_texts(corpus.meant).items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            pack_token_ids(token_ids),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(queries.bpe_round_trip(spark, corpus.given)) == expected


def test_license_scan_finds_all_mentions(spark, corpus):
    license_labels = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for doc_id, text in read_texts(corpus.meant).items():
        words = split_alphanumeric(text)
        matches = {
            position: label
            for position in range(len(words))
            for length in (2, 3)
            if (
                label := license_labels.get(
                    " ".join(words[position : position + length])
                )
            )
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *match_bounds, labels))
    rows = collect_sorted(queries.license_scan(spark, corpus.given))
    assert [row[:6] for row in rows] == expected
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_quality_classifier_scores_all_documents_by_text_only(spark, corpus):
    texts = read_texts(corpus.meant)
    rows = collect_sorted(queries.quality_classifier(spark, corpus.given))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in texts
    ]
    assert len({(texts[doc_id], score) for doc_id, _, score, _ in rows}) == len(
        {*texts.values()}
    )
    for doc_id, _, score, predicted in rows:
        assert 0 <= score <= bool(split_on_whitespace(texts[doc_id])) and predicted == (
            score >= 0.7
        )
