"""Streaming byte-pair encoding (BPE) and decoding with bounded-memory transducers.

Future input can only change the last few tokens, and the required lookahead depends only on the
merge list (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Tokens before the
lookahead window are stable and are emitted.
"""

from __future__ import annotations

import codecs
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import get_byte_buffers

_NO_MERGE = sys.maxsize


class MergeTransducer:
    """Streaming BPE encoder that converts a word to token ids by applying ``merges`` in order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ) -> None:
        self._vocabulary = vocabulary
        self._word_end = word_end
        self._ranks: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        self._widths = {
            token_id: 1
            for token, token_id in vocabulary.items()
            if token[1:] in ("", word_end)
        }
        for first, second in merges:
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            if (
                left not in self._widths
                or right not in self._widths
                or merged in self._widths
            ):
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            self._widths[merged] = self._widths[left] + self._widths[right]
            self._ranks[left, right] = len(self._merged)
            self._merged.append(merged)
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Return the number of trailing characters whose tokens future input can still change.

        A change propagates left only through a merge whose right token is already unstable, so it
        follows chains of merges with increasing rank. ``chain_lengths`` holds the length of the
        longest chain ending at each token.
        """
        chain_lengths = defaultdict(int)
        for (left, right), merged in zip(self._ranks, self._merged):
            chain_lengths[left] = max(
                chain_lengths[left], self._widths[left] + chain_lengths[right]
            )
            chain_lengths[merged] = chain_lengths[left]
        return max(chain_lengths.values(), default=0)

    def encode(self, word: Iterable[str]) -> Iterator[int]:
        """Yield the word's token ids, buffering up to about twice the lookahead in characters."""
        characters = iter(word)
        token_to_id = self._vocabulary.__getitem__
        capacity = 2 * self.lookahead + 2
        buffer = list(islice(characters, capacity))
        while len(buffer) == capacity:
            # Exclude the last buffered character, which may need the end-of-word suffix.
            emitted_chars = 0
            stable_chars = capacity - 1 - self.lookahead
            for token in self._merge(list(map(token_to_id, buffer[:-1]))):
                if emitted_chars + self._widths[token] > stable_chars:
                    break
                emitted_chars += self._widths[token]
                yield token
            capacity += 0 if emitted_chars else self._widths[token]
            del buffer[:emitted_chars]
            buffer += islice(characters, capacity - len(buffer))
        if buffer:
            buffer[-1] += self._word_end
            yield from self._merge(list(map(token_to_id, buffer)))

    def _merge(self, tokens: list[int]) -> list[int]:
        get_rank = self._ranks.get
        merged_by_rank = self._merged
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE)), _NO_MERGE]
        while (rank := min(ranks)) != _NO_MERGE:
            idx = ranks.index(rank)
            del tokens[idx], ranks[idx]
            tokens[idx] = merged = merged_by_rank[rank]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], merged), _NO_MERGE)
            if idx + 1 < len(tokens):
                ranks[idx] = get_rank((merged, tokens[idx + 1]), _NO_MERGE)
        return tokens


class TextDecoder:
    """Incremental decoder from token ids to text. Buffers at most one incomplete UTF-8 character.

    With ``byte_level``, tokens represent raw bytes. Otherwise token strings are joined by spaces.
    """

    def __init__(self, vocabulary: Mapping[str, int], byte_level: bool) -> None:
        self._separator = b"" if byte_level else b" "
        alphabet = _build_byte_alphabet() if byte_level else {}
        # The last entry is the fallback for out-of-vocabulary ids.
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            is_bytes = all(character in alphabet for character in token)
            content = bytes(map(alphabet.get, token)) if is_bytes else token.encode()
            token_bytes[token_id] = self._separator + content
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield decoded text as chunks of ids arrive. Invalid UTF-8 is replaced with U+FFFD."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        skip_bytes = len(self._separator)
        for ids in chunks:
            content, _ = get_byte_buffers(
                self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
            )
            if len(content):
                yield utf8_decoder.decode(content[skip_bytes:].tobytes())
                skip_bytes = 0
        yield utf8_decoder.decode(b"", final=True)


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping used by byte-level vocabularies.

    Visible Latin-1 bytes represent themselves. The rest use code points starting at U+0100.
    """
    visible = {chr(code): code for code in range(33, 256) if chr(code).isprintable()}
    remapped = (code for code in range(256) if chr(code) not in visible)
    return visible | {chr(256 + i): code for i, code in enumerate(remapped)}
