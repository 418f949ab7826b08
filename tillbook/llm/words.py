"""Word tokenisation, shingling and MinHash signatures for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    chain,
    deduplicate_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    to_utf8_buffers,
)

SHINGLE_WORDS = 5

_IS_NON_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_IS_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# UTF-8 (prefix, byte length) pairs for Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class Words:
    """Tokenised texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, preserving case and punctuation."""
        data, offsets = to_utf8_buffers(texts)
        return cls._runs(data, offsets, _IS_NON_SPACE.take(data))

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase alphanumeric words, ignoring case and punctuation."""
        data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
        in_word = _IS_ALPHANUMERIC.take(data)
        for prefix, length in _MULTIBYTE_PUNCTUATION:
            positions = np.flatnonzero(data == prefix[0])
            positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
            in_word[positions[:, None] + np.arange(length)] = False
        return cls._runs(data, offsets, in_word)

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all ``width``-word shingles in text order, and their offsets.

        A text with fewer words yields a single shingle of all its words, and a text with no words yields none.
        """
        counts = self.counts
        # Leading zeros do not affect a chained hash, so a left-padded short text hashes the same as its unpadded words.
        padded_offsets = lengths_to_offsets(
            np.where(counts > 0, np.maximum(counts, width), 0)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[1:] - counts, counts)] = self.hashes()
        hashes = padded
        for shift in range(1, width):
            hashes = chain(hashes[:-1], padded[shift:])
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        return hashes[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ], lengths_to_offsets(n_shingles)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``shingles`` of each text, and their offsets."""
        return deduplicate_lists(*self.shingles(width))


def permutation_multipliers(count: int) -> np.ndarray:
    """Return odd 32-bit multipliers, each defining a pseudorandom permutation of the ``truncate_hashes`` values."""
    return mix64(np.arange(count)).astype(np.uint32) | np.uint32(1)


def truncate_hashes(shingles: np.ndarray) -> np.ndarray:
    """Mix and truncate shingle hashes to 32 bits, which is enough to order them."""
    return mix64(shingles).astype(np.uint32)


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures, with one row for each of ``n_hashes`` permutations and one column per text."""
    hashes = truncate_hashes(shingles)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    signatures = np.zeros((n_hashes, len(offsets) - 1), np.uint32)
    signatures[:, non_empty] = [
        np.minimum.reduceat(hashes * factor, starts)
        for factor in permutation_multipliers(n_hashes)
    ]
    return signatures
