"""Tokenize text and count tokens using a public byte-level BPE vocabulary."""

import base64
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from tillbook.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    make_text_udf,
    to_utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern, applied before BPE merges. A space followed by non-whitespace always starts a new piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes that can never start a whitespace character.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)

# The tokenizer's regex overflows its stack on a run of about a million whitespace characters, so long runs are chunked.
_LONG_WHITESPACE_PATTERN = re.compile(r"(?<!\s)\s{100000,}")
_WHITESPACE_CHUNK_SIZE = 100_000

# Each distinct word in a batch is tokenized only once, so large batches are more efficient.
_COUNT_BATCH_BYTES = 2**22


class Tokenizer:
    """A BPE tokenizer loaded from a ``.tiktoken`` rank file, by default the one in ``$TOKENIZER_DIR``.

    The file is read once and broadcast, so executors do not need access to it. No special tokens are defined.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        lines = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = [len(token) for token in ranks]
        encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._vocabulary = spark.sparkContext.broadcast((encoding, token_lengths))

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in a text, or 0 for null."""
        return make_text_udf(self._counts, "long", _COUNT_BATCH_BYTES)(text)

    def encode(self, text: Column | str) -> Column:
        """Return the token ids of a text, or an empty array for null."""
        return make_text_udf(self._ids, "array<int>")(text)

    def _encode(self, text: str) -> np.ndarray:
        boundaries = [
            offset
            for run in _LONG_WHITESPACE_PATTERN.finditer(text)
            for offset in range(run.start(), run.end() - 1, _WHITESPACE_CHUNK_SIZE)
        ]
        chunks = (
            text[start:end] for start, end in pairwise([0, *boundaries, len(text)])
        )
        encoding, _ = self._vocabulary.value
        return np.concatenate(
            [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
        )

    def _ids(self, texts: pa.Array) -> pa.Array:
        ids = [self._encode(text or "") for text in texts.to_pylist()]
        return to_list_array(
            np.concatenate(ids, dtype=np.int32, casting="unsafe"),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _counts(self, texts: pa.Array) -> pa.Array:
        """Count tokens by splitting at guaranteed token boundaries and tokenizing the distinct words as one text."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data) - 1] = (
            data[:-1] == ord(" ")
        ) & _IS_NON_SPACE_LEAD_BYTE.take(data[1:])
        is_boundary[offsets[1:] - 1] = False
        is_word = is_boundary.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = is_word[boundaries[:-1]]
        chunks = pa.Array.from_buffers(
            pa.large_string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )

        words = chunks.filter(is_word).dictionary_encode()
        word_data, word_offsets = to_utf8_buffers(words.dictionary)
        token_offsets = lengths_to_offsets(
            self._vocabulary.value[1].take(self._encode(word_data.tobytes().decode()))
        )
        counts = np.empty(len(chunks), np.int64)
        counts[is_word] = np.diff(token_offsets.searchsorted(word_offsets)).take(
            words.indices.to_numpy()
        )
        counts[~is_word] = [
            len(self._encode(leading_chunk))
            for leading_chunk in chunks.filter(~is_word).to_pylist()
        ]
        return pa.array(list_sums(counts, boundaries.searchsorted(offsets), np.int64))
