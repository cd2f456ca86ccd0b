"""Vectorized word tokenization for batches of texts. Words are delimited by spaces, tabs and ASCII line breaks."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from hashmark.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_object_array,
    to_byte_buffer,
)

_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (0x20 or 0x09 to 0x0D)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class TokenizedTexts:
    """The words of a batch of texts, indexed as one flat sequence. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains the words from `offsets[t]` up to `offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_offsets = to_byte_buffer(texts)
        self.in_word = is_word_byte(self.data)
        continues_word = np.zeros(len(self.data) + 1, dtype=bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_object_array(self.encoded.dictionary)),
            dtype=np.uint64,
        )
        return distinct_hashes[self.encoded.indices.to_numpy()]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` consecutive words within a single text."""
        last_word_text = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(last_word_text)] == last_word_text)

    def window_hashes(
        self, starts: np.ndarray, width: int, lane: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the `width` words at each start. Lanes 0 and 1 use independent mixing constants."""
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for offset in range(width):
            hashes += self.hashes[offset:].take(starts)
            hashes *= _HASH_MULTIPLIERS[lane]
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words that fall within any of the given windows."""
        is_covered = np.zeros(len(self), dtype=bool)
        for offset in range(width):
            is_covered[offset:][starts] = True
        return is_covered
