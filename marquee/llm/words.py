"""Vectorized word splitting and 64-bit word and n-gram hashing for text batches, without a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    unpack_binary,
)

_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 permutation to unsigned 64-bit integers."""
    values = values + _SPLITMIX_GAMMA
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def load_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to eight bytes at each start offset as a uint64. An offset may be up to eight bytes past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 8, "<u8", padded, strides=1)[
        starts
    ] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    `data` holds the UTF-8 bytes with a space after each text. Text t is data[text_offsets[t]:text_offsets[t + 1]] and
    contains words offsets[t] to offsets[t + 1] (exclusive). Word w is data[starts[w]:ends[w]].
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = unpack_binary(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        in_word = (self.data > 0x0D) & (self.data != 0x20) | (self.data < 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in eight-byte blocks."""
        lengths = self.ends - self.starts
        num_blocks = (lengths + 7) >> 3
        block_offsets = 8 * concat_ranges(0, num_blocks)
        remaining = np.repeat(lengths, num_blocks) - block_offsets
        blocks = load_bytes(
            self.data, np.repeat(self.starts, num_blocks) + block_offsets, remaining
        )
        return segment_sums(
            splitmix64(splitmix64(blocks) + remaining.view(np.uint64)),
            lengths_to_offsets(num_blocks),
            np.uint64,
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the window of `width` words at each start index."""
        hashes = np.full(len(starts), width, np.uint64)
        for offset in range(width):
            hashes *= _SPLITMIX_GAMMA
            hashes += self.hashes[offset:][starts]
        return splitmix64(hashes)
