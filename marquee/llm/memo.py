"""A fixed-size cache for per-word tokenizer output."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marquee.llm.batches import lengths_to_offsets, concat_ranges, unpack_binary
from marquee.llm.words import load_bytes, splitmix64

CACHE_SLOTS = 2**19
MAX_WORD_BYTES = 15

RaggedArray = tuple[np.ndarray, np.ndarray]


class WordCache:
    """Direct-mapped cache for a function that maps words to a ragged array of (values, offsets).

    Each short word hashes to one slot and evicts any previous entry. Slots store the full word, so a collision never
    returns a wrong result. A word of at most `MAX_WORD_BYTES` must not produce more than `width` values.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], RaggedArray],
        dtype: type | str,
        width: int,
        slots: int = CACHE_SLOTS,
    ) -> None:
        self._compute, self._width = compute, width
        self._words = np.zeros((slots, 2), np.uint64)
        self._lengths = np.zeros(slots, np.uint8)
        self._values = np.zeros(slots * width, dtype)

    def __call__(self, words: pa.Array) -> RaggedArray:
        """Return the results for `words`, computing any cache misses. Every word must be non-empty."""
        data, byte_offsets = unpack_binary(words)
        byte_lengths = np.diff(byte_offsets)
        key_low = load_bytes(data, byte_offsets[:-1], byte_lengths)
        key_high = load_bytes(
            data, byte_offsets[:-1] + 8, np.minimum(byte_lengths, MAX_WORD_BYTES) - 8
        )
        key_high |= np.minimum(byte_lengths, MAX_WORD_BYTES + 1).view(np.uint64) << 56
        slots = (splitmix64(splitmix64(key_low) + key_high) % len(self._words)).view(
            np.int64
        )
        cached_keys = self._words.take(slots, axis=0)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != key_low) | (cached_keys[:, 1] != key_high)
        )

        encoded_misses = words.take(misses).dictionary_encode()
        computed, computed_offsets = self._compute(encoded_misses.dictionary)
        codes = encoded_misses.indices.to_numpy()
        lengths = self._lengths.take(slots).astype(np.int64)
        lengths[misses] = np.diff(computed_offsets)[codes]
        offsets = lengths_to_offsets(lengths)
        values = self._values.take(
            concat_ranges(slots * self._width, lengths), mode="clip"
        )
        values[concat_ranges(offsets[misses], lengths[misses])] = computed[
            concat_ranges(computed_offsets[codes], lengths[misses])
        ]

        cacheable = misses[byte_lengths[misses] <= MAX_WORD_BYTES]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        inserts = cacheable[first_indices]
        self._words[target_slots], self._lengths[target_slots] = (
            np.column_stack([key_low[inserts], key_high[inserts]]),
            lengths[inserts],
        )
        self._values[concat_ranges(target_slots * self._width, lengths[inserts])] = (
            values[concat_ranges(offsets[inserts], lengths[inserts])]
        )
        return values, offsets
