"""Tokenizer file loading and batch encoding of texts with a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from marquee.llm.batches import lengths_to_offsets, pack_binary, unpack_binary
from marquee.llm.memo import MAX_WORD_BYTES, CACHE_SLOTS, RaggedArray, WordCache
from marquee.sources.folders import read_text

# UTF-8 lead bytes of possible whitespace characters: ASCII up to the space, U+0085, U+00A0, U+1680 to U+3000.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a `tokenizers` file as a JSON string. A path without a scheme is local; executors do not need access."""
    return read_text(spark, path if ":/" in path else f"file://{os.path.abspath(path)}")


def require_byte_level(definition: str) -> None:
    """Raise ValueError if the tokenizer's tokens could span the boundaries that `WordEncoder` splits on."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsafe_tokens = any(
        t["lstrip"] or t["rstrip"] or set(t["content"]) & set(" \n.,")
        for t in config["added_tokens"]
    )
    if config["normalizer"] or not is_supported or has_unsafe_tokens:
        raise ValueError(
            "Expected a byte-level tokenizer with no normalizer, no prefix space and plain added tokens"
        )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets guaranteed to be token boundaries regardless of wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    follows_letter = (before | 0x20) - ord("a") < 26
    is_boundary[1:-1] = (
        ((after == ord(" ")) | (after == ord("\n"))) & (before > 0x20) & (before < 0x7F)
    )
    is_boundary[1:-1] |= ((after == ord(".")) | (after == ord(","))) & follows_letter
    spaces = np.flatnonzero(before == ord(" "))
    is_boundary[spaces[~_MAY_START_SPACE[after[spaces]]]] = True
    return is_boundary


class WordEncoder:
    """Produces the same token ids as the tokenizer, but caches them per word and calls it only on cache misses.

    Texts are split at boundaries that no byte-level token can span: between a letter and punctuation, between a
    visible character and whitespace, and before a word's leading space.
    """

    def __init__(self, definition: str, slots: int = CACHE_SLOTS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._ids_of = WordCache(
            self._ask, np.min_scalar_type(self.id_count), MAX_WORD_BYTES, slots
        )

    def _ask(self, words: pa.Array) -> RaggedArray:
        strings = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunks = [strings[start : start + 256] for start in range(0, len(strings), 256)]
        encodings = self._tokenizer.encode_batch_fast(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), unpack_binary(words)[1]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = unpack_binary(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = self._ids_of(pack_binary(data, boundaries))
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> WordEncoder:
    """Return this Python worker's cached encoder. Parallelism is off by default because a Spark task gets one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)
