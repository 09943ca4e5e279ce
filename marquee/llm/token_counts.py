"""Exact token counts from a tokenizer compiled into finite-state transducers, in a single scan with no shuffle."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct
from tokenizers import Tokenizer

from marquee.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    segment_sums,
    make_text_udf,
    unpack_binary,
)
from marquee.llm.expressions import text_or_empty, with_struct_fields
from marquee.llm.memo import RaggedArray, WordCache
from marquee.llm.transducers import (
    CHARACTER_CLASSES,
    LETTER,
    MARK,
    NUMBER,
    SPACE,
    SPLIT_PATTERN,
    BpeMerger,
    PreTokenizer,
)
from marquee.llm.vocabulary import read_tokenizer

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": SPLIT_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Latin letters and common punctuation are already NFC-normalized and lowercase identically in every Unicode version.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f\u2010-\u205e]")
_UNCLASSIFIED = 255


def _require_supported_tokenizer(definition: str) -> None:
    config = json.loads(definition)
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    byte_options = [
        (step["type"], step.get("add_prefix_space"), step.get("use_regex"))
        for step in steps[1:]
    ]
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (steps[:1], byte_options)
        != ([_SPLIT_PRE_TOKENIZER], [("ByteLevel", False, False)])
        or not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            t[option]
            for t in config["added_tokens"]
            for option in ("normalized", "single_word")
        )
    ):
        raise ValueError(
            "Expected a lower-casing byte-level BPE tokenizer with word ends and the usual split pattern"
        )


def _merges_as_symbols(model: dict) -> list[tuple[str, str]]:
    """Convert merge rules to `BpeMerger` symbols. The tokenizer file encodes each byte as a printable character."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))

    def to_symbols(token: str) -> str:
        stem = token.removesuffix(model["end_of_word_suffix"])
        decoded = stem.translate(byte_decoder)
        return decoded if stem == token else decoded[:-1] + chr(ord(decoded[-1]) + 256)

    rules = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    return [(to_symbols(left), to_symbols(right)) for left, right in rules]


class TokenCounter:
    """Computes exact token counts, calling the tokenizer only to normalize text and classify unseen characters."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._classes = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        self._classes[list(map(ord, CHARACTER_CLASSES))] = range(len(CHARACTER_CLASSES))
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(_merges_as_symbols(config["model"]))
        self._counts_of = WordCache(self._count_pieces, np.uint32, 1)

    def _count_pieces(self, pieces: pa.Array) -> RaggedArray:
        data, offsets = unpack_binary(pieces)
        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] += 256
        return segment_sums(self._merger.count(symbols.tolist()), offsets), np.arange(
            len(offsets)
        )

    def _normalize(self, text: str) -> str:
        return (
            self._normalizer.normalize_str(text)
            if _NON_LATIN_PATTERN.search(text)
            else text.lower()
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, according to the tokenizer's own Unicode tables."""
        classes = self._classes.take(code_points)
        unclassified = np.flatnonzero(classes == _UNCLASSIFIED)
        for code_point in np.unique(code_points[unclassified]):
            pieces = self._pre_tokenizer.pre_tokenize_str(f"a{chr(code_point) * 2}a")
            self._classes[code_point] = {1: LETTER, 2: SPACE, 3: MARK, 4: NUMBER}[
                len(pieces)
            ]
        classes[unclassified] = self._classes[code_points[unclassified]]
        return classes

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        )
        stripped, special_counts = zip(
            *(self._special.subn(" ", text) for text in decoded)
        )
        normalized = [f"{self._normalize(text)} " for text in stripped]
        joined = "".join(normalized)
        classes = self._classify(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        starts = np.flatnonzero(self._splitter.piece_starts(classes))

        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data >> 6 != 2)[starts], len(data))
        non_space = classes[starts] != SPACE
        counts, _ = self._counts_of(pack_binary(data, byte_offsets).filter(non_space))
        return (
            segment_sums(
                counts,
                np.searchsorted(
                    starts[non_space], lengths_to_offsets(list(map(len, normalized)))
                ),
            )
            + special_counts
        )


_get_cached_counter = lru_cache(maxsize=1)(TokenCounter)


def _count(definition: str, texts: pa.Array) -> pa.Array:
    return pa.array(_get_cached_counter(definition).count(texts))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to every row, including duplicates.

    The count matches the `tokenizers` library's output for the full text, without truncation, padding or added
    special tokens. A special token that appears in the text counts as one. Both columns are 0 for null or empty text.
    """
    definition = read_tokenizer(docs.sparkSession, tokenizer_path)
    _require_supported_tokenizer(definition)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _count(broadcast_definition.value, texts),
        "long",
    )
    text = text_or_empty(text_col)
    counts = struct(
        octet_length(text).cast("long").alias("n_bytes"),
        count_udf(text).alias("n_tokens"),
    )
    return with_struct_fields(docs, counts, ["n_bytes", "n_tokens"])
