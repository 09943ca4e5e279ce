"""Passage-level deduplication: remove passages seen in an earlier document, using difference-cover anchors.

A difference cover modulo v is a set of residues whose pairwise differences yield every residue. For any two
occurrences of a passage, some shift of fewer than v words moves both start positions into the cover. A duplicate
window of w words therefore contains an anchor of w - v + 1 words that is hashed in both texts, so only anchors need to
be compared across the corpus. Each duplicate anchor is then expanded to its surrounding windows, which are compared in
full. Documents are never compared pairwise, so the cost per occurrence is independent of the number of duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, xxhash64

from marquee.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_offsets,
    segment_sums,
    make_text_udf,
)
from marquee.llm.expressions import column, text_or_empty, with_struct_fields
from marquee.llm.repeats import Occurrences, Repeats, bucket_count, find_repeats
from marquee.llm.scratch import materialize_to_scratch, workspace
from marquee.llm.words import Words

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_DOC_SPANS_SCHEMA = f"doc_id long, checksum long, spans {_SPANS_TYPE}"
_TEXT_JOIN_KEYS = ["doc_id", "checksum"]


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues modulo `period` whose pairwise differences yield every residue."""

    period: int
    residues: tuple[int, ...]

    @classmethod
    def modulo(cls, period: int) -> DifferenceCover:
        """Build a small cover greedily. For period 7 this gives the perfect difference set {0, 1, 3}."""

        def count_differences(residues: tuple[int, ...]) -> int:
            return len({(a - b) % period for a in residues for b in residues})

        selected = (0,)
        while count_differences(selected) < period:
            selected = max(
                ((*selected, residue) for residue in range(period)),
                key=count_differences,
            )
        return cls(period, selected)

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that are in the cover."""
        return np.isin(np.arange(self.period), self.residues)[positions % self.period]


def _build_document_index(slab: pa.RecordBatch, words: Words) -> np.ndarray:
    return np.column_stack(
        [slab["doc_id"], slab["checksum"], words.offsets[:-1], words.counts]
    )


def _count_covered_words(spans: pa.Array, words: Words, less: int = 0) -> np.ndarray:
    """Return the word indices covered by each text's spans, excluding the last `less` words of every span."""
    flat_spans = spans.flatten()
    starts, ends = (flat_spans.field(name).to_numpy() for name in ("start", "end"))
    return concat_ranges(
        np.repeat(words.offsets[:-1], spans.value_lengths()) + starts,
        ends - starts - less,
    )


def _spans_around(
    found: Repeats, word_indices: np.ndarray, before: int, after: int
) -> pa.Table:
    """Expand each word index i to [i - before, i + after), clip to its text, and merge overlapping or adjacent spans.

    Returns one row per text that contains any of the words.
    """
    ids, checksums, word_offsets, word_counts = found.directory.reshape(-1, 4).T
    word_indices = np.sort(word_indices)
    rows = np.searchsorted(word_offsets, word_indices, "right") - 1
    positions = word_indices - word_offsets[rows]
    starts = np.maximum(positions - before, 0)
    ends = np.minimum(positions + after, word_counts[rows])
    is_boundary = np.ones(len(word_indices) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    bounds = starts[is_boundary[:-1]].astype(np.int32), ends[is_boundary[1:]].astype(
        np.int32
    )
    rows = rows[is_boundary[:-1]]
    offsets = run_offsets(rows)
    spans = to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)
    return pa.table(
        {
            "doc_id": ids[rows[offsets[:-1]]],
            "checksum": checksums[rows[offsets[:-1]]],
            "spans": spans,
        }
    )


def _extract_anchors(
    slab: pa.RecordBatch, cover: DifferenceCover, width: int
) -> Occurrences:
    words = Words(slab["text"])
    starts = words.window_starts(width)
    starts = starts[cover.holds(starts - words.offsets[words.rows[starts]])]
    return Occurrences(
        words.window_hashes(starts, width), starts, _build_document_index(slab, words)
    )


def _extract_windows(slab: pa.RecordBatch, window: int) -> Occurrences:
    words = Words(slab["text"])
    starts = _count_covered_words(slab["spans"], words, less=window - 1)
    doc_ids = slab["doc_id"].to_numpy()[words.rows[starts]]
    return Occurrences(
        words.window_hashes(starts, window),
        starts,
        _build_document_index(slab, words),
        doc_ids,
    )


def _previously_seen_spans(found: Repeats, window: int) -> pa.Table:
    ids, _, word_offsets, _ = found.directory.reshape(-1, 4).T
    window_doc_ids = ids[np.searchsorted(word_offsets, found.places, "right") - 1]
    return _spans_around(
        found, found.places[found.lowest_owners < window_doc_ids], 0, window
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by `spans` from each text, along with their trailing whitespace."""
    words = Words(texts)
    removed = _count_covered_words(spans, words)
    rows = words.rows[removed]
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts[removed]] += 1
    deltas[
        np.minimum(
            np.append(words.starts, len(words.data))[removed + 1],
            words.text_offsets[rows + 1],
        )
    ] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    keep_mask[words.text_offsets[1:] - 1] = False
    deduped = pack_binary(
        words.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, words.text_offsets)),
    ).view(pa.string())
    return pa.StructArray.from_arrays(
        [words.counts, np.bincount(rows, minlength=len(texts)), deduped],
        ["n_words", "n_removed", "kept_text"],
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the word spans to remove, omitting texts that have none."""
    cover = DifferenceCover.modulo((window + 1) // 2)
    num_buckets = bucket_count(texts)
    with workspace() as materialize:
        candidates_df = find_repeats(
            texts,
            partial(_extract_anchors, cover=cover, width=window - cover.period + 1),
            lambda found: _spans_around(found, found.places, cover.period - 1, window),
            _DOC_SPANS_SCHEMA,
            num_buckets,
            materialize,
        )
        valid_spans = F.filter(
            "spans", lambda span: span["end"] - span["start"] >= window
        )
        candidates_df = materialize(
            candidates_df.withColumn("spans", valid_spans).dropDuplicates(
                _TEXT_JOIN_KEYS
            ),
            "anchors",
        )
        duplicates_df = find_repeats(
            texts.join(candidates_df, _TEXT_JOIN_KEYS),
            partial(_extract_windows, window=window),
            partial(_previously_seen_spans, window=window),
            _DOC_SPANS_SCHEMA,
            num_buckets,
            materialize,
        )
        return materialize_to_scratch(
            duplicates_df.dropDuplicates(_TEXT_JOIN_KEYS), "repeated-passages"
        )


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add `removed_spans` (0-based word indices, end exclusive), `n_words`, `n_removed` and `kept_text` to every row.

    A word and its trailing whitespace are removed if it is part of `window` consecutive words that also occur in a
    document with a lower id. Windows are taken from the original input and compared by 64-bit hash; long texts are
    never truncated. Repeats within a single text or between rows with the same id are not removed.

    A null text has zero words and an empty `kept_text`. Rows with a null id have nothing removed and do not affect
    other rows. Duplicate rows are all returned, with identical results.
    """
    if window < 1:
        raise ValueError("The window must be positive")
    doc_id = column(id_col).cast("long")
    text = text_or_empty(text_col)
    texts_df = docs.select(
        doc_id.alias("doc_id"), xxhash64(text).alias("checksum"), text.alias("text")
    )
    duplicates_df = _find_repeated_spans(texts_df.where("doc_id IS NOT NULL"), window)
    match_id_col, checksum_col, spans_col = (
        f"_{uuid4().hex}" for _ in duplicates_df.columns
    )
    join_condition = (doc_id == col(match_id_col)) & (
        xxhash64(text) == col(checksum_col)
    )
    joined_df = docs.join(
        duplicates_df.toDF(match_id_col, checksum_col, spans_col),
        join_condition,
        "left",
    )
    joined_df = joined_df.withColumn(
        "removed_spans", coalesce(spans_col, array().cast(_SPANS_TYPE))
    )
    joined_df = joined_df.drop(match_id_col, checksum_col, spans_col)
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        "n_words long, n_removed long, kept_text string",
    )
    return with_struct_fields(
        joined_df,
        remove_spans_udf(text, "removed_spans"),
        ["n_words", "n_removed", "kept_text"],
    )
