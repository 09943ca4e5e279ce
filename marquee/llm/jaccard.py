"""Exact Jaccard similarity self-join on word n-grams (shingles), computed as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A @ A.T holds the overlap of every document pair. Filters derived
from the set sizes prune most of that product without introducing false negatives:

- Singleton columns contribute to no overlap. A row is dropped if its shared entries are below `threshold` of its size.
- Prefix filter: with columns sorted by ascending frequency, similar rows must overlap within their prefixes (all but
  the last ceil(threshold * size) - 1 entries). Only prefixes are joined, so widely shared passages add no cost.
- A pair is dropped if its prefix overlap plus the longer suffix cannot reach the minimum overlap for its sizes.
  The remaining candidates are verified against the full rows.

Duplicates would still make the product quadratic, so identical rows are deduplicated first, and rows in long posting
lists are compared with a single pivot row. The product then skips pairs already known to be connected. Rows whose
prefixes include common shingles are also subject to a positional filter, which prunes the less similar near-duplicates.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from marquee.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from marquee.llm.components import connected_components
from marquee.llm.expressions import column, text_or_empty
from marquee.llm.repeats import Occurrences, Repeats, bucket_count, find_repeats
from marquee.llm.scratch import materialize_to_scratch, workspace
from marquee.llm.words import Words, splitmix64
from marquee.operators.skew import HotKeys, salted_join
from marquee.sources.folders import Materializer

WIDTH = 5
THRESHOLD = 0.75
BLOCK_ROWS = 1024
CROWDED_COLUMN_ROWS = 8
COMMON_SHINGLE_ROWS = 32


def _extract_shingles(slab: pa.RecordBatch, width: int) -> Occurrences:
    """Extract each text's distinct shingles. The directory stores its id, id validity, set size and fingerprint."""
    words = Words(pc.ascii_lower(slab["text"]))
    starts_by_length = {
        length: words.offsets[:-1][words.counts == length] for length in range(1, width)
    }
    starts_by_length[width] = words.window_starts(width)
    hashes = np.concatenate(
        [
            words.window_hashes(starts, length)
            for length, starts in starts_by_length.items()
        ]
    )
    rows = words.rows[np.concatenate(list(starts_by_length.values()))]
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    packed_entries = np.sort(rows << 32 | codes)
    packed_entries = packed_entries[run_offsets(packed_entries)[:-1]]
    rows, hashes = packed_entries >> 32, unique_hashes[packed_entries & 0xFFFFFFFF]
    sizes = np.bincount(rows, minlength=len(slab))
    fingerprint_parts = [
        segment_sums(part, lengths_to_offsets(sizes), np.uint64).view(np.int64)
        for part in (hashes, splitmix64(hashes))
    ]
    ids = slab["doc_id"]
    return Occurrences(
        hashes,
        rows,
        np.column_stack([ids.fill_null(0), ids.is_valid(), sizes, *fingerprint_parts]),
    )


def _build_incidence_rows(
    found: Repeats, threshold: Fraction, common_rows: int
) -> pa.Table:
    """Return each text's shared shingles by ascending frequency (empty if too few to match) and its common count."""
    ids, has_id, sizes, high, low = found.directory.reshape(-1, 5).T
    shared_counts = np.bincount(found.places, minlength=len(ids))
    is_candidate = (has_id > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    rows, counts, hashes = (
        values[is_candidate[found.places]]
        for values in (found.places, found.counts, found.keys)
    )
    order = np.lexsort((hashes, counts, rows))
    offsets = lengths_to_offsets(shared_counts * is_candidate)
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=has_id == 0),
            "size": sizes,
            "high": high,
            "low": low,
            "common": np.bincount(rows[counts > common_rows], minlength=len(ids)),
            "shingles": to_list_array(hashes[order].view(np.int64), offsets),
        }
    )


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap that sets of these sizes need to reach the Jaccard threshold."""
    scaled = (size + other_size) * threshold.numerator - 1
    return (
        call_function("div", scaled, lit(threshold.numerator + threshold.denominator))
        + 1
    )


def _mark_exact_duplicates(shingle_sets: DataFrame, keep: Materializer) -> DataFrame:
    """Return candidate rows. Of identical sets, only the first keeps its shingles; the rest cite it in `copy_of`."""
    candidates = shingle_sets.where(F.size("shingles") > 0)
    fingerprint_cols = ["high", "low", "size"]
    duplicate_groups = candidates.groupBy(*fingerprint_cols).agg(
        F.min(struct("doc_id", "row")).alias("first"), count("*").alias("n")
    )
    duplicate_groups = keep(duplicate_groups.where("n > 1"), "equal-sets")
    hot_keys = HotKeys.from_counts(duplicate_groups, fingerprint_cols, "n")
    is_duplicate = col("first.row") != col("row")
    marked = salted_join(
        candidates, duplicate_groups, fingerprint_cols, hot_keys, "row", "left"
    ).select(
        "row",
        "doc_id",
        "size",
        "common",
        when(is_duplicate, col("first.doc_id")).alias("copy_of"),
        when(is_duplicate, None).otherwise(col("shingles")).alias("shingles"),
    )
    return keep(marked, "incidence")


def _prefix_entries(
    matrix: DataFrame, threshold: Fraction, known_components: DataFrame | None = None
) -> DataFrame:
    """Explode prefixes into entries with their known component. `rest` counts the row's entries from that one on."""
    suffix_length = expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator}"
    )
    prefixes = matrix.select(
        "row",
        "doc_id",
        "size",
        F.size("shingles").alias("shared"),
        suffix_length.alias("tail"),
        (col("common") > suffix_length).alias("reaches_common"),
        F.slice("shingles", 1, (F.size("shingles") - suffix_length).cast("int")).alias(
            "head"
        ),
    )
    if known_components is None:
        prefixes = prefixes.withColumn("component", col("doc_id"))
    else:
        prefixes = _with_component(prefixes, "doc_id", known_components, "component")
    entries = prefixes.select("*", posexplode("head").alias("place", "shingle"))
    return entries.withColumn("rest", col("shared") - col("place")).drop(
        "head", "place"
    )


def _with_component(
    rows: DataFrame, id_col: str, components: DataFrame, name: str
) -> DataFrame:
    return rows.join(components.toDF(id_col, name), id_col, "left").withColumn(
        name, coalesce(name, id_col)
    )


def _summarize_posting_lists(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute statistics for each shingle that occurs in more than one prefix.

    `pivot` is the row with the largest fraction of its entries remaining. `smallest` is the minimum size among rows
    with enough entries left to match an equal-sized row, as the smaller row of any match has at their first overlap.
    """
    size, remaining = col("size"), col("rest")
    posting_stats = entries.groupBy("shingle").agg(
        count("*").alias("height"),
        max_by("row", remaining / size).alias("pivot"),
        max_by("doc_id", remaining / size).alias("pivot_id"),
        F.min(when(remaining >= _min_overlap(size, size, threshold), size)).alias(
            "smallest"
        ),
    )
    return posting_stats.where("height > 1")


def _find_hot_keys(posting_stats: DataFrame, key: str) -> HotKeys:
    """Return the shingles or pivots whose posting lists are too large for a single join task."""
    return HotKeys.from_counts(posting_stats, [key], "height")


def _pivot_pairs(entries: DataFrame, posting_stats: DataFrame) -> DataFrame:
    """Pair each row that occurs in long posting lists with the pivots of its longest and its last such list."""
    posting_stats = posting_stats.where(col("height") > CROWDED_COLUMN_ROWS)
    frequent_entries = salted_join(
        entries,
        posting_stats,
        ["shingle"],
        _find_hot_keys(posting_stats, "shingle"),
        "row",
    ).where("row != pivot")
    row_pivots = frequent_entries.groupBy("row").agg(
        array(max_by("pivot", "height"), min_by("pivot", "rest")).alias("pivots")
    )
    return row_pivots.select(
        explode(array_distinct("pivots")).alias("left"), col("row").alias("right")
    )


def _prefix_candidate_pairs(
    entries: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return row pairs from different components whose prefix overlap could still reach the threshold.

    Each posting list is split into blocks of about `block_rows` entries, and only entries outside the pivot's component
    are replicated to every block. A pair's counted overlap omits at most its last `max_uncounted` shared entries.
    """
    num_blocks = ceil(col("height") / block_rows)
    partitioned = entries.withColumn("block", pmod(xxhash64("row"), num_blocks))
    replicated = entries.where("outsider").withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    required_overlap = _min_overlap(col("a.size"), col("b.size"), threshold)
    has_common_shingles = col("a.reaches_common") | col("b.reaches_common")
    max_uncounted = when(has_common_shingles, required_overlap - 1).otherwise(
        greatest("a.tail", "b.tail")
    )
    shingle_matches = (
        replicated.alias("a")
        .join(partitioned.alias("b"), ["shingle", "block"])
        .where("a.component != b.component AND (NOT b.outsider OR a.row < b.row)")
        .where(
            (least("a.shared", "b.shared") >= required_overlap)
            & (least("a.rest", "b.rest") > max_uncounted)
        )
    )
    pair_keys = least("a.row", "b.row").alias("left"), greatest("a.row", "b.row").alias(
        "right"
    )
    overlaps = shingle_matches.groupBy(*pair_keys).agg(
        count("*").alias("overlap"),
        F.max(required_overlap - max_uncounted).alias("least_overlap"),
    )
    return overlaps.where("overlap >= least_overlap").select("left", "right")


def _filter_prefix_entries(
    matrix: DataFrame,
    posting_stats: DataFrame,
    threshold: Fraction,
    known_components: DataFrame | None = None,
) -> DataFrame:
    """Return the prefix entries that can contribute to the product. Without known components, each is an `outsider`."""
    entries = _prefix_entries(matrix, threshold, known_components)
    hot_keys = _find_hot_keys(posting_stats, "shingle")
    outside_pivot_component = lit(True)
    if known_components is not None:
        posting_stats = _with_component(
            posting_stats, "pivot_id", known_components, "pivot_component"
        )
        outside_pivot_component = col("component") != col("pivot_component")
    can_match = col("rest") >= _min_overlap(col("size"), col("smallest"), threshold)
    filtered_entries = salted_join(
        entries, posting_stats, ["shingle"], hot_keys, "row"
    ).where(~col("reaches_common") | can_match)
    return filtered_entries.select(
        *entries.columns, "height", outside_pivot_component.alias("outsider")
    ).drop("doc_id")


def _verify_pairs(
    pairs: DataFrame,
    matrix: DataFrame,
    threshold: Fraction,
    hot_pivots: HotKeys | None = None,
) -> DataFrame:
    """Return `doc_id`, the lower `other_id` and `similarity` for pairs whose full sets meet the threshold.

    Pairs whose left row is in `hot_pivots` are salted across several tasks.
    """

    def select_shingle_sets(side: str) -> DataFrame:
        return matrix.select(
            col("row").alias(side),
            struct("doc_id", "size", "shingles").alias(f"{side}_set"),
        )

    pairs = salted_join(
        pairs, select_shingle_sets("left"), ["left"], hot_pivots or HotKeys({}), "right"
    )
    pairs = pairs.join(select_shingle_sets("right"), "right")
    overlap = F.size(array_intersect("left_set.shingles", "right_set.shingles"))
    size = col("left_set.size")
    other_size = col("right_set.size")
    id_cols = ("left_set.doc_id", "right_set.doc_id")
    return pairs.where(overlap >= _min_overlap(size, other_size, threshold)).select(
        greatest(*id_cols).alias("doc_id"),
        least(*id_cols).alias("other_id"),
        (overlap / (size + other_size - overlap)).alias("similarity"),
    )


def _build_shingle_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    id_col: str,
    text_col: str,
    keep: Materializer,
) -> DataFrame:
    """Build the rows of the incidence matrix, materializing them so that their `row` ids are stable."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie in (0, 1] and the width must be positive"
        )
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    shingle_sets = find_repeats(
        texts,
        partial(_extract_shingles, width=width),
        partial(
            _build_incidence_rows, threshold=threshold, common_rows=COMMON_SHINGLE_ROWS
        ),
        "doc_id long, size long, high long, low long, common long, shingles array<long>",
        bucket_count(texts),
        keep,
    )
    return keep(
        shingle_sets.withColumn("row", monotonically_increasing_id()), "shingle-sets"
    )


def similar_pairs(
    docs: DataFrame,
    *,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as `doc_id`, the lower `other_id` and their `similarity`.

    Texts with identical sets are represented by their lowest id, and each of the others is paired once with that id.
    Shingling, matching and edge cases follow `jaccard_components`, which is preferable for large near-duplicate groups.
    """
    exact_threshold = Fraction(threshold).limit_denominator()
    with workspace() as materialize:
        marked = _mark_exact_duplicates(
            _build_shingle_sets(
                docs, width, exact_threshold, id_col, text_col, materialize
            ),
            materialize,
        )
        matrix = marked.where("copy_of IS NULL")
        posting_stats = materialize(
            _summarize_posting_lists(
                _prefix_entries(matrix, exact_threshold), exact_threshold
            ),
            "columns",
        )
        filtered_entries = materialize(
            _filter_prefix_entries(matrix, posting_stats, exact_threshold),
            "head-entries",
        )
        verified_pairs = _verify_pairs(
            _prefix_candidate_pairs(filtered_entries, exact_threshold, block_rows),
            matrix,
            exact_threshold,
        )
        duplicate_pairs = marked.where("doc_id != copy_of").select(
            "doc_id", "copy_of", lit(1.0)
        )
        return materialize_to_scratch(
            verified_pairs.unionAll(duplicate_pairs), "similar-pairs"
        )


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `id_col`, `n_shingles` and `component_id` (the lowest id in its connected component) for each input row.

    A text's shingles are its distinct sequences of `width` words after ASCII lowercasing; a shorter text forms a
    single shingle. Two texts match if intersection / union is at least `threshold`. Shingles are compared by
    64-bit hash, and texts are never truncated.

    A null or wordless text has no shingles and matches nothing. A row with a null id also matches nothing, and its
    component is null. Rows with duplicate ids are all returned and share the component any of their texts connects to.
    """
    exact_threshold = Fraction(threshold).limit_denominator()
    with workspace() as materialize:
        shingle_sets = _build_shingle_sets(
            docs, width, exact_threshold, id_col, text_col, materialize
        )
        marked = _mark_exact_duplicates(shingle_sets, materialize)
        matrix = marked.where("copy_of IS NULL")

        entries = _prefix_entries(matrix, exact_threshold)
        posting_stats = materialize(
            _summarize_posting_lists(entries, exact_threshold), "columns"
        )
        pivot_edges = _verify_pairs(
            _pivot_pairs(entries, posting_stats),
            matrix,
            exact_threshold,
            _find_hot_keys(posting_stats, "pivot"),
        ).drop("similarity")
        known_components = connected_components(pivot_edges, materialize)
        filtered_entries = materialize(
            _filter_prefix_entries(
                matrix, posting_stats, exact_threshold, known_components
            ),
            "head-entries",
        )
        edges = _verify_pairs(
            _prefix_candidate_pairs(filtered_entries, exact_threshold, block_rows),
            matrix,
            exact_threshold,
        ).drop("similarity")

        components = connected_components(
            edges.unionAll(known_components).unionAll(
                marked.select("doc_id", "copy_of")
            ),
            materialize,
        )
        result = _with_component(
            shingle_sets.select("doc_id", "size"), "doc_id", components, "component_id"
        )
        return materialize_to_scratch(
            result.toDF(id_col, "n_shingles", "component_id"), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options: float | str
) -> DataFrame:
    """Deduplicate `docs` by dropping rows whose `jaccard_components` component contains a lower id."""
    components = jaccard_components(docs, id_col=id_col, **options)
    duplicate_ids = components.where(column(id_col) != col("component_id")).select(
        column(id_col)
    )
    return docs.join(duplicate_ids, id_col, "left_anti").select(
        *map(column, docs.columns)
    )
