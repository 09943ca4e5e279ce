"""Find the hashed keys in each batch of texts (`slab`) that occur more than once in the corpus.

Each batch pre-aggregates its keys and shuffles one representative per distinct key, with its local count, to that key's
hash bucket. The bucket sums the counts and returns only the representatives of repeated keys. The batch's other
occurrences pass through the same shuffle and inherit their representative's result. A bucket therefore receives at most
one representative per key and batch, even for hot keys, and a batch's results are never larger than the batch. The data
sent from one batch to one bucket is a block: a single row of packed arrays.

At terabyte scale there are so many buckets that a block would hold a single key, and so many batches that a very common
passage would still cause skew. Batches are then grouped into regions, each with only as many buckets as its text needs.
A region sums its counts, shuffles the partial sums to finer global buckets, and merges the other regions' counts back
in as one extra batch. This two-level aggregation keeps blocks well filled and group sizes bounded at both levels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from marquee.llm.batches import (
    apply_in_arrow,
    map_in_arrow,
    lengths_to_offsets,
    pack_binary,
    run_offsets,
    rebatch_by_size,
    unpack_binary,
)
from marquee.session import shuffle_partitions
from marquee.sources.folders import Materializer

# A word takes at least two bytes, so a bucket receives at most half this many keys.
TEXT_BYTES_PER_BUCKET = 6 * 2**20
# About 50 GB of text per region. At this size, a batch of prose sends roughly twenty keys to each bucket.
BUCKETS_PER_REGION = 8_000

_MAX_COUNT = 2**32 - 1
_BLOCKS = "bucket long, slab long, keys binary, places binary, counts binary, owners binary, directory binary"


class Occurrences(NamedTuple):
    """A batch's key occurrences. `places` and the integers in `directory` are caller-defined and returned unchanged."""

    keys: np.ndarray
    places: np.ndarray
    directory: np.ndarray
    owners: np.ndarray | None = None


class Repeats(NamedTuple):
    """A batch's occurrences of repeated keys, each with its key's corpus-wide count and minimum owner."""

    keys: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    lowest_owners: np.ndarray
    directory: np.ndarray


def bucket_count(texts: DataFrame) -> int:
    """Return the number of buckets needed to bound task memory, assuming at most one key per word of `text`."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET),
        2 * shuffle_partitions(texts.sparkSession),
    )


def _aggregate_over_key(
    ufunc: np.ufunc, values: np.ndarray, order: np.ndarray, key_offsets: np.ndarray
) -> np.ndarray:
    """Return the per-key aggregate for each value. `order` sorts the keys and `key_offsets` delimits equal keys."""
    result = np.empty_like(values)
    if len(values):
        result[order] = np.repeat(
            ufunc.reduceat(values[order], key_offsets[:-1]), np.diff(key_offsets)
        )
    return result


def _partition_occurrences(
    occurrences: Occurrences, slab: int, buckets: int
) -> pa.RecordBatch:
    """Partition a batch into blocks. Non-representatives have count 0; the first block holds only the directory."""
    order = np.argsort(occurrences.keys)
    key_offsets = run_offsets(occurrences.keys[order])
    counts = np.zeros(len(order), np.uint32)
    counts[order[key_offsets[:-1]]] = np.diff(key_offsets)
    passthrough_bucket = hash((slab, buckets)) % buckets
    bucket_ids = np.where(
        counts > 0, occurrences.keys % buckets, passthrough_bucket
    ).astype(np.min_scalar_type(buckets))
    bucket_order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(0, run_offsets(bucket_ids[bucket_order]))
    if occurrences.owners is None:
        owners = pack_binary(np.empty(0, np.int64), np.zeros_like(offsets))
    else:
        owners = pack_binary(
            _aggregate_over_key(np.minimum, occurrences.owners, order, key_offsets)[
                bucket_order
            ],
            offsets,
        )
    directory = occurrences.directory.astype(np.int64).ravel()
    return pa.record_batch(
        {
            "bucket": np.append(
                passthrough_bucket, bucket_ids[bucket_order[offsets[1:-1]]]
            ).astype(np.int64),
            "slab": np.full(len(offsets) - 1, slab),
            "keys": pack_binary(occurrences.keys[bucket_order], offsets),
            "places": pack_binary(
                occurrences.places.astype(np.uint32)[bucket_order], offsets
            ),
            "counts": pack_binary(counts[bucket_order], offsets),
            "owners": owners,
            "directory": pack_binary(
                directory, np.append(0, np.full(len(offsets) - 1, len(directory)))
            ),
        }
    )


def _tally(blocks: pa.Table) -> Repeats:
    """Unpack all occurrences in `blocks`, each with its key's total count and minimum owner across those blocks."""
    keys = unpack_binary(blocks["keys"], np.uint64)[0]
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    return Repeats(
        keys,
        unpack_binary(blocks["places"], np.uint32)[0].astype(np.int64),
        _aggregate_over_key(
            np.add,
            unpack_binary(blocks["counts"], np.uint32)[0].astype(np.int64),
            order,
            key_offsets,
        ),
        _aggregate_over_key(
            np.minimum, unpack_binary(blocks["owners"], np.int64)[0], order, key_offsets
        ),
        unpack_binary(blocks["directory"], np.int64)[0],
    )


def _update_block_counts(
    blocks: pa.Table, totals: Repeats, counts: np.ndarray, mask: np.ndarray
) -> pa.Table:
    """Rebuild `blocks` with the occurrences selected by `mask`, using `counts` and the minimum owners in `totals`."""
    offsets = lengths_to_offsets(mask)[unpack_binary(blocks["counts"], np.uint32)[1]]
    columns = {
        "bucket": blocks["bucket"],
        "slab": blocks["slab"],
        "keys": pack_binary(totals.keys[mask], offsets),
        "places": pack_binary(totals.places[mask].astype(np.uint32), offsets),
        "counts": pack_binary(
            np.minimum(counts[mask], _MAX_COUNT).astype(np.uint32), offsets
        ),
        "owners": (
            pack_binary(totals.lowest_owners[mask], offsets)
            if len(totals.lowest_owners)
            else blocks["owners"]
        ),
        "directory": blocks["directory"],
    }
    return pa.table(columns).filter(
        np.diff(offsets) + np.diff(unpack_binary(blocks["directory"])[1]) > 0
    )


def _resolve_bucket_counts(blocks: pa.Table) -> pa.Table:
    """Update a bucket's blocks with corpus-wide counts and drop keys that occur only once."""
    totals = _tally(blocks)
    is_representative = unpack_binary(blocks["counts"], np.uint32)[0] > 0
    return _update_block_counts(
        blocks,
        totals,
        totals.counts * is_representative,
        (totals.counts > 1) | ~is_representative,
    )


def _aggregate_region(blocks: pa.Table, buckets: int) -> pa.Table:
    """Aggregate a regional bucket by key and partition it into the global `buckets`. Region r uses `slab` = -1 - r."""
    totals = _tally(blocks)
    nonzero_indices = np.flatnonzero(totals.counts)
    keys, first_indices = np.unique(totals.keys[nonzero_indices], return_index=True)
    bucket_ids = (keys % buckets).astype(np.int64)
    bucket_order = np.argsort(bucket_ids, kind="stable")
    indices = nonzero_indices[first_indices[bucket_order]]
    offsets = run_offsets(bucket_ids[bucket_order])
    empty_column = pack_binary(np.empty(0, np.int64), np.zeros_like(offsets))
    return pa.table(
        {
            "bucket": bucket_ids[bucket_order[offsets[:-1]]],
            "slab": np.full(len(offsets) - 1, -1 - blocks["region"][0].as_py()),
            "keys": pack_binary(totals.keys[indices], offsets),
            "places": pack_binary(np.zeros(len(indices), np.uint32), offsets),
            "counts": pack_binary(
                np.minimum(totals.counts[indices], _MAX_COUNT).astype(np.uint32),
                offsets,
            ),
            "owners": (
                pack_binary(totals.lowest_owners[indices], offsets)
                if len(totals.lowest_owners)
                else empty_column
            ),
            "directory": empty_column,
        }
    )


def _count_in_other_regions(sums: pa.Table) -> pa.Table:
    """For each key in a region's partial sums, return its count in all other regions, omitting zeros."""
    totals = _tally(sums)
    other_counts = totals.counts - unpack_binary(sums["counts"], np.uint32)[0]
    return _update_block_counts(sums, totals, other_counts, other_counts > 0)


def _compute_global_counts(
    blocks: DataFrame, num_regions: int, buckets_per_region: int, keep: Materializer
) -> DataFrame:
    if num_regions == 1:
        return apply_in_arrow(blocks, ["bucket"], _resolve_bucket_counts, _BLOCKS)
    # Materialize so both consumers see each batch in the same region; rescanning could change the batch boundaries.
    blocks = keep(
        blocks.withColumn("region", pmod(xxhash64("slab"), lit(num_regions))), "blocks"
    )
    sums = apply_in_arrow(
        blocks,
        ["bucket", "region"],
        partial(_aggregate_region, buckets=num_regions * buckets_per_region),
        _BLOCKS,
    )
    regional_keys = {
        "bucket": col("bucket") % buckets_per_region,
        "region": -1 - col("slab"),
    }
    other_counts_df = keep(
        apply_in_arrow(sums, ["bucket"], _count_in_other_regions, _BLOCKS).withColumns(
            regional_keys
        ),
        "counts-elsewhere",
    )
    return apply_in_arrow(
        blocks.unionAll(other_counts_df),
        ["bucket", "region"],
        _resolve_bucket_counts,
        _BLOCKS,
    ).where("slab >= 0")


def find_repeats(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Occurrences],
    build_output: Callable[[Repeats], pa.Table],
    schema: str,
    buckets: int,
    keep: Materializer,
) -> DataFrame:
    """Find each batch's repeated keys and convert them to output rows with `build_output`.

    `texts` must have `doc_id`, `text` and any columns that `extract_keys` reads. Rows are sorted within each partition
    so that a retried task produces the same batches.
    """
    num_regions = math.ceil(buckets / BUCKETS_PER_REGION)
    buckets_per_region = math.ceil(buckets / num_regions)

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            rebatch_by_size(batches), TaskContext.get().partitionId() << 32
        ):
            yield _partition_occurrences(
                extract_keys(batch), batch_id, buckets_per_region
            )

    blocks = map_in_arrow(
        texts.sortWithinPartitions("doc_id", "text"), partition_batches, _BLOCKS
    )
    global_counts_df = _compute_global_counts(
        blocks, num_regions, buckets_per_region, keep
    )
    return apply_in_arrow(
        global_counts_df, ["slab"], lambda group: build_output(_tally(group)), schema
    )
