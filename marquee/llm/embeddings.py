"""Near-duplicate vector detection using an inverted file index with product quantization (IVF-PQ).

Each distinct vector is stored as a PQ code in its nearest inverted list and probes enough lists to find its neighbors.
Distances to the codes come from lookup tables. Each code's quantization error is known, so by the triangle inequality
this filter drops no true neighbor in a probed list. Candidate pairs are then verified with exact cosine similarity.

Each list's members and queries are split into tiles of bounded size. A tile returns per-vector neighbor counts and a
spanning forest instead of the full edge list. A large, dense cluster of near-duplicates (a cone) gets its own list.
Its members are known to match each other, so they are counted without comparison, and only nearby vectors probe it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from marquee.llm.batches import (
    to_list_array,
    apply_in_arrow,
    map_in_arrow,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from marquee.llm.components import connected_components, find_component_roots
from marquee.llm.cones import NO_CONE, Cones
from marquee.llm.expressions import column
from marquee.llm.quantizer import ProductQuantizer, nearest_centroids
from marquee.llm.scratch import materialize_to_scratch, workspace
from marquee.operators.skew import HotKeys, salted_join
from marquee.sources.folders import Materializer

MAX_SAMPLE_ROWS = 32_768
TILE_ROWS = 4096
# Each vector is shuffled once to its assigned list and once per probe. Lists are searched in passes, each of which
# frees its shuffle files, so executor disks hold only about this many copies of the table at a time.
COPIES_PER_PASS = 2
_SAMPLE_ROWS_PER_LIST = 8
_QUERIES_AT_ONCE = 512
_PAIRS_AT_ONCE = 2**18
# Tolerance for rounding error in the float32 lookup tables.
_SLACK = 1e-4


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a zero-padded matrix, along with their original lengths.

    Rows are scaled by powers of two, which prevents overflow without changing cosine similarity.
    """
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), width))
    matrix.ravel()[
        concat_ranges(np.arange(len(list_array)) * width, lengths)
    ] = list_array.flatten()
    return (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]),
        lengths,
    )


def _l2_normalize(matrix: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(dtype)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return all_finite & exists(vector, lambda value: value != 0)


@dataclass(frozen=True)
class _IndexLayout:
    """Inverted list layout: `open_lists` k-means lists, of which a query searches `probes`, then one list per cone."""

    quantizer: ProductQuantizer
    cones: Cones
    open_lists: int
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lengths: np.ndarray,
        train_rows: int,
        total_rows: int,
        threshold: float,
        recall: float,
    ) -> _IndexLayout:
        """Train on the first `train_rows` of a randomly ordered sample and tune the probe count on the rest.

        Training vectors pull centroids toward themselves, so they need fewer probes than held-out vectors. They are
        therefore used for tuning only when the sample contains all `total_rows` vectors in the table.

        Each cone counts as one vector in k-means. Otherwise its members would attract many centroids and inflate the
        probe count.
        """
        normalized = _l2_normalize(sample, np.float64)
        rng = np.random.default_rng(0)
        cones = Cones.fit(normalized[:train_rows], lengths[:train_rows], threshold)
        train, holdout = (
            normalized[split][
                cones.place(normalized[split], lengths[split])[0] == NO_CONE
            ].astype(np.float32)
            for split in (slice(train_rows), slice(train_rows, None))
        )
        kmeans_input = np.concatenate([train, cones.axes], dtype=np.float32)
        open_lists = max(
            1, min(math.isqrt(total_rows), len(kmeans_input) // _SAMPLE_ROWS_PER_LIST)
        )
        fitted = ProductQuantizer.fit(kmeans_input, open_lists, rng)
        quantizer = replace(
            fitted,
            centres=np.concatenate([fitted.centres, cones.axes], dtype=np.float32),
        )
        queries = (
            np.concatenate([train, holdout]) if len(sample) == total_rows else holdout
        )
        return cls(
            quantizer,
            cones,
            open_lists,
            fitted.sufficient_probes(queries, threshold, recall, rng),
        )

    @property
    def width(self) -> int:
        """The maximum vector dimension."""
        return self.quantizer.centres.shape[1]

    def entries(self, vectors: pa.Array) -> dict[str, pa.Array]:
        """Return each vector's assigned list (`home`), PQ `code`, quantization `error` and the `lists` it probes."""
        matrix, lengths = _to_padded_matrix(vectors, self.width)
        normalized = _l2_normalize(matrix)
        cone_ids, cone_mask = self.cones.place(
            _l2_normalize(matrix, np.float64), lengths
        )
        probed = nearest_centroids(
            normalized, self.quantizer.centres[: self.open_lists], self.probes
        )
        assignments = np.where(
            cone_ids == NO_CONE, probed[:, 0], self.open_lists + cone_ids
        )
        codes, errors = self.quantizer.encode(normalized, assignments)
        lists = np.hstack(
            [
                probed,
                np.broadcast_to(
                    self.open_lists + np.arange(cone_mask.shape[1]), cone_mask.shape
                ),
            ]
        )
        probe_mask = np.hstack(
            [np.broadcast_to(cone_ids[:, None] == NO_CONE, probed.shape), cone_mask]
        )
        return {
            "home": pa.array(assignments),
            "code": pack_binary(
                codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
            ),
            "error": pa.array(errors),
            "lists": to_list_array(
                lists[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
            ),
        }


def _index(distinct_df: DataFrame, layout: Broadcast[_IndexLayout]) -> DataFrame:
    """Encode the vectors and return them with their index entries."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns))
                | layout.value.entries(batch["vector"])
            )

    vector_type = dict(distinct_df.dtypes)["vector"]
    schema = f"id long, copies long, vector {vector_type}, home long, code binary, error float, lists array<long>"
    return map_in_arrow(distinct_df.select("id", "copies", "vector"), encode, schema)


def _assign_members_and_probes(index: DataFrame) -> DataFrame:
    """Return one row per vector and `list` it belongs to or probes. Only member rows have a `code` and an `error`."""
    shared_cols = ["id", "copies", "vector"]
    members = index.select(col("home").alias("list"), *shared_cols, "code", "error")
    return members.unionByName(
        index.select(explode("lists").alias("list"), *shared_cols),
        allowMissingColumns=True,
    )


def _count_list_blocks(index: DataFrame, tile_rows: int) -> DataFrame:
    """Count the member blocks (`shelves`) and query blocks (`parties`) of each list that has both."""
    sizes = (
        _assign_members_and_probes(index)
        .groupBy("list")
        .agg(
            ceil(count("error") / tile_rows).alias("shelves"),
            ceil(count_if(isnull("error")) / tile_rows).alias("parties"),
        )
    )
    return sizes.where("shelves > 0 AND parties > 0")


def _tiles(index: DataFrame, sizes: DataFrame) -> DataFrame:
    """Split each list in `sizes` into tiles, pairing every member block (`shelf`) with every query block (`party`)."""
    # Safe to broadcast: one row per list, and there are fewer lists than rows in the bounded sample.
    assigned = _assign_members_and_probes(index).join(broadcast(sizes), "list")
    is_member = col("error").isNotNull()

    def assign_blocks(count_col: str, use_single_block: Column) -> Column:
        hashed = array(pmod(xxhash64("id"), col(count_col)))
        all_blocks = sequence(lit(0), col(count_col) - 1)
        return explode(when(use_single_block, hashed).otherwise(all_blocks))

    tiled = assigned.withColumn(
        "shelf", assign_blocks("shelves", is_member)
    ).withColumn("party", assign_blocks("parties", ~is_member))
    return tiled.drop("shelves", "parties")


def _search_within_cones(index: DataFrame, open_lists: int) -> DataFrame:
    """Compute neighbor counts and component roots within each cone by aggregation, without pairwise comparison."""
    members = index.where(col("home") >= open_lists)
    totals = members.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    # Safe to broadcast: one row per cone, so at most `MAX_CONES` rows.
    return members.join(broadcast(totals), "home").selectExpr(
        "id", "total - copies AS partners", "root"
    )


def _search_tile(tile: pa.Table, layout: _IndexLayout, threshold: float) -> pa.Table:
    """Return the neighbor count and component root (lowest reachable id) of each matched vector in a tile.

    Two vectors in k-means lists may probe each other's list. To avoid double counting, such a pair counts only when
    the query has the lower id.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    list_id = tile["list"][0].as_py()
    vectors, lengths = _to_padded_matrix(tile["vector"], layout.width)
    is_member = tile["code"].is_valid().to_numpy()
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    codes = unpack_binary(tile["code"].drop_null())[0].reshape(
        len(members), len(layout.quantizer.codebooks)
    )
    max_sq_dist = (
        math.sqrt(2 - 2 * threshold) + tile["error"].drop_null().to_numpy()[:, None]
    ) ** 2 + _SLACK
    nodes, node_idx = np.unique(ids, return_inverse=True)
    neighbor_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    batch_size = min(_QUERIES_AT_ONCE, math.ceil(_PAIRS_AT_ONCE / max(len(members), 1)))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        is_candidate = (
            layout.quantizer.squared_distances(
                codes, list_id, _l2_normalize(vectors[batch])
            )
            <= max_sq_dist
        )
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        member_idx = members[row_mask]
        query_idx = batch[col_mask]
        is_match = is_candidate[np.ix_(row_mask, col_mask)] & (
            _cosine_similarities(vectors[member_idx], vectors[query_idx]) >= threshold
        )
        is_match &= lengths[member_idx, None] == lengths[query_idx]
        if list_id < layout.open_lists:
            is_match &= ids[member_idx, None] > ids[query_idx]
        np.add.at(neighbor_counts, node_idx[member_idx], is_match @ copies[query_idx])
        np.add.at(neighbor_counts, node_idx[query_idx], copies[member_idx] @ is_match)
        left, right = np.nonzero(is_match)
        roots = find_component_roots(
            len(nodes),
            roots[node_idx[member_idx]][left],
            roots[node_idx[query_idx]][right],
        )[roots]
    return pa.table(
        {"id": nodes, "partners": neighbor_counts, "root": nodes[roots]}
    ).filter(neighbor_counts > 0)


def _search_neighbors(
    distinct_df: DataFrame,
    keep: Materializer,
    threshold: float,
    recall: float,
    max_sample_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Index the distinct vectors and return the neighbor counts and component roots from all tiles and cones."""
    total_rows, width = distinct_df.agg(count("*"), F.max(size("vector"))).first()
    if not total_rows:
        return distinct_df.select(
            "id", col("copies").alias("partners"), col("id").alias("root")
        )
    sample_key = pmod(xxhash64("digest"), lit(total_rows))
    sample = (
        distinct_df.where(sample_key < 4 * max_sample_rows)
        .orderBy(sample_key, "digest")
        .limit(2 * max_sample_rows)
    )
    fitted = _IndexLayout.fit(
        *_to_padded_matrix(sample.select("vector").toArrow()["vector"], width),
        max_sample_rows,
        total_rows,
        threshold,
        recall,
    )
    layout = distinct_df.sparkSession.sparkContext.broadcast(fitted)
    index = keep(_index(distinct_df, layout), "index")
    sizes = keep(_count_list_blocks(index, tile_rows), "list-sizes")
    num_passes = math.ceil((fitted.probes + 1) / COPIES_PER_PASS)

    def run_search_pass(pass_idx: int) -> DataFrame:
        matches = apply_in_arrow(
            _tiles(index, sizes.where(col("list") % num_passes == pass_idx)),
            ["list", "shelf", "party"],
            lambda tile: _search_tile(tile, layout.value, threshold),
            "id long, partners long, root long",
        )
        return keep(matches, "tile-links")

    cone_matches = keep(_search_within_cones(index, fitted.open_lists), "cone-links")
    return reduce(
        DataFrame.unionAll, map(run_search_pass, range(num_passes)), cone_matches
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.995,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find near-duplicate vectors by cosine similarity and group them into connected components.

    Returns one row per input row with `id_col`, `n_links` (the neighbor count), `component_id` (the lowest id in the
    component) and `kept` (whether the row survives deduplication).

    Every match has a double-precision cosine similarity of at least `threshold`. Enough lists are probed to reach
    roughly `recall` for pairs at the threshold, and higher recall for closer pairs; identical vectors always match.
    Codebooks are trained on at most `max_sample_rows` distinct vectors. The probe count is tuned on a holdout set of
    the same size, or on all vectors if the table is too small. Every row is indexed. The index has sqrt(n) lists,
    capped at one per eight sample rows, so increase `max_sample_rows` for tables above roughly 20 million rows.

    Vectors that are null, empty, all zero, or contain a null or non-finite value match nothing. Vectors of different
    dimensions never match each other. Rows with a null id match nothing, have no component and are kept. Rows with
    duplicate ids are all returned, count as neighbors and share a component.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must lie in (0, 1]")
    df = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    digest = struct(
        xxhash64("vector").alias("high"),
        xxhash64(size("vector"), "vector").alias("low"),
    )
    is_valid = coalesce(
        col("id").isNotNull() & _is_finite_nonzero(col("vector")), lit(False)
    )
    valid_df = df.where(is_valid).withColumn("digest", digest)
    with workspace() as materialize:
        agg_exprs = (
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        distinct_df = materialize(
            valid_df.groupBy("digest").agg(*agg_exprs), "distinct-vectors"
        )
        matches = _search_neighbors(
            distinct_df, materialize, threshold, recall, max_sample_rows, tile_rows
        )
        counts = distinct_df.join(
            matches.groupBy("id").agg(F.sum("partners").alias("partners")), "id", "left"
        )
        counts = materialize(
            counts.selectExpr(
                "digest", "id AS first", "nvl(partners, 0) + copies - 1 AS n_links"
            ),
            "counts",
        )
        hot_keys = HotKeys.from_counts(distinct_df, ["digest"], "copies")
        valid_df = salted_join(
            valid_df.select("id", "digest"), counts, ["digest"], hot_keys, "id"
        )
        valid_df = materialize(valid_df.drop("digest"), "equal-vectors")
        components = connected_components(
            matches.select("id", "root").unionAll(valid_df.select("id", "first")),
            materialize,
        )
        all_counts = valid_df.select("id", "n_links").unionAll(
            df.where(~is_valid).select("id", lit(0))
        )
        result = all_counts.join(components.toDF("id", "root"), "id", "left").select(
            "id", "n_links", coalesce("root", "id"), col("root").isNull()
        )
        return materialize_to_scratch(
            result.toDF(id_col, "n_links", "component_id", "kept"),
            "near-duplicate-vectors",
        )


def estimate_pair_recall(
    vectors: DataFrame,
    result: DataFrame,
    *,
    threshold: float = 0.95,
    every: int = 50,
    tile_rows: int = TILE_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Estimate the pair recall of a `near_duplicate_vectors` result. Return 1 if the sample has no true pairs.

    Ground truth comes from a tiled brute-force comparison of each row whose id is divisible by `every` with all rows.
    """
    df = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    df = df.where(col("id").isNotNull() & _is_finite_nonzero(col("vector")))
    total_rows, query_count = df.agg(
        count("*"), count_if(col("id") % every == 0)
    ).first()
    if not query_count:
        return 1.0
    block_counts = {
        "shelf": math.ceil(total_rows / tile_rows),
        "party": math.ceil(query_count / _QUERIES_AT_ONCE),
    }

    def assign_tiles(
        side_df: DataFrame, hash_col: str, replicate_col: str
    ) -> DataFrame:
        assigned = side_df.withColumn(
            hash_col, pmod(xxhash64("id"), lit(block_counts[hash_col]))
        )
        return assigned.withColumn(
            replicate_col,
            explode(sequence(lit(0), lit(block_counts[replicate_col] - 1))),
        )

    def count_matches(tile: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(tile["vector"], tile["length"][0].as_py())[0]
        is_query = tile["asks"].to_numpy()
        return pa.table(
            {
                "links": [
                    np.count_nonzero(
                        _cosine_similarities(matrix[is_query], matrix[~is_query])
                        >= threshold
                    )
                ]
            }
        )

    queries = assign_tiles(
        df.where(col("id") % every == 0), "party", "shelf"
    ).withColumn("asks", lit(True))
    tiled = queries.unionByName(
        assign_tiles(df, "shelf", "party").withColumn("asks", lit(False))
    )
    tile_counts = apply_in_arrow(
        tiled.withColumn("length", size("vector")),
        ["length", *block_counts],
        count_matches,
        "links long",
    )
    true_pairs = tile_counts.agg(F.sum("links")).first()[0] - query_count
    found_pairs = (
        result.where(column(id_col) % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return found_pairs / true_pairs if true_pairs > 0 else 1.0
