"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from marquee.llm.batches import apply_in_arrow
from marquee.operators.skew import HotKeys, salted_join
from marquee.sources.folders import Materializer

EDGES_PER_GROUP = 500_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's connected component, for nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        np.concatenate([links["node"], links["root"]]), return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoint_indices, 2))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _contract_edges(links: DataFrame, num_groups: int, *hash_cols: str) -> DataFrame:
    """Hash edges into groups and replace them with edges from each node to its lowest reachable node in the group."""
    bucketed_df = links.withColumn("group", pmod(xxhash64(*hash_cols), lit(num_groups)))
    return apply_in_arrow(
        bucketed_df, ["group"], _to_star_edges, "node long, root long"
    )


def _shortcut_roots(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Repoint each edge to its root's lowest parent. A salted join spreads large stars across several tasks."""
    parents_df = materialize(
        links.groupBy(col("node").alias("root")).agg(F.min("root").alias("above")),
        "roots",
    )
    joined_df = salted_join(
        links, parents_df, ["root"], HotKeys.from_rows(links, ["root"]), "node", "left"
    )
    return joined_df.select("node", coalesce("above", "root").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints_df = links.select("node").unionAll(links.select("root").distinct())
    return endpoints_df.groupBy("node").count().where("count > 1").isEmpty()


def connected_components(
    links: DataFrame, materialize: Materializer, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Map every non-root `node` in the edge list to its `root`, the lowest node id in its component.

    `links` has two integer columns. Union-find within groups of about `edges_per_group` edges alternates with a join
    that halves the paths between groups, as in the large-star and small-star method of Kiveris et al. (2014). Edges
    are grouped by their higher endpoint, so the root of a very large component does not cause partition skew.
    """
    links = materialize(links.toDF("node", "root").where("node != root"), "links")
    num_groups = max(1, math.ceil(links.count() / edges_per_group))
    links = materialize(_contract_edges(links, num_groups, "node", "root"), "stars")
    while num_groups > 1 and not _is_star_forest(links):
        links = materialize(
            _contract_edges(_shortcut_roots(links, materialize), num_groups, "node"),
            "stars",
        )
    return links
