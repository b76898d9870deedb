"""Connected components of a graph with 64-bit integer node IDs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, pmod, xxhash64

from spotgauge.operators.skew import LookupTable
from spotgauge.shipping import ship_package
from spotgauge.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. `roots` maps each index to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, preserving connectivity with the fewest edges."""
    is_leaf = roots != np.arange(len(roots))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_edges(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoints)
    return pa.table(star_edges(nodes, roots))


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Given edges (`node`, `root`), map each non-root `node` to its `root`, the smallest node in its component.

    Two steps alternate until every component is a star. Each task contracts its partition of the edges into stars,
    merging the roots of each node; pointer jumping then redirects every edge to its root's root, halving all paths.
    Edges are hash-partitioned by their larger endpoint, so the centre of a giant component does not cause skew.
    """
    ship_package(edges.sparkSession)
    ordered_endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    while True:
        edges = materialize(edges.select(*ordered_endpoints).distinct())
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        by_partition = edges.groupBy(pmod(xxhash64("node"), lit(num_partitions)))
        edges = materialize(by_partition.applyInArrow(_contract_edges, EDGE_SCHEMA))
        if num_partitions == 1:
            return edges
        roots_by_node = edges.groupBy("node").agg(
            F.min("root").alias("next_root"), F.max("root").alias("other_root")
        )
        root_lookup = LookupTable.of(
            roots_by_node.withColumnRenamed("node", "root"), ["root"]
        )
        joined_edges = root_lookup.attach(edges, "left", spread_by="node", reused=True)
        multi_root_nodes = root_lookup.facts.where("next_root != other_root")
        two_hop_paths = joined_edges.where("next_root IS NOT NULL")
        if multi_root_nodes.isEmpty() and two_hop_paths.isEmpty():
            return edges.distinct()
        edges = joined_edges.select("node", coalesce("next_root", "root").alias("root"))
