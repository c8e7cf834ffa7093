"""Connected components, computed locally within a task or distributed across the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.packets import map_buckets
from ratefold.llm.rows import Columns
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import Measured, stage

LINKS_PER_BUCKET = 1 << 20


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to stars that connect each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def connected_components(edges_df: DataFrame) -> Measured:
    """Given (`node`, `other`) edges, map each `node` to the smallest in its component, as `root`.

    Roots are omitted from the output. Edges are first reduced to stars within size-bounded buckets.
    Large-star and small-star steps then alternate (Kiveris et al., 2014), which converges in few
    rounds even for long chains and never increases the edge count.
    """
    edges = _contract_edges(
        stage(_canonicalize_edges(edges_df.select("node", "other")))
    )
    while True:
        symmetric_df = edges.rows.union(edges.rows.select("other", "node"))
        min_neighbours = _find_min_neighbours(symmetric_df)
        if not min_neighbours.metrics["unsettled"]:
            min_neighbours.release()
            return edges.view(edges.rows.withColumnRenamed("other", "root"))
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        reversed_df = edges.rows.selectExpr("other AS node", "node AS other")
        large_star = stage(
            _canonicalize_edges(
                _join_min_neighbours(reversed_df, min_neighbours).select(
                    "other", "least"
                )
            )
        )
        edges.release()
        min_neighbours.release()
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = _find_min_neighbours(large_star.rows)
        endpoints = F.explode(F.array("node", "other"))
        edges = stage(
            _canonicalize_edges(
                _join_min_neighbours(large_star.rows, min_neighbours).select(
                    endpoints, "least"
                )
            )
        )
        large_star.release()
        min_neighbours.release()


def _contract_edges(edges: Measured) -> Measured:
    def reduce_bucket(_: int, bucket: pa.Table) -> Columns:
        nodes, roots = reduce_to_star_edges(
            bucket["node"].to_numpy(), bucket["other"].to_numpy()
        )
        return {"node": nodes, "other": roots}

    bucket_id = F.pmod(
        F.xxhash64("node", "other"), F.lit(1 + edges.n_rows // LINKS_PER_BUCKET)
    )
    stars_df = map_buckets(
        edges.rows.withColumn("bucket", bucket_id),
        reduce_bucket,
        "node bigint, other bigint",
    )
    contracted = stage(stars_df.distinct())
    edges.release()
    return contracted


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `node` > `other`, and deduplicate."""
    edges_df = pairs_df.toDF("a", "b").where("a != b")
    return edges_df.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame) -> Measured:
    """Find the minimum of each node and its neighbours, and count unconverged nodes.

    The graph has converged to stars once no node with a smaller neighbour has degree above one.
    """
    min_neighbours_df = edges_df.groupBy("node").agg(
        F.expr("least(node, min(other)) AS least"), F.expr("count(*) AS n")
    )
    return stage(
        min_neighbours_df, unsettled=F.expr("count_if(least < node AND n > 1)")
    )


def _join_min_neighbours(edges_df: DataFrame, min_neighbours: Measured) -> DataFrame:
    return lookup(
        edges_df,
        min_neighbours,
        "node",
        "inner",
        min_neighbours.rows.select("node", "n"),
    )
