"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import IterationState

# At Spark's default batch size, a task holds at most five million edges at a time.
_BATCHES_PER_MERGE = 500


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``.

    ``edges`` must have two long columns. Alternating the large-star and small-star steps (Kiveris
    et al., 2014) flattens chains of any length in a logarithmic number of iterations. Between
    iterations, each task also merges the edges in its partition, which saves most iterations when
    components are small.
    """
    state = IterationState(edges.sparkSession, "components")
    edges = edges.toDF("node", "component")
    while True:
        edges, _ = state.advance(_merge_within_partitions(edges))
        split_flags = edges.groupBy("node").agg(
            F.expr("min(component) < max(component) AS split")
        )
        if split_flags.filter("split").isEmpty():
            return edges.distinct()
        links = edges.filter("node != component")
        linked_nodes = links.selectExpr(
            "explode(array(node, component)) AS node"
        ).distinct()
        isolated_nodes = edges.filter("node = component").join(
            linked_nodes, "node", "left_anti"
        )
        edges = _small_star(_large_star(links)).union(isolated_nodes)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour."""
    parents = edges.groupBy("node").agg(F.min("component").alias("parent"))
    parents = parents.withColumnRenamed("node", "component")
    joined = skew_safe_join(edges, parents, ["component"], "left")
    return joined.selectExpr(
        "node", "coalesce(parent, component) AS component"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("node").agg(F.min("component").alias("parent"))
    return skew_safe_join(edges, parents, ["node"]).selectExpr(
        "IF(component = parent, node, component) AS node", "parent AS component"
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Run union-find within each partition, linking every node to its smallest connected node."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
            src, dst = np.split(indices, 2)
            root = np.arange(len(nodes))
            while (src != dst).any():
                np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
                while (root != root[root]).any():
                    root = root[root]
                src, dst = root[src], root[dst]
            yield pa.record_batch([nodes, nodes[root]], names=["node", "component"])

    return edges.hint("rebalance", "component").mapInArrow(
        union_find, "node long, component long"
    )
