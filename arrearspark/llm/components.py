"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearspark.session import checkpoint_dir


EDGES_PER_TASK = 500_000


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a partition: every node points to the smallest one it is tied to."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    for batch in batches:
        for one, other in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            one, other = root(one), root(other)
            parent[max(one, other)] = min(one, other)
    nodes = [node for node in parent if root(node) != node]
    yield pa.RecordBatch.from_pydict({"u": pa.array(nodes, pa.int64()),
                                      "v": pa.array([root(n) for n in nodes], pa.int64())})


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (two columns of long ids) the smallest id it is connected to.

    Returns (id, component) for every node that has an edge to another one, apart from that
    smallest id itself. Tasks of at most about EDGES_PER_TASK edges shrink them by union-find. If
    there are several such tasks, large-star and small-star steps join their trees until nothing
    changes. Each step is stored in the checkpoint folder.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("u", "v").where("u <> v")
    tasks = math.ceil(edges.count() / EDGES_PER_TASK)
    edges = edges.coalesce(max(1, tasks)).mapInArrow(_unite, "u long, v long").checkpoint()
    state = None
    while tasks > 1:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        tied = large.join(least, "u")
        edges = (tied.select("u", F.col("least").alias("v"))
                 .union(tied.select(F.col("v").alias("u"), F.col("least").alias("v")))
                 .where("u <> v").distinct().checkpoint())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
