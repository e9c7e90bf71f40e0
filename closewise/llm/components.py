"""Connected components of a distributed edge table.

Each partition first reduces its edges to a spanning forest with union-find.
Then stars are contracted in rounds: every node's neighbours are tied to the
smallest of them, first the larger ones, then the smaller ones, until every
component is one star around its least id.  That takes a number of rounds
logarithmic in the component size.  A round is a grouping by minimum and a
join, so a node with very many neighbours costs no more than its edges, and
each round's edges are stored, so a lost executor repeats one round at most.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closewise.session import materialize


def _forest(batches):
    parent: dict = {}

    def root(node):
        while (above := parent.get(node, node)) != node:
            parent[node] = node = parent.get(above, above)
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())],
                                     names=["a", "b"])


def _tie(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of each node to its least neighbour or itself."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(turned) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    tied = around.join(least, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (long columns a, b) but the least of each component.

    The component is its least id; null ends and loops are ignored.
    """
    # stored first: edges often come out of Python, and a task should run one Python function at a time
    edges = materialize(edges.where("a <> b"))
    now = materialize(edges.mapInArrow(_forest, "a bigint, b bigint").where("a <> b").distinct())
    state = None
    while True:
        # a star forest has one edge for each node but the centres, and no centre is tied to another
        found = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = found
        now = materialize(_tie(_tie(now, True), False))
