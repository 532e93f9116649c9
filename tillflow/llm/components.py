"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.work_tables import stored


class Forest:
    """Disjoint sets; the smallest member stands for its set."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, node: object) -> object:
        path = []
        while (above := self.parent.get(node, node)) != node:
            path.append(node)
            node = above
        for passed in path:
            self.parent[passed] = node
        return node

    def join(self, a: object, b: object) -> bool:
        """Join the sets of two nodes; False if they were one already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def _contracted(edges: DataFrame) -> DataFrame:
    """The same components with one edge for each node of a partition, to its smallest known neighbour."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                forest.join(a, b)
        nodes = list(forest.parent)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(map(forest.root, nodes), pa.binary())],
                                         names=["a", "b"])

    return edges.mapInArrow(contract, "a binary, b binary")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for all nodes of ``a``, ``b`` edges but the roots.

    Each round points the neighbours of a node at its smallest one, first the
    larger neighbours and then the smaller; the number of rounds grows with the
    logarithm of the components' size. A node's smallest neighbour is a minimum
    that combines before the shuffle.
    """
    edges = stored(_contracted(edges.select("a", "b").filter("a <> b")), "edges")
    mark = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum")).first()
        if state == mark or not state["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = state
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(
            F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        edges = stored(edges.filter("a <> b").distinct(), "edges")
