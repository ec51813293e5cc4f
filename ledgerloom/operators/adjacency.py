"""Pre-partitioned, cached edges for iterative graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators.skew import SALT, Salting, estimate_partitions


class Adjacency:
    """Context manager that caches staged `src` -> `dst` edges and unpersists them on exit.

    Edges are partitioned and sorted by source, so each iteration shuffles only the nodes. Edges of
    high-degree nodes are salted across partitions, and lost partitions are recomputed from the
    staged files.
    """

    def __init__(self, edges: DataFrame, edge_count: int) -> None:
        self._salting = Salting.measure(edges, "src")
        self._edges = (
            self._salting.scatter(edges)
            .repartition(
                estimate_partitions(edges.sparkSession, edge_count), "src", SALT
            )
            .sortWithinPartitions("src", SALT)
            .persist()
        )
        # Materialise the cache; the planner ignores its partitioning and ordering until then.
        self._edges.count()

    @property
    def sources(self) -> DataFrame:
        """The source `node` of each edge, one row per edge."""
        return self._edges.selectExpr("src AS node")

    def follow(self, nodes: DataFrame) -> DataFrame:
        """Join each `node` to its outgoing edges, keeping the node's other columns."""
        salted_nodes = self._salting.replicate(nodes.withColumnRenamed("node", "src"))
        return self._edges.join(salted_nodes.hint("merge"), ["src", SALT])

    def __enter__(self) -> Adjacency:
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()
