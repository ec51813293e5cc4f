"""Community detection for accounts that transact mostly with each other."""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import zero_if_null
from ledgerloom.network.groups import build_transfer_edges
from ledgerloom.operators.adjacency import Adjacency
from ledgerloom.operators.components import (
    add_reverse_edges,
    connected_components,
    add_component_stats,
)
from ledgerloom.operators.skew import join_lookup
from ledgerloom.operators.staging import StagedFrame


def detect_trading_communities(
    postings: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Group accounts into high-modularity communities, weighting edges by posting count.

    Each account starts in the same community as its highest-weight neighbour. Accounts then move
    to the best neighbouring community, as in the Louvain method (Blondel et al., 2008), until an
    iteration improves modularity by less than `min_gain`. Moves are simultaneous and can conflict,
    so an iteration is accepted only if the exact modularity increases.
    """
    pairs = (
        build_transfer_edges(postings)
        .filter("src != dst")
        .groupBy(F.expr("least(src, dst) AS src"), F.expr("greatest(src, dst) AS dst"))
        .agg(F.count("*").alias("weight"))
    )
    with (
        StagedFrame(pairs, weight=F.sum("weight")) as edges,
        Adjacency(add_reverse_edges(edges.rows), 2 * edges.count) as adjacency,
    ):
        total_degree = 2 * (edges.metrics["weight"] or 1)
        initial = StagedFrame(_init_communities(add_reverse_edges(edges.rows)))
        best, modularity = _evaluate_communities(
            adjacency, initial, total_degree, seed=0
        )
        for seed in count(1):
            candidate, new_modularity = _evaluate_communities(
                adjacency, best, total_degree, seed
            )
            gain = new_modularity - modularity
            if gain > 0:
                best, candidate, modularity = candidate, best, new_modularity
            candidate.discard()
            if gain <= 0 or gain < min_gain:
                break
    return add_component_stats(best.rows).toDF(
        "account_rk", "community_rk", "community_size"
    )


def _init_communities(edges: DataFrame) -> DataFrame:
    """Return each `node`, its `degree` and its component over top-weight edges as `proposal`."""
    top_edges = StagedFrame(
        edges.groupBy("src").agg(
            F.expr("min_by(dst, struct(-weight, dst)) AS dst"),
            F.expr("sum(weight) AS degree"),
        )
    ).rows
    components = connected_components(top_edges).withColumnRenamed("label", "proposal")
    return top_edges.selectExpr("src AS node", "degree").join(components, "node")


def _evaluate_communities(
    adjacency: Adjacency, state: StagedFrame, total_degree: int, seed: int
) -> tuple[StagedFrame, Fraction]:
    """Set each node's `label` to its `proposal`, compute modularity and propose the next moves."""
    nodes = state.rows.selectExpr("node", "degree", "proposal AS label")
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    nodes = join_lookup(nodes, volumes, "label", table_rows=state.count)
    # Sum the edge weights from each node to each neighbouring community (`option`).
    community_weights = (
        adjacency.follow(nodes.drop("degree"))
        .selectExpr(
            "dst AS node", "label AS option", "volume AS option_volume", "weight"
        )
        .groupBy("node", "option", "option_volume")
        .agg(F.sum("weight").alias("weight"))
    )
    options = join_lookup(
        community_weights,
        nodes,
        "node",
        table_rows=state.count,
        keys_from=adjacency.sources,
    )
    next_state = StagedFrame(
        _propose_moves(options, total_degree, seed),
        inner=zero_if_null(F.sum("inner_weight")),
        chance=zero_if_null(
            F.sum(F.col("degree").cast("decimal(19,0)") * F.col("volume"))
        ),
    )
    internal = next_state.metrics["inner"]
    expected = int(next_state.metrics["chance"])
    return next_state, Fraction(internal, total_degree) - Fraction(
        expected, total_degree**2
    )


def _propose_moves(options: DataFrame, total_degree: int, seed: int) -> DataFrame:
    """Compute each node's `inner_weight` and its next community (`proposal`) by modularity gain."""
    degree = F.col("degree")
    is_current = F.expr("option = label")

    def compute_gain(weight: Column, others_volume: Column) -> Column:
        """Return a node's edge weight into a community minus the weight expected at random."""
        return weight - degree / total_degree * others_volume

    option_gain = compute_gain(
        F.col("weight"),
        F.col("option_volume") - zero_if_null(F.when(is_current, degree)),
    )
    improves = F.col("best.fit") > compute_gain(
        F.col("inner_weight"), F.col("volume") - degree
    )
    # Freeze a pseudo-random quarter of the nodes per iteration so that pairs do not oscillate.
    can_move = F.pmod(F.xxhash64(F.lit(seed), "node"), F.lit(4)) > 0
    proposal = F.when(can_move & improves, F.col("best.option")).otherwise(
        F.col("label")
    )
    return (
        options.groupBy("node", "degree", "label", "volume")
        .agg(
            zero_if_null(F.sum(F.when(is_current, F.col("weight")))).alias(
                "inner_weight"
            ),
            F.max(F.struct(option_gain.alias("fit"), "option")).alias("best"),
        )
        .withColumn("proposal", proposal)
        .drop("best")
    )
