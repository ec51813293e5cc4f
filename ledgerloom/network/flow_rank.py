"""Account centrality in the money flow graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.ledger import Ledger
from ledgerloom.network.groups import build_transfer_edges
from ledgerloom.operators.adjacency import Adjacency
from ledgerloom.operators.components import add_reverse_edges
from ledgerloom.operators.staging import StagedFrame


def compute_flow_rank(
    ledger: Ledger, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over rouble flows between accounts. Scores are positive and sum to 1.

    Each iteration distributes an account's score in proportion to its outgoing flows. The total
    score of dangling nodes (accounts with no outflow) is collected as a metric while the state is
    written, then redistributed evenly.
    """
    roubles = F.expr("double(debet_amount) * double(debet_rate)")
    flow = F.sum(F.when((roubles > 0) & F.expr("src != dst"), roubles)).alias("flow")
    dangling_mass = F.expr("coalesce(sum(if(outflow IS NULL, score, 0)), 0)")
    transfers = build_transfer_edges(ledger.valued_postings(["debet"]))
    with (
        StagedFrame(transfers.groupBy("src", "dst").agg(flow)) as edges,
        Adjacency(edges.rows.filter("flow > 0"), edges.count) as adjacency,
    ):
        # Scores are scaled by the number of accounts so that each starts at 1.
        accounts = (
            add_reverse_edges(edges.rows)
            .groupBy(F.col("src").alias("node"))
            .agg(
                F.expr("sum(flow) FILTER (WHERE forward) AS outflow"),
                F.expr("1D AS score"),
            )
        )
        state = StagedFrame(accounts, stranded=dangling_mass)
        account_count = max(state.count, 1)
        for _ in range(iterations):
            base_score = (
                1 - damping + damping * state.metrics["stranded"] / account_count
            )
            contributions = adjacency.follow(state.rows).selectExpr(
                "dst AS node",
                "CAST(NULL AS double) AS outflow",
                "score * flow / outflow AS share",
            )
            scores = (
                contributions.unionByName(
                    state.rows.selectExpr("node", "outflow", "0D AS share")
                )
                .groupBy("node")
                .agg(
                    F.expr("max(outflow) AS outflow"),
                    F.expr(f"{base_score!r}D + {damping!r}D * sum(share) AS score"),
                )
            )
            state = state.advance(scores, stranded=dangling_mass)
    return state.rows.selectExpr(
        "node AS account_rk", f"score / {account_count} AS score"
    )
