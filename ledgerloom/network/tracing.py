"""Funds tracing along time-ordered paths of postings."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.ledger import Ledger
from ledgerloom.network.groups import build_transfer_edges
from ledgerloom.operators.adjacency import Adjacency
from ledgerloom.operators.staging import StagedFrame


def trace_unknown_funds(ledger: Ledger) -> DataFrame:
    """Find the accounts reachable by funds from accounts missing from the account table.

    A path is a chain of positive postings with non-decreasing dates. `first_reached` is the
    earliest arrival over all paths, and `fewest_steps` is the length of the shortest path, which
    may arrive later.

    After step n, each account holds its earliest arrival within n hops. Only accounts whose arrival
    just improved are expanded, until convergence; paths are never enumerated.
    """
    transfers = build_transfer_edges(ledger.postings).filter(
        "debet_amount > 0 AND src != dst"
    )
    with (
        StagedFrame(transfers.select("src", "dst", "oper_date").distinct()) as edges,
        Adjacency(edges.rows, edges.count) as adjacency,
    ):
        state = StagedFrame(_find_unknown_sources(ledger))
        for step in count(1):
            candidates = (
                adjacency.follow(state.rows.filter("improved"))
                .filter("oper_date >= arrival")
                .selectExpr("dst AS node", "oper_date AS offer", f"{step} AS steps")
            )
            reached = (
                state.rows.unionByName(candidates, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.expr("least(min(arrival), min(offer)) AS arrival"),
                    F.expr("min(steps) AS steps"),
                    F.expr(
                        "min(arrival) IS NULL OR min(offer) < min(arrival) AS improved"
                    ),
                )
            )
            state = state.advance(reached, improved=F.count_if("improved"))
            if not state.metrics["improved"]:
                break
    return state.rows.filter("steps > 0").selectExpr(
        "node AS account_rk", "arrival AS first_reached", "steps AS fewest_steps"
    )


def _find_unknown_sources(ledger: Ledger) -> DataFrame:
    """Find payers missing from the account table, using their first payment date as `arrival`."""
    return (
        build_transfer_edges(ledger.postings)
        .filter("debet_amount > 0")
        .groupBy("src")
        .agg(F.min("oper_date").alias("arrival"))
        .join(ledger.accounts.rows, F.expr("src = account_rk"), "left_anti")
        .selectExpr("src AS node", "arrival", "0 AS steps", "true AS improved")
    )
