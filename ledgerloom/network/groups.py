"""Connected and strongly connected components of the account graph."""

from pyspark.sql import DataFrame

from ledgerloom.operators.components import (
    connected_components,
    add_component_stats,
    strongly_connected_components,
)


def build_transfer_edges(postings: DataFrame) -> DataFrame:
    """Convert postings to edges from the debit account (`src`) to the credit account (`dst`)."""
    return postings.withColumnsRenamed(
        {"debet_account_rk": "src", "credit_account_rk": "dst"}
    )


def find_account_clusters(postings: DataFrame) -> DataFrame:
    """Find connected components of accounts. Each can be reconciled independently."""
    clusters = add_component_stats(connected_components(build_transfer_edges(postings)))
    return clusters.toDF("account_rk", "cluster_rk", "cluster_size")


def find_round_trip_groups(postings: DataFrame) -> DataFrame:
    """Find strongly connected components of two or more accounts over positive transfers."""
    groups = add_component_stats(
        strongly_connected_components(
            build_transfer_edges(postings).filter("debet_amount > 0")
        )
    )
    return groups.filter("size > 1").toDF("account_rk", "group_rk", "group_size")
