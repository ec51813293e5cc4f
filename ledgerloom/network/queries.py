"""Query entry points that run the graph analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger import Ledger
from ledgerloom.network import communities, flow_rank, groups, rings, tracing


def account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by postings."""
    return groups.find_account_clusters(Ledger.from_folder(spark, data_dir).postings)


def round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts within which funds can flow back to the sender."""
    return groups.find_round_trip_groups(Ledger.from_folder(spark, data_dir).postings)


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that funds from unknown accounts could have reached."""
    return tracing.trace_unknown_funds(Ledger.from_folder(spark, data_dir))


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account cycles that transferred at least a million roubles within a week."""
    return rings.find_circular_transfers(Ledger.from_folder(spark, data_dir))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by their centrality in the money flow graph."""
    return flow_rank.compute_flow_rank(Ledger.from_folder(spark, data_dir))


def trading_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that transact mostly with each other, as potential related parties."""
    return communities.detect_trading_communities(
        Ledger.from_folder(spark, data_dir).postings
    )
