"""Flatten an effective-dated table into non-overlapping spans, each with its effective version.

An entity's start and end dates split time into numbered elementary intervals (`stretch`). Comparing
every interval with every version would be quadratic for an entity with many versions, so they are
joined through a segment tree: node n at level k covers the 2^k intervals starting at n * 2^k. Each
version is inserted into two nodes per level and each interval probes one, so the cost does not
depend on how far apart the dates are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.versions import Versions


def build_timeline(versions: Versions) -> DataFrame:
    """Return each entity's covered spans, `valid_from` to `valid_to`, with effective attributes."""
    key = versions.key
    window = Window.partitionBy(key).orderBy("valid_from")
    boundaries = (
        versions.covering()
        .select(
            key,
            F.struct(versions.start, *versions.attributes).alias("version"),
            F.explode(F.array(versions.first_day, versions.day_after)).alias(
                "valid_from"
            ),
        )
        .withColumn("stretch", F.dense_rank().over(window))
    )
    intervals = (
        boundaries.withColumn(
            "valid_to", F.date_sub(F.lead("valid_from").over(window), 1)
        )
        .filter("valid_from <= valid_to")
        .withColumn("level", _explode_tree_levels("stretch"))
        .selectExpr(
            key, "valid_from", "valid_to", "level", "shiftright(stretch, level) AS node"
        )
    )
    return (
        intervals.join(
            _latest_per_node(boundaries, key).hint("merge"), [key, "level", "node"]
        )
        .groupBy(key, "valid_from", "valid_to")
        .agg(F.max("version").alias("version"))
        .select(key, "valid_from", "valid_to", "version.*")
        .drop(versions.start)
    )


def _latest_per_node(boundaries: DataFrame, key: str) -> DataFrame:
    """Return the latest version in each segment tree node.

    At each level, a version is inserted into the first and last nodes that it fully covers.
    """
    first_node = "shiftright(first_stretch - 1, level) + 1"
    last_node = "shiftright(next_stretch, level) - 1"
    return (
        boundaries.groupBy(key, "version")
        .agg(
            F.min("stretch").alias("first_stretch"),
            F.max("stretch").alias("next_stretch"),
        )
        .withColumn("level", _explode_tree_levels("next_stretch - first_stretch"))
        .filter(f"{first_node} <= {last_node}")
        .withColumn("node", F.expr(f"explode(array({first_node}, {last_node}))"))
        .groupBy(key, "level", "node")
        .agg(F.max("version").alias("version"))
    )


def _explode_tree_levels(interval_count: str) -> Column:
    """Explode into one row per tree level whose nodes cover at most `interval_count` intervals."""
    return F.expr(f"explode(sequence(0, length(bin({interval_count})) - 1))")
