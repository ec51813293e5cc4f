"""Tests for generic operators: correctness against brute force and partition balance under skew."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom import Period
from ledgerloom.operators.adjacency import Adjacency
from ledgerloom.operators.running import add_running_totals
from ledgerloom.operators.skew import BROADCAST_ROWS_SETTING, find_hot_keys, join_lookup
from ledgerloom.operators.spans import explode_span_days
from ledgerloom.operators.timeline import build_timeline
from ledgerloom.operators.versions import VersionIndex, Versions, get_date_blocks
from ledgerloom.schema import BIGINT, DATE, Field, Table
from tests.support.compare import assert_same_rows
from tests.support.frames import make_dataframe
from tests.support.plans import get_physical_plan

VERSIONS_TABLE = Table(
    "",
    "",
    (
        Field("key", BIGINT),
        Field("first", DATE),
        Field("last", DATE),
        Field("tag", BIGINT),
    ),
)
PROBES_TABLE = Table("", "", (Field("key", BIGINT), Field("on_date", DATE)))
# Span the Unix epoch to cover both negative and positive day numbers.
PERIOD = Period(date(1969, 9, 1), date(1970, 5, 1))


@pytest.fixture(scope="module")
def tangled(spark):
    """Return arbitrarily overlapping versions and the effective tag for each key and date."""
    rng = Random(0)
    rows = []
    for key, count in enumerate([150, 40, 5, 2, 1]):
        for valid_from in rng.sample(PERIOD.days(), count):
            valid_to = valid_from + timedelta(
                days=rng.choice([-1, 0, 0, 1, 3, 63, 64, 100])
            )
            rows.append(
                (key, valid_from, None if len(rows) % 60 == 59 else valid_to, len(rows))
            )
    effective_tags = {
        (key, day): tag
        for key, valid_from, valid_to, tag in sorted(rows, key=lambda row: row[1])
        for day in PERIOD.days()
        if valid_from <= day <= (valid_to or date.max)
    }
    return (
        Versions(make_dataframe(spark, VERSIONS_TABLE, rows), "key", "first", "last"),
        effective_tags,
    )


def test_version_index_selects_valid_version_with_latest_start(spark, tangled):
    versions, effective_tags = tangled
    index = VersionIndex(versions, get_date_blocks(PERIOD.days()))
    probes = [(key, day) for key in range(6) for day in PERIOD.days()]
    joined_df = index.attach(make_dataframe(spark, PROBES_TABLE, probes), "on_date")
    assert_same_rows(
        joined_df, [(*probe, effective_tags.get(probe)) for probe in probes]
    )

    expected = [(*probe, tag) for probe, tag in effective_tags.items()]
    assert_same_rows(index.daily().filter(PERIOD.contains("on_date")), expected)


def test_version_index_limited_to_probe_dates_returns_same_versions(spark, tangled):
    versions, effective_tags = tangled
    probes = [
        (key, day) for key in range(6) for day in Random(key).sample(PERIOD.days(), 3)
    ]
    probes_df = make_dataframe(spark, PROBES_TABLE, probes * 2)
    joined_df = VersionIndex(
        versions, get_date_blocks(PERIOD.days()), probes_df
    ).attach(probes_df, "on_date")
    assert_same_rows(
        joined_df, [(*probe, effective_tags.get(probe)) for probe in probes * 2]
    )


def test_exploded_timeline_matches_daily_effective_versions(tangled):
    versions, effective_tags = tangled
    spans_df = (
        build_timeline(versions)
        .filter(PERIOD.contains("valid_from"))
        .withColumn("valid_to", F.least("valid_to", F.lit(PERIOD.end)))
    )
    daily_df = explode_span_days(spans_df).select("key", "on_date", "tag")
    assert_same_rows(daily_df, [(*probe, tag) for probe, tag in effective_tags.items()])


def test_timeline_handles_deeply_nested_versions_without_join_explosion(spark):
    # Version n covers days n to 400,000 - n, so there are 4 * 10^10 (version, day) pairs.
    versions_df = spark.range(200_000).selectExpr(
        "0 AS key",
        "date_from_unix_date(id) AS first",
        "date_from_unix_date(400000 - id) AS last",
        "id AS tag",
    )
    spans_df = build_timeline(Versions(versions_df, "key", "first", "last"))
    is_innermost = "tag = least(unix_date(valid_from), 400000 - unix_date(valid_to))"
    assert_same_rows(spans_df.groupBy(F.expr(is_innermost)).count(), [(True, 399_999)])


def get_max_partition_fraction(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def lopsided(spark, configure, as_if_large):
    """Return a skewed DataFrame where half the rows share a key, with partition coalescing off."""
    configure("spark.sql.shuffle.partitions", "32")
    return spark.range(0, 40_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )


def test_non_broadcast_lookup_join_distributes_hot_key(spark, lopsided):
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(lopsided, lookup_df, "key", table_rows=20_000, how="left")
    assert get_max_partition_fraction(lopsided.join(lookup_df, "key", "left")) > 0.5
    assert get_max_partition_fraction(joined_df) < 0.15
    assert Counter(joined_df.collect()) == Counter(
        lopsided.join(lookup_df, "key", "left").collect()
    )


def test_lookup_join_respects_broadcast_threshold(spark, configure):
    configure(BROADCAST_ROWS_SETTING, "100")
    df = spark.range(10).toDF("key")
    lookup_df = spark.range(101).selectExpr("id AS key", "1 AS value")
    assert "Broadcast" in get_physical_plan(
        join_lookup(df, lookup_df, "key", table_rows=100)
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, lookup_df, "key", table_rows=101)
    )


def test_running_totals_distribute_identical_rows_across_partitions(lopsided):
    totals_df = add_running_totals(
        lopsided.withColumn("at", F.lit(1)), "key", ["at"], {"n": F.lit(1)}
    )
    assert get_max_partition_fraction(totals_df.filter("n > 0")) < 0.15
    assert sorted(row.n for row in totals_df.filter("key = 7").collect()) == list(
        range(1, 20_002)
    )


def test_running_totals_accumulate_across_partitions_with_null_keys_and_values(
    spark, as_if_large
):
    df = spark.range(500).selectExpr(
        "nullif(least(id % 7, 3), 3) AS key",
        "-id AS at",
        "nullif(id % 11 - 5, 2) AS value",
    )
    totals, expected = defaultdict(int), []
    for key, sort_key, value in sorted(df.collect(), key=lambda row: row.at):
        totals[key] += value or 0
        expected.append((key, sort_key, value, totals[key]))
    assert_same_rows(
        add_running_totals(df, "key", ["at"], {"total": F.col("value")}), expected
    )


def test_edge_traversal_shuffles_only_nodes_and_distributes_hub_edges(spark, lopsided):
    edges_df = lopsided.selectExpr("key AS src", "0 AS dst")
    with Adjacency(edges_df, edge_count=10**9) as adjacency:
        traversed_df = adjacency.follow(spark.range(40_000).toDF("node"))
        assert len(traversed_df.collect()) == 40_000
        assert get_physical_plan(traversed_df).count("ENSURE_REQUIREMENTS") == 1
        assert get_max_partition_fraction(traversed_df) < 0.15


def test_hot_key_detection_does_not_cap_key_count(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "2000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    keys_df = spark.range(7000, numPartitions=1).selectExpr("id % 700 AS key")
    assert find_hot_keys(keys_df, "key").keys() == set(range(700))
