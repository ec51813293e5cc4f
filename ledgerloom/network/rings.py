"""Detection of large circular transfers between three accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.ledger import Ledger
from ledgerloom.network.groups import build_transfer_edges
from ledgerloom.operators.components import add_reverse_edges
from ledgerloom.operators.skew import join_lookup
from ledgerloom.operators.staging import StagedFrame


def find_circular_transfers(
    ledger: Ledger, min_roubles: int = 1_000_000, days: int = 7
) -> DataFrame:
    """Find cycles a -> b -> c -> a of large postings, with the last at most `days` after the first.

    A cycle starts at its lowest account key. `first_date` is the earliest date of any three
    postings that form it. The search uses sliding windows of twice `days`, one of which contains
    all three postings, so transfers far apart in time are never joined.
    """
    slide_days = max(days, 1)
    window_id = F.floor(F.unix_date("oper_date") / slide_days)
    # Deduplicate postings into one edge per window (`stretch`), collecting their distinct dates.
    edges = StagedFrame(
        build_transfer_edges(ledger.valued_postings(["debet"]))
        .filter(F.col("debet_amount") * F.col("debet_rate") >= min_roubles)
        .filter("src != dst")
        .withColumn("stretch", F.explode(F.array(window_id - 1, window_id)))
        .groupBy("stretch", "src", "dst")
        .agg(F.collect_set("oper_date").alias("dates"))
    )

    cycles = directed_triangles(edges)
    legs = ("ab", "bc", "ca")
    for leg in legs:
        cycles = cycles.join(edges.rows.toDF("stretch", *leg, leg), ["stretch", *leg])

    def is_cycle_start(start_date: Column) -> Column:
        def is_in_range(day: Column) -> Column:
            return F.datediff(day, start_date).between(0, days)

        return (
            F.exists("ab", is_in_range)
            & F.exists("bc", is_in_range)
            & F.exists("ca", is_in_range)
        )

    return (
        cycles.withColumn(
            "first_date", F.array_min(F.filter(F.concat(*legs), is_cycle_start))
        )
        .groupBy(*(F.col(node).alias(f"account_{node}") for node in "abc"))
        .agg(F.min("first_date").alias("first_date"))
        .filter("first_date IS NOT NULL")
    )


def directed_triangles(edges: StagedFrame) -> DataFrame:
    """Find all cycles `a` -> `b` -> `c` -> `a` per `stretch`, where `a` is the lowest node.

    Joining a hub's incoming and outgoing edges would be quadratic. Instead, each node's adjacency
    list holds only its higher-degree neighbours, at most sqrt(2 * edge count) of them. A cycle is
    found at the edge between its two lower-degree nodes by intersecting their lists.
    """

    def join_node_attr(
        df: DataFrame, lookup: DataFrame, endpoint: str, name: str
    ) -> DataFrame:
        """Join a node attribute from `lookup` on `stretch` and `endpoint`, salting hot keys."""
        lookup = lookup.toDF("own_stretch", "node", name)
        return join_lookup(
            df.withColumn("key", F.xxhash64("stretch", endpoint)),
            lookup.withColumn("key", F.xxhash64("own_stretch", "node")),
            "key",
            table_rows=2 * edges.count,
            also=F.expr(f"stretch = own_stretch AND {endpoint} = node"),
            keys_from=undirected_edges.select(
                F.xxhash64("stretch", "src").alias("key")
            ),
        ).drop("key", "own_stretch", "node")

    directed_edges = edges.rows.select("stretch", "src", "dst")
    undirected_edges = add_reverse_edges(directed_edges)
    degrees = undirected_edges.groupBy("stretch", "src").count()
    with_degrees = join_node_attr(
        join_node_attr(undirected_edges, degrees, "src", "src_degree"),
        degrees,
        "dst",
        "dst_degree",
    )
    neighbours = StagedFrame(
        with_degrees.filter("(src_degree, src) < (dst_degree, dst)")
        .groupBy("stretch", "src", "forward")
        .agg(F.collect_list("dst").alias("nodes"))
    ).rows
    with_payers = join_node_attr(
        directed_edges,
        neighbours.filter("NOT forward").drop("forward"),
        "src",
        "payers",
    )
    cycle_expr = "least(array(src, dst, top), array(dst, top, src), array(top, src, dst)) AS ring"
    return (
        join_node_attr(
            with_payers, neighbours.filter("forward").drop("forward"), "dst", "payees"
        )
        .withColumn("top", F.explode(F.array_intersect("payers", "payees")))
        .selectExpr("stretch", cycle_expr)
        .selectExpr("stretch", "ring[0] AS a", "ring[1] AS b", "ring[2] AS c")
    )
