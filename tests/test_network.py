"""Tests comparing graph algorithms with brute force on sample ledgers and edge-case graphs."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import pairwise, permutations
from random import Random

import pytest

from ledgerloom import Ledger
from ledgerloom.network import queries, rings
from ledgerloom.network.communities import detect_trading_communities
from ledgerloom.network.groups import find_account_clusters, find_round_trip_groups
from ledgerloom.network.rings import find_circular_transfers
from ledgerloom.network.tracing import trace_unknown_funds
from ledgerloom.tables import ACCOUNTS, POSTINGS
from tests.support.compare import assert_same_rows, get_reference_rows
from tests.support.frames import make_dataframe, make_ledger, read_table


def find_reachable_nodes(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        reachable[start], frontier = {start}, {start}
        while (
            frontier := {n for node in frontier for n in successors[node]}
            - reachable[start]
        ):
            reachable[start] |= frontier
    return reachable


def to_undirected(edges):
    return [*edges, *((target, source) for source, target in edges)]


def to_membership_rows(groups):
    return [(node, min(group), len(group)) for node, group in groups.items()]


@pytest.fixture(params=["sample", "hard shapes"])
def postings(request, spark, small_dir):
    if request.param == "sample":
        return Ledger.from_folder(spark, small_dir).postings
    rng = Random(0)
    chain = list(pairwise(range(100)))
    cycle = list(pairwise([*range(1000, 1120), 1000]))
    linked_pairs = list(pairwise(range(2000, 2021))) + [
        (n + 1, n) for n in range(2000, 2020, 2)
    ]
    sparse = [(rng.randrange(3000, 3060), rng.randrange(3000, 3060)) for _ in range(75)]
    corner_cases = [(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63)), (-7, -7), (99, 1000)]
    rows = [
        ("2018-01-01", b, a, 1, 1)
        for a, b in chain + cycle + linked_pairs + sparse + corner_cases * 2
    ]
    rows += [("2018-01-01", 0, 99, 1, amount) for amount in (None, 0, -1)]
    return make_dataframe(spark, POSTINGS, rows)


def test_account_clusters_match_connected_components(postings):
    edges = [
        (row.debet_account_rk, row.credit_account_rk) for row in postings.collect()
    ]
    assert_same_rows(
        find_account_clusters(postings),
        to_membership_rows(find_reachable_nodes(to_undirected(edges))),
    )


def test_round_trip_groups_match_strongly_connected_components(postings):
    positive_rows = postings.filter("debet_amount > 0").collect()
    reachable = find_reachable_nodes(
        [(row.debet_account_rk, row.credit_account_rk) for row in positive_rows]
    )
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    assert_same_rows(
        find_round_trip_groups(postings),
        [row for row in to_membership_rows(components) if row[2] > 1],
    )


def test_funds_trace_follows_all_time_respecting_paths(spark, data_dir):
    known_accounts = {row["account_rk"] for row in read_table(data_dir, ACCOUNTS)}
    edges = {
        (row["debet_account_rk"], row["credit_account_rk"], row["oper_date"])
        for row in read_table(data_dir, POSTINGS)
        if (row["debet_amount"] or 0) > 0
    }
    sources = {source for source, _, _ in edges} - known_accounts
    # Use breadth-first search to find the minimum hop count of a path ending with each posting.
    min_hops, frontier, hops = {}, {edge for edge in edges if edge[0] in sources}, 1
    while frontier:
        min_hops |= dict.fromkeys(frontier, hops)
        unvisited = edges - min_hops.keys()
        frontier = {
            e
            for e in unvisited
            if any(e[0] == node and e[2] >= day for _, node, day in frontier)
        }
        hops += 1
    arrivals_by_account = defaultdict(list)
    for (_, target, day), hops in min_hops.items():
        arrivals_by_account[target].append((day, hops))
    expected = [
        (a, *map(min, zip(*arrivals)))
        for a, arrivals in arrivals_by_account.items()
        if a not in sources
    ]
    assert expected
    assert_same_rows(queries.funds_trace(spark, data_dir), expected)


def test_funds_trace_uses_longer_path_when_shortest_violates_time_order(spark):
    edges = [(9, 0, 2), (1, 0, 1), (1, 1, 2), (5, 2, 3), (4, 3, 4)]
    ledger = make_ledger(
        spark,
        postings=[
            (date(2018, 1, day), target, source, 1, 1) for day, source, target in edges
        ],
        accounts=[
            ("2018-01-01", "2018-01-01", key, "1", "А", 1, "643")
            for key in (1, 2, 3, 4)
        ],
    )
    traced_df = trace_unknown_funds(ledger).selectExpr(
        "account_rk", "day(first_reached)", "fewest_steps"
    )
    assert_same_rows(traced_df, [(1, 1, 1), (2, 1, 1), (3, 5, 3)])


def test_finds_cycles_through_hub_without_join_explosion(spark):
    def make_transfers(count, source_expr, target_expr):
        return spark.range(1, count + 1).selectExpr(
            "DATE '2018-01-01' AS oper_date",
            f"bigint({target_expr}) AS credit_account_rk",
            f"bigint({source_expr}) AS debet_account_rk",
            "CAST(1 AS decimal(23,8)) AS credit_amount",
            "CAST(1000000 AS decimal(23,8)) AS debet_amount",
        )

    # Joining the hub's 100,000 payers to its 100,000 payees would produce ten billion pairs.
    star_df = make_transfers(100_000, "0", "id").union(
        make_transfers(100_000, "id", "0")
    )
    ledger = make_ledger(spark).replacing(
        POSTINGS, star_df.union(make_transfers(3, "id", "id + 1"))
    )
    cycles_df = find_circular_transfers(ledger).drop("first_date")
    assert_same_rows(cycles_df, [(0, 1, 2), (0, 2, 3), (0, 3, 4)])


def test_transfers_far_apart_in_time_produce_no_candidate_triangles(spark, monkeypatch):
    pairs = enumerate(permutations(range(12), 2))
    postings = [
        (date(2010, 1, 1) + timedelta(15 * n), *pair, 1, 10**7) for n, pair in pairs
    ]
    original_directed_triangles = rings.directed_triangles
    candidates = []

    def spy_directed_triangles(edges):
        candidates.append(original_directed_triangles(edges))
        return candidates[-1]

    monkeypatch.setattr(rings, "directed_triangles", spy_directed_triangles)
    find_circular_transfers(make_ledger(spark, postings=postings))
    assert candidates[0].isEmpty()


def test_flow_rank_matches_twenty_pagerank_iterations(spark, data_dir):
    columns = "debet_account_rk, credit_account_rk, debet_amount * debet_rate"
    postings = get_reference_rows(data_dir, "valued_postings", columns)
    flows = {account: Counter() for row in postings for account in row[:2]}
    for source, target, amount_rub in postings:
        if source != target and (amount_rub or 0) > 0:
            flows[source][target] += float(amount_rub)
    scores = dict.fromkeys(flows, 1 / len(flows))
    for _ in range(20):
        contributions = dict.fromkeys(flows, 0.0)
        for source, outgoing in flows.items():
            weights = outgoing or Counter(flows.keys())
            for target, weight in weights.items():
                contributions[target] += scores[source] * weight / weights.total()
        scores = {
            account: 0.15 / len(flows) + 0.85 * total
            for account, total in contributions.items()
        }
    assert_same_rows(queries.account_flow_rank(spark, data_dir), scores.items())


def modularity(edges, community_by_node):
    degrees, internal_edge_count = Counter(), 0
    for source, target in edges:
        degrees[community_by_node[source]] += 1
        internal_edge_count += community_by_node[source] == community_by_node[target]
    return Fraction(internal_edge_count, len(edges)) - sum(
        Fraction(d, len(edges)) ** 2 for d in degrees.values()
    )


def test_community_modularity_is_at_least_heaviest_neighbour_baseline(spark, data_dir):
    postings = read_table(data_dir, POSTINGS)
    pairs = [(row["debet_account_rk"], row["credit_account_rk"]) for row in postings]
    edges = to_undirected(
        [(source, target) for source, target in pairs if source != target]
    )
    weights = Counter(edges)
    heaviest_neighbour = dict(
        sorted(weights, key=lambda edge: (weights[edge], -edge[1]))
    )
    baseline = {
        node: min(group)
        for node, group in find_reachable_nodes(
            to_undirected(heaviest_neighbour.items())
        ).items()
    }

    rows = queries.trading_communities(spark, data_dir).collect()
    labels = {row.account_rk: row.community_rk for row in rows}
    assert labels.keys() == baseline.keys()
    assert modularity(edges, labels) >= modularity(edges, baseline)
    members = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert_same_rows(rows, to_membership_rows(members))


def test_detects_synthetic_communities_regardless_of_posting_order(spark):
    rng = Random(0)
    communities = [range(start, start + 8) for start in range(0, 48, 8)]
    pairs = [rng.sample(community, 2) for community in communities for _ in range(150)]
    pairs += [rng.sample(range(48), 2) for _ in range(40)]
    for ordering in (pairs, pairs[::-1]):
        postings_df = make_dataframe(
            spark, POSTINGS, [("2018-01-01", a, b, None, None) for a, b in ordering]
        )
        assert_same_rows(
            detect_trading_communities(postings_df),
            [(n, n - n % 8, 8) for n in range(48)],
        )
