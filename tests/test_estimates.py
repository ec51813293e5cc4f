"""Tests that approximate results match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerloom import Ledger
from ledgerloom.estimates import queries
from ledgerloom.estimates.activity import (
    active_accounts,
    estimate_busiest_accounts,
    counterparties,
    summarize_daily_activity,
)
from ledgerloom.estimates.amounts import (
    QUANTILES,
    estimate_amount_quantiles,
    draw_audit_sample,
)
from ledgerloom.tables import POSTINGS
from tests.support.compare import assert_same_rows, sort_rows, get_reference_rows
from tests.support.frames import make_ledger


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_posting_legs(folder):
    return get_reference_rows(
        folder, "posting_legs", "on_date, account_rk, other_account_rk, side"
    )


def test_active_accounts(spark, folder):
    accounts, leg_counts = defaultdict(set), Counter()
    for day, account, _, _ in get_posting_legs(folder):
        for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
            accounts[period].add(account)
            leg_counts[period] += 1
    rows = queries.approx_active_accounts(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*period, n // 2) for period, n in leg_counts.items()],
    )
    for row in rows:
        assert row.active_accounts == pytest.approx(
            len(accounts[row[:2]]), rel=0.05, abs=2
        )


def test_counterparties(spark, folder):
    counterparty_sets = defaultdict(set)
    leg_counts = Counter()
    for day, account, counterparty, side in get_posting_legs(folder):
        if account != counterparty:
            counterparty_sets[day.replace(day=1), account, side].add(counterparty)
            leg_counts[day.replace(day=1), account] += 1
    rows = queries.approx_counterparties(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, count) for key, count in leg_counts.items()]
    )
    for row in rows:
        for side, estimate in (("debit", row.payees), ("credit", row.payers)):
            exact = len(counterparty_sets[*row[:2], side])
            assert estimate == pytest.approx(exact, rel=0.05, abs=min(exact, 1))


def test_distinct_counts_ignore_row_order_and_duplicates(spark):
    postings_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "DATE '2018-01-15' AS oper_date",
        "id AS credit_account_rk",
        "-1L AS debet_account_rk",
        "1 AS credit_amount",
        "1 AS debet_amount",
    )
    reversed_df = postings_df.sortWithinPartitions("credit_account_rk", ascending=False)

    def estimate(df):
        active_df = active_accounts(summarize_daily_activity(df)).drop("postings")
        return sort_rows(active_df), sort_rows(counterparties(df).drop("legs"))

    assert (
        estimate(postings_df)
        == estimate(reversed_df)
        == estimate(postings_df.union(reversed_df))
    )


def test_busiest_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    # Account n (n <= 39) is debited 25 * n times; 400,000 other accounts have one or two legs each.
    postings_df = spark.range(300_000).selectExpr(
        "DATE '2018-01-15' AS oper_date",
        "1000 + id AS credit_account_rk",
        "if(id % 300 < 40 AND id div 300 < 25 * (id % 300), id % 300, 100000 + id)"
        " AS debet_account_rk",
        "1 AS credit_amount",
        "1 AS debet_amount",
    )
    rows = estimate_busiest_accounts(postings_df).collect()
    assert set(range(24, 40)) <= {row.account_rk for row in rows} <= set(range(12, 40))
    for row in rows:
        assert row.total_legs == 600_000
        assert abs(row.estimated_legs - 25 * row.account_rk) <= 300


def assert_quantiles(row, values):
    assert row.postings == len(values)
    assert row.p50 <= row.p90 <= row.p99
    for name, quantile in QUANTILES.items():
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (quantile + 0.005) * len(
            values
        )
        assert sum(value <= row[name] for value in values) >= (quantile - 0.005) * len(
            values
        )


def test_amount_quantiles(spark, folder):
    amounts_by_prefix = defaultdict(list)
    for prefix, amount in get_reference_rows(
        folder, "valued_postings", "debet_prefix, debet_amount_rub"
    ):
        if amount is not None:
            amounts_by_prefix[prefix].append(amount)
    rows = queries.approx_amount_quantiles(spark, folder).collect()
    assert Counter(row.prefix for row in rows) == Counter(amounts_by_prefix.keys())
    for row in rows:
        assert_quantiles(row, amounts_by_prefix[row.prefix])


def test_quantiles_distinguish_amounts_beyond_double_precision(spark):
    values = [10**14 + Decimal(n).scaleb(-8) for n in range(400)]
    ledger = make_ledger(
        spark, postings=[("2018-01-01", 2, 1, None, value) for value in values]
    )
    (row,) = estimate_amount_quantiles(ledger).collect()
    assert_quantiles(row, values)


def test_audit_sample_probability_is_proportional_to_value(spark, folder):
    columns = ", ".join([*POSTINGS.columns, "abs(coalesce(debet_amount_rub, 0))"])
    population = Counter(get_reference_rows(folder, "valued_postings", columns))
    total = sum(posting[-1] for posting in population.elements())
    probabilities = {
        posting: min(1.0, float(500 * posting[-1] / total)) for posting in population
    }

    rows = queries.audit_sample(spark, folder).collect()
    sample = Counter(row[:-1] for row in rows)
    assert sample <= population
    assert all(
        sample[posting] == n
        for posting, n in population.items()
        if probabilities[posting] == 1
    )
    assert all(
        row.probability == pytest.approx(probabilities[row[:-1]]) for row in rows
    )
    assert len(rows) == pytest.approx(
        sum(map(probabilities.get, population.elements())), abs=120
    )
    estimated_total = sum(float(row.value_rub) / row.probability for row in rows)
    assert estimated_total == pytest.approx(float(total), rel=0.25)


def test_audit_sample_depends_on_seed_not_partitioning(spark, small_dir):
    ledger = Ledger.from_folder(spark, small_dir)
    sample = draw_audit_sample(ledger).collect()
    repartitioned_ledger = ledger.replacing(POSTINGS, ledger.postings.repartition(5))
    assert_same_rows(draw_audit_sample(repartitioned_ledger), sample)
    assert set(draw_audit_sample(ledger, seed=1).collect()) != set(sample)


def test_duplicate_postings_are_sampled_separately(spark):
    ledger = make_ledger(spark, postings=[("2018-01-01", 2, 1, 5, 5)] * 2000)
    assert draw_audit_sample(ledger).count() == 500
