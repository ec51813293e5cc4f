"""Tests that large jobs limit task size and avoid unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F

from ledgerloom import Ledger, tables
from ledgerloom.controls.postings import conversion_check, double_entry_check
from ledgerloom.defaults import MONTH
from ledgerloom.functions import money
from ledgerloom.models.anomalies import score_postings
from ledgerloom.operators.skew import BROADCAST_ROWS_SETTING
from ledgerloom.plans import marts, restatements
from ledgerloom.reports.balances import balance_periods
from ledgerloom.sources.deliveries import BundleDelivery
from tests.support.compare import assert_same_rows, get_reference_rows
from tests.support.frames import make_dataframe, write_table
from tests.support.metering import count_shuffled_rows

ACCOUNTS = 300
FOREIGN_ACCOUNTS = 15
POSTINGS = 18_600
ACCOUNT_DAYS = ACCOUNTS * len(MONTH.days())


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a synthetic ledger with daily debits and credits on every account; return its path."""
    path = tmp_path_factory.mktemp("busy")
    days = MONTH.days()
    currencies = {key: 35 if key < FOREIGN_ACCOUNTS else 1 for key in range(ACCOUNTS)}
    edge_case_amounts = {0: None, 1: "0.00000001", 2: "-7.125"}
    rows_by_table = {
        tables.ACCOUNTS: [
            (
                "2017-01-01",
                "2018-01-31",
                key,
                f"3010{key % 3}{key:015}",
                "А",
                currency,
                "643",
            )
            for key, currency in currencies.items()
        ],
        tables.SNAPSHOTS: [
            (MONTH.eve, key, currency, 100) for key, currency in currencies.items()
        ],
        tables.RATES: [("2017-01-01", None, 35, "60.12345678", "840")],
        tables.POSTINGS: [
            (
                days[n % 31],
                n % ACCOUNTS,
                (7 * n + 1) % ACCOUNTS,
                edge_case_amounts.get(n % 101, n),
                n,
            )
            for n in range(POSTINGS)
        ],
    }
    for table in tables.DETAIL_TABLES:
        write_table(path, table, rows_by_table.get(table, []))
    return str(path)


@pytest.fixture
def ledger(spark, folder, configure):
    """Simulate a large ledger: daily rates are under the broadcast threshold, accounts are not."""
    configure(BROADCAST_ROWS_SETTING, "200")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Ledger.from_folder(spark, folder)


def test_balance_periods_partition_size_is_bounded(ledger, folder, configure):
    configure("spark.ledgerloom.maxRowsPerTask", "400")
    periods_df = balance_periods(ledger, MONTH)
    partition_sizes_df = (
        periods_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < 2 * 400
    assert_same_rows(periods_df, get_reference_rows(folder, "balance_periods"))


def fill_marts(warehouse, ledger):
    marts.seed_balances(warehouse, ledger, MONTH.eve)
    marts.fill_turnover(warehouse, ledger, MONTH)
    marts.fill_balances(warehouse, ledger, MONTH)


def assert_marts_match_reference(warehouse, folder):
    balances = get_reference_rows(folder, "opening_balance") + get_reference_rows(
        folder, "balance_backfill"
    )
    assert_same_rows(warehouse.read(tables.BALANCES), balances)
    assert_same_rows(
        warehouse.read(tables.TURNOVER), get_reference_rows(folder, "turnover_backfill")
    )


def test_marts_are_filled_and_refreshed_in_one_shuffle_each(
    spark, warehouse, ledger, folder
):
    wrong_currency_df = ledger.accounts.rows.withColumn(
        "currency_rk", F.lit(35).cast("bigint")
    )
    stale_ledger = ledger.replacing(tables.ACCOUNTS, wrong_currency_df)
    shuffle_limit = 2 * POSTINGS + 2 * ACCOUNT_DAYS
    assert (
        count_shuffled_rows(spark, lambda: fill_marts(warehouse, stale_ledger))
        < shuffle_limit
    )
    assert (
        count_shuffled_rows(
            spark, lambda: restatements.refresh(warehouse, ledger, MONTH)
        )
        < shuffle_limit
    )
    assert_marts_match_reference(warehouse, folder)


def test_amount_encoding_round_trip_preserves_precision(spark):
    amounts = [
        None,
        0,
        "-0.01",
        "0.005",
        "0.00000001",
        "999999999999999.99999999",
        10**15 - 1,
    ]
    df = make_dataframe(
        spark, tables.BALANCES, [(MONTH.end, 1, amount, 1) for amount in amounts]
    )
    decoded_df = money.decode_amounts(
        money.encode_amounts(df, "balance_out").repartition(2), "balance_out"
    )
    assert decoded_df.dtypes == df.dtypes
    assert_same_rows(decoded_df, df)


def test_late_posting_restatement_shuffles_intervals_not_daily_balances(
    spark, warehouse, ledger
):
    late_df = make_dataframe(spark, tables.POSTINGS, [(MONTH.start, 20, 21, 5, 5)])
    fill_marts(warehouse, ledger.replacing(tables.POSTINGS, late_df.limit(0)))
    updated_ledger = ledger.replacing(tables.POSTINGS, late_df)
    changes = []

    def restate():
        changes.append(
            restatements.restate_late_postings(
                warehouse, updated_ledger, late_df, MONTH
            )
        )

    assert count_shuffled_rows(spark, restate) < ACCOUNT_DAYS
    expected = [
        (day, key, 100, n, n)
        for day in MONTH.days()
        for key, n in [(20, 95), (21, 105)]
    ]
    assert_same_rows(changes[0], expected)


def test_scoring_looks_up_each_posting_leg_once(spark, ledger):
    scored_rows = []
    shuffled_count = count_shuffled_rows(
        spark, lambda: scored_rows.extend(score_postings(ledger).collect())
    )
    assert shuffled_count < 3 * POSTINGS
    assert_same_rows([row[:5] for row in scored_rows], ledger.postings)


def test_rate_restatement_looks_up_only_accounts_in_affected_currency(
    spark, warehouse, ledger, folder
):
    old_rates_df = make_dataframe(
        spark, tables.RATES, [("2017-01-01", None, 35, 50, "840")]
    )
    stale_ledger = ledger.replacing(tables.RATES, old_rates_df)
    warehouse.overwrite(tables.RATES, old_rates_df)
    marts.fill_turnover(warehouse, stale_ledger)
    # The input file is synthetic test data.
    content = b"DATA_ACTUAL_DATE;CURRENCY_RK;REDUCED_COURCE\n2017-01-01;35;60.12345678"
    delivery = BundleDelivery(
        tables.RATES, make_dataframe(spark, tables.FORM_FILES, [(1, "r.csv", content)])
    )
    shuffled_count = count_shuffled_rows(
        spark, lambda: restatements.restate_rates(warehouse, stale_ledger, delivery)
    )
    assert shuffled_count < 3 * ACCOUNT_DAYS
    assert_same_rows(
        warehouse.read(tables.TURNOVER), get_reference_rows(folder, "turnover_backfill")
    )


@pytest.mark.parametrize("broadcast_rows", [-1, 1, 200])
def test_currency_prefilter_has_no_false_negatives_at_any_size(
    spark, ledger, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, str(broadcast_rows))
    keys = [None, 0, *range(2 * ACCOUNTS)]
    df = make_dataframe(spark, tables.BALANCES, [{"account_rk": key} for key in keys])
    flagged_rows = ledger.sift_by_currency(
        df, ledger.rates.rows, "account_rk"
    ).collect()
    assert_same_rows([row[:-1] for row in flagged_rows], df)
    assert all(row.may_match is not None for row in flagged_rows)
    assert {row.account_rk for row in flagged_rows if row.may_match} >= set(
        range(FOREIGN_ACCOUNTS)
    )


def test_double_entry_check_does_not_shuffle_balanced_rouble_postings(
    spark, ledger, folder
):
    daily_rows = []
    shuffled_count = count_shuffled_rows(
        spark, lambda: daily_rows.extend(double_entry_check(ledger).collect())
    )
    assert shuffled_count < POSTINGS
    assert_same_rows(daily_rows, get_reference_rows(folder, "double_entry_check"))


def test_conversion_check_does_not_shuffle_postings_within_most_common_currency(
    spark, ledger, folder
):
    pairs = []
    shuffled_count = count_shuffled_rows(
        spark, lambda: pairs.extend(conversion_check(ledger).collect())
    )
    assert shuffled_count < POSTINGS
    assert pairs
    assert_same_rows(pairs, get_reference_rows(folder, "conversion_check"))
