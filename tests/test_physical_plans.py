"""Physical plan tests that guard the largest jobs against unnecessary scans and shuffles."""

import re
from datetime import date

import pytest

from ledgerloom import Ledger, Period
from ledgerloom.defaults import MONTH, QUARTER
from ledgerloom.estimates.activity import estimate_busiest_accounts
from ledgerloom.marts.form101 import (
    compute_account_measures,
    facts_from_sources,
    form101_from_sources,
)
from ledgerloom.marts.turnover import daily_turnover
from ledgerloom.operators.skew import BROADCAST_ROWS_SETTING
from ledgerloom.reports.balances import compute_average_daily_balances
from ledgerloom.tables import POSTINGS, TURNOVER
from tests.support import worked_example
from tests.support.frames import make_dataframe
from tests.support.plans import get_physical_plan


def find_posting_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "debet_account_rk" in line
    ]


def test_turnover_scans_postings_once_with_date_filter_pushdown(
    spark, small_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    turnover_df = daily_turnover(Ledger.from_folder(spark, small_dir), MONTH)
    plan = get_physical_plan(turnover_df.select(*TURNOVER.columns))
    (scan,) = find_posting_scans(plan)
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)"
        in scan
    )
    assert "partial_sum" in plan
    assert "account_number" not in plan


def test_busiest_accounts_estimate_prunes_amount_columns(spark, small_dir):
    postings_df = Ledger.from_folder(spark, small_dir).postings
    (scan,) = find_posting_scans(
        get_physical_plan(estimate_busiest_accounts(postings_df))
    )
    assert "amount" not in scan


def test_form101_scans_postings_once_for_full_quarter(spark, small_dir):
    ledger = Ledger.from_folder(spark, small_dir)
    form101_df = form101_from_sources(ledger, QUARTER.eve, QUARTER.months())
    assert len(find_posting_scans(get_physical_plan(form101_df))) == 1


def test_quarterly_facts_are_shuffled_at_most_four_times(spark, sample_data, configure):
    # Simulate a large ledger: daily rates are small enough to broadcast, but accounts are not.
    configure(BROADCAST_ROWS_SETTING, "10000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    ledger = Ledger.from_folder(spark, str(sample_data / "sf0.1"))
    months = QUARTER.months()
    plan = get_physical_plan(
        compute_account_measures(
            ledger, months, facts_from_sources(ledger, QUARTER.eve, months)
        )
    )
    plan_lines, shuffle_count = plan.splitlines(), 0
    (scan,) = find_posting_scans(plan)
    depth = len(scan)
    for line in reversed(plan_lines[: plan_lines.index(scan) + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = indent
            shuffle_count = shuffle_count + line[indent:].startswith("Exchange")
    assert 0 < shuffle_count <= 4


def test_daily_run_prunes_postings_to_one_partition(spark, warehouse):
    warehouse.overwrite(
        POSTINGS, make_dataframe(spark, POSTINGS, worked_example.POSTINGS)
    )
    turnover_df = daily_turnover(Ledger(warehouse.read), Period.day(date(2018, 1, 2)))
    (input_file,) = turnover_df.inputFiles()
    assert "oper_date=2018-01-02" in input_file


def test_daily_balances_are_not_shuffled_after_explode(spark, small_dir):
    plan = get_physical_plan(
        compute_average_daily_balances(Ledger.from_folder(spark, small_dir), QUARTER)
    )
    post_explode_plan = plan[: plan.index("Generate explode(sequence(valid_from")]
    assert "Exchange" not in post_explode_plan
