"""Tests that the models are accurate on holdout data and train without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom import Ledger, Period, plain_sql
from ledgerloom.defaults import FORECAST_MONTH
from ledgerloom.models import queries
from ledgerloom.models.account_types import suggest_account_types
from ledgerloom.models.anomalies import score_postings
from ledgerloom.models.contra_accounts import suggest_contra_accounts
from ledgerloom.models.dormancy import predict_dormancy
from ledgerloom.models.forecast import forecast_turnover
from ledgerloom.models.segments import segment_accounts
from ledgerloom.tables import ACCOUNTS, POSTINGS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import make_dataframe, make_ledger, to_typed_rows

MARCH = FORECAST_MONTH


@pytest.fixture
def ledger(spark, medium_dir):
    return Ledger.from_folder(spark, medium_dir)


@pytest.fixture
def before_march(ledger):
    return ledger.replacing(
        POSTINGS, ledger.postings.filter(F.col("oper_date") < MARCH.start)
    )


def area_under_roc(scores_and_labels):
    positives = np.array([score for score, label in scores_and_labels if label])[
        :, None
    ]
    negatives = np.array([score for score, label in scores_and_labels if not label])
    return ((positives > negatives) + 0.5 * (positives == negatives)).mean()


def test_segments_explain_most_variance_and_are_reproducible(ledger, medium_dir):
    segment_rows = segment_accounts(ledger.postings).collect()
    activity_sql = f"""
        SELECT account_rk, count(*) FILTER (side = 'debit'), count(*) FILTER (side = 'credit'),
               count(DISTINCT on_date), count(DISTINCT nullif(other_account_rk, account_rk))
        FROM ({plain_sql.load_statement("posting_legs")}) GROUP BY ALL"""
    assert_same_rows(
        [row[:5] for row in segment_rows], run_sql(medium_dir, activity_sql)[1]
    )

    log_counts = np.log1p([row[1:5] for row in segment_rows])
    features = (log_counts - log_counts.mean(axis=0)) / log_counts.std(axis=0)
    labels = np.array([row.segment for row in segment_rows])
    assert set(labels) <= set(range(8))
    clusters = [features[labels == label] for label in set(labels)]
    inertia = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    assert inertia <= 0.3 * (features**2).sum()
    assert_same_rows(segment_accounts(ledger.postings.repartition(3)), segment_rows)


def test_accounts_with_identical_features_share_one_segment(spark):
    postings_df = make_dataframe(
        spark, POSTINGS, [("2018-01-01", key, key, None, None) for key in range(3)]
    )
    assert_same_rows(
        segment_accounts(postings_df), [(key, 1, 1, 1, 0, 0) for key in range(3)]
    )


def test_predicts_account_types_without_holdout_label_leakage(ledger):
    rows = suggest_account_types(ledger).collect()
    holdout = [
        (r.asset_probability, r.label == "А") for r in rows if r.held_out and r.label
    ]
    assert area_under_roc(holdout) >= 0.65
    assert all((row.predicted == "А") == (row.asset_probability >= 0.5) for row in rows)
    assert any(row.label is None for row in rows)

    masked_label = F.expr("if(account_rk % 5 = 0, 'П', char_type)")
    masked_ledger = ledger.replacing(
        ACCOUNTS, ledger.accounts.rows.withColumn("char_type", masked_label)
    )
    assert_same_rows(
        suggest_account_types(masked_ledger).select("account_rk", "asset_probability"),
        [(row.account_rk, row.asset_probability) for row in rows],
    )


def test_asset_probability_defaults_to_half_without_training_data(spark):
    ledger = make_ledger(spark, postings=[("2018-01-01", -5, 1, None, None)])
    expected = [(-5, None, True, 0.5, "А"), (1, None, False, 0.5, "А")]
    assert_same_rows(suggest_account_types(ledger), expected)


def test_predicts_dormancy_from_historical_postings_only(
    ledger, before_march, medium_dir
):
    rows = predict_dormancy(ledger.postings, MARCH).collect()
    ground_truth_sql = f"""
        SELECT account_rk, max(on_date) FILTER (on_date < '2018-03-01') AS last_date,
               NOT bool_or(on_date BETWEEN '2018-03-01' AND '2018-03-31')
        FROM ({plain_sql.load_statement("posting_legs")}) GROUP BY ALL HAVING last_date IS NOT NULL"""
    assert_same_rows(
        [row[:3] for row in rows], run_sql(medium_dir, ground_truth_sql)[1]
    )
    assert area_under_roc([(row.idle_probability, row.idle) for row in rows]) >= 0.7
    assert_same_rows(
        predict_dormancy(before_march.postings, MARCH).select(
            "account_rk", "idle_probability"
        ),
        [(row.account_rk, row.idle_probability) for row in rows],
    )


def test_forecast_beats_previous_month_mean_without_leakage(
    ledger, before_march, medium_dir
):
    turnover_sql = f"""
        SELECT (prefix, on_date), coalesce(sum(debet_amount_rub), 0)
        FROM ({plain_sql.load_statement("daily_turnover")})
        JOIN ({plain_sql.load_statement("daily_accounts")}) USING (account_rk, on_date) GROUP BY ALL"""
    actual = dict(run_sql(medium_dir, turnover_sql)[1])
    prefixes = {
        prefix
        for (prefix, day), amount in actual.items()
        if day < MARCH.start and amount
    }
    february_days = [date(2018, 2, day) for day in range(1, 29)]
    february_totals = {
        p: sum(actual.get((p, day), 0) for day in february_days) for p in prefixes
    }

    rows = forecast_turnover(ledger, MARCH).collect()
    expected = [
        (p, day, actual.get((p, day), 0)) for p in prefixes for day in MARCH.days()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_rub < float("inf") for row in rows)
    abs_error = sum(abs(float(row.actual_rub) - row.forecast_rub) for row in rows)
    assert abs_error < sum(
        abs(row.actual_rub - february_totals[row.prefix] / Decimal(28)) for row in rows
    )
    assert_same_rows(
        forecast_turnover(before_march, MARCH).drop("actual_rub"),
        [(row.prefix, row.on_date, row.forecast_rub) for row in rows],
    )


def test_forecast_is_zero_for_negative_turnover_history(spark):
    accounts = [
        ("2018-01-01", "2018-12-31", key, f"{key}0000", "А", 1, "643") for key in (1, 2)
    ]
    history_days = Period(date(2018, 1, 1), MARCH.eve).days()
    postings = [
        (day, 9, key, 1, amount)
        for day in history_days
        for key, amount in [(1, 100), (2, -5)]
    ]
    forecast_df = forecast_turnover(
        make_ledger(spark, accounts=accounts, postings=postings), MARCH
    )
    distinct_forecasts_df = forecast_df.select("prefix", "forecast_rub").distinct()
    assert_same_rows(distinct_forecasts_df, [("10000", 100.0), ("20000", 0.0)])


def test_oldest_postings_affect_forecast(spark):
    def compute_forecast_total(december_amount):
        accounts = [("2017-01-01", "2018-12-31", 1, "10000", "А", 1, "643")]
        days = enumerate(Period(date(2017, 12, 1), MARCH.eve).days())
        postings = [
            (day, 9, 1, 1, n if day.year == 2018 else december_amount)
            for n, day in days
        ]
        forecast_df = forecast_turnover(
            make_ledger(spark, accounts=accounts, postings=postings), MARCH
        )
        return forecast_df.agg(F.sum("forecast_rub")).first()[0]

    assert compute_forecast_total(december_amount=1000) > compute_forecast_total(
        december_amount=1
    )


def test_contra_account_hit_rate_is_at_least_twice_popularity_baseline(
    ledger, before_march
):
    rows = suggest_contra_accounts(ledger.postings, MARCH.start).collect()
    suggestions = defaultdict(dict)
    for account, rank, contra_account in rows:
        suggestions[account][contra_account] = rank
    transfers = ledger.postings.filter(
        "debet_account_rk != credit_account_rk"
    ).collect()
    train_rows = [row for row in transfers if row.oper_date < MARCH.start]
    assert suggestions.keys() == {row.debet_account_rk for row in train_rows}
    for account, ranks in suggestions.items():
        assert sorted(ranks.values()) == [1, 2, 3]
        assert account not in ranks

    popular_accounts = dict(
        Counter(row.credit_account_rk for row in train_rows).most_common(3)
    )
    holdout_rows = [row for row in transfers if row.oper_date >= MARCH.start]
    eval_rows = [row for row in holdout_rows if row.debet_account_rk in suggestions]
    hits = sum(
        row.credit_account_rk in suggestions[row.debet_account_rk] for row in eval_rows
    )
    assert hits >= 2 * sum(
        row.credit_account_rk in popular_accounts for row in eval_rows
    )
    assert_same_rows(suggest_contra_accounts(before_march.postings, MARCH.start), rows)


def test_suggests_fewer_contra_accounts_only_with_too_few_candidates(spark):
    pairs = [(1, 2), (2, 3), (4, 4)]
    postings_df = make_dataframe(
        spark, POSTINGS, [("2018-01-01", b, a, 1, 1) for a, b in pairs]
    )
    suggestions_df = suggest_contra_accounts(postings_df, MARCH.start)
    assert_same_rows(suggestions_df, [(1, 1, 2), (1, 2, 3), (2, 1, 3)])


def test_injected_anomalies_get_highest_scores(spark):
    accounts = [
        ("2018-01-01", "2018-12-31", key, f"{key}0000", "А", 1, "643")
        for key in (1, 2, 3)
    ]
    normal_postings = [
        (date(2018, 1, 1 + n % 5), 2, 1, 1, 900 + n % 200) for n in range(600)
    ]
    amount_outlier = ("2018-01-02", 2, 1, 1, 10**9)
    rare_account_pair = ("2018-01-02", 3, 1, 1, 1000)
    sunday_posting = ("2018-01-07", 2, 1, 1, 1000)
    anomalies = [amount_outlier, rare_account_pair, sunday_posting]
    scored_df = score_postings(
        make_ledger(spark, accounts=accounts, postings=normal_postings + anomalies)
    )
    top_df = scored_df.orderBy(F.desc("score")).limit(3).select(*POSTINGS.columns)
    assert_same_rows(top_df, to_typed_rows(POSTINGS, anomalies))


def test_every_posting_gets_one_finite_score(spark, data_dir):
    rows = queries.posting_anomaly_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows], Ledger.from_folder(spark, data_dir).postings
    )
    assert all(0 <= row.score < float("inf") for row in rows)
