"""Incrementally update turnover and balances from streamed postings. Accounts and rates are static.

Every streamed posting is added to the totals, so the source must be append-only. If its files are
rewritten, the stream fails and leaves the totals unchanged.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.bookkeeping import (
    is_rouble,
    ledger_prefix,
    month_start,
    movement,
    sum_by_currency_class,
)
from ledgerloom.functions.money import zero_if_null, to_roubles
from ledgerloom.ledger import Ledger
from ledgerloom.marts.turnover import (
    compute_native_turnover,
    posting_legs,
    with_rouble_turnover,
)
from ledgerloom.operators.union import union_all
from ledgerloom.operators.upsert import accumulate_totals
from ledgerloom.periods import collect_distinct_days, get_month_starts
from ledgerloom.schema import ADDEND, BIGINT, DATE, INT, MONEY, TEXT, Field, Table
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.runner import (
    BATCH_ID,
    MONTH_START,
    StreamRunner,
    with_batch_id,
)
from ledgerloom.tables import CURRENCY_CLASSES, TURNOVER

# Each row in these tables stores the last batch ID applied to it, which makes replays idempotent.
LIVE_TURNOVER = TURNOVER.overlaid("dm_account_turnover_live", BATCH_ID)

_BEFORE_FIRST_BATCH = -1
# Partitions can be overwritten in place, whereas an unpartitioned table is written twice.
_BALANCE_BUCKETS = 16
LIVE_BALANCES = Table(
    "dm",
    "dm_account_balance_live",
    (
        Field("account_rk", BIGINT),
        Field("balance_out", MONEY),
        Field("legs", BIGINT),
        Field("last_oper_date", DATE),
        BATCH_ID,
        Field("bucket", INT),
    ),
    key=("bucket", "account_rk"),
    partitions=("bucket",),
)
# Balance deltas per micro-batch, kept until they are compacted into `LIVE_BALANCES`.
BALANCE_CHANGES = replace(
    LIVE_BALANCES,
    name="dm_account_balance_changes",
    key=(),
    partitions=(BATCH_ID.name,),
)

_TURNOVER_AMOUNT_COLUMNS = {"turn_deb": "debet_amount", "turn_cre": "credit_amount"}
LIVE_LEDGER_TURNOVER = Table(
    "dm",
    "dm_ledger_turnover_live",
    (
        MONTH_START,
        Field("prefix", TEXT),
        Field("char_type", TEXT),
        *(
            Field(f"{side}_{part}", ADDEND)
            for side in _TURNOVER_AMOUNT_COLUMNS
            for part in CURRENCY_CLASSES
        ),
        BATCH_ID,
    ),
    key=(MONTH_START.name, "prefix", "char_type"),
    partitions=(MONTH_START.name,),
)


def maintain_turnover(
    runner: StreamRunner,
    postings: DataFrame,
    ledger: Ledger,
    continue_mart: bool = False,
) -> StreamingQuery:
    """Add postings to the turnover mart, updating past days no matter how late postings arrive.

    Only native-currency amounts are accumulated. Rouble amounts are recomputed from the totals, so
    they are rounded once, exactly as in a batch run.

    Args:
        continue_mart: Confirms that the mart contains none of the stream's postings. Without it, a
            new stream rejects a mart populated by a batch run, to avoid double-counting.
    """
    is_new = not runner.has_started(LIVE_TURNOVER.name)
    if is_new and not continue_mart and runner.warehouse.days(TURNOVER):
        raise ValueError(
            f"{TURNOVER.full_name} is filled; continue it only with postings it lacks"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df, "oper_date")

        def accumulate_and_convert(
            existing: DataFrame, increments: DataFrame
        ) -> DataFrame:
            native_turnover = existing.drop("credit_amount_rub", "debet_amount_rub")
            totals = accumulate_totals(
                native_turnover, increments, LIVE_TURNOVER.key, BATCH_ID.name
            )
            return with_rouble_turnover(
                ledger.lookup_on(days).with_account_rate(totals)
            )

        increments = with_batch_id(compute_native_turnover(batch_df), batch_id)
        runner.warehouse.merge(
            LIVE_TURNOVER, increments, accumulate_and_convert, touched=days
        )

    return runner.start_adding(LIVE_TURNOVER.name, postings, process_batch)


def maintain_balances(
    runner: StreamRunner,
    postings: DataFrame,
    ledger: Ledger,
    opening_day: date,
    batches_per_fold: int = 100,
) -> StreamingQuery:
    """Update the tables behind `read_current_balances`, starting from the `opening_day` snapshot.

    Each micro-batch writes deltas only for the accounts it affects. Once `batches_per_fold` batches
    are stored, their deltas are compacted into the full balance table.
    """
    table, warehouse = LIVE_BALANCES, runner.warehouse
    bucket = (
        F.pmod(F.xxhash64("account_rk"), F.lit(_BALANCE_BUCKETS))
        .cast(INT)
        .alias("bucket")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = (
            ledger.lookup_on(collect_distinct_days(batch_df, "oper_date"))
            .with_account(compute_native_turnover(batch_df))
            .groupBy("account_rk")
            .agg(
                zero_if_null(F.sum(movement(F.col("net_debit"))))
                .cast(ADDEND)
                .alias("balance_out"),
                F.sum("legs").alias("legs"),
                F.max("on_date").alias("last_oper_date"),
                bucket,
            )
        )
        warehouse.replace_partitions(BALANCE_CHANGES, with_batch_id(changes, batch_id))
        if len(warehouse.numbers(BALANCE_CHANGES)) >= batches_per_fold:
            warehouse.replace_partitions(table, _merge_balance_changes(warehouse))
            warehouse.clear(BALANCE_CHANGES)

    if not runner.has_started(table.name):
        opening_balances = ledger.snapshot_on(opening_day).select(
            "account_rk",
            zero_if_null("balance_out").alias("balance_out"),
            F.lit(0).alias("legs"),
            F.lit(None).alias("last_oper_date"),
            bucket,
        )
        warehouse.overwrite(table, with_batch_id(opening_balances, _BEFORE_FIRST_BATCH))
    postings_after_opening = postings.filter(F.col("oper_date") > opening_day)
    return runner.start_adding(table.name, postings_after_opening, process_batch)


def read_current_balances(warehouse: Warehouse) -> DataFrame:
    """Return `balance_out`, `legs` and `last_oper_date` per account after all streamed postings."""
    return _merge_balance_changes(warehouse).drop(BATCH_ID.name, "bucket")


def _merge_balance_changes(warehouse: Warehouse) -> DataFrame:
    """Apply only the deltas newer than each balance's batch ID, so compaction is idempotent."""
    balances = warehouse.read(LIVE_BALANCES).withColumn("folded", F.col(BATCH_ID.name))
    return (
        union_all([balances, warehouse.read(BALANCE_CHANGES)])
        .withColumn("taken", F.max("folded").over(Window.partitionBy("account_rk")))
        .filter("folded IS NOT NULL OR taken IS NULL OR batch_id > taken")
        .groupBy("account_rk", "bucket")
        .agg(
            F.sum("balance_out").cast(MONEY).alias("balance_out"),
            F.sum("legs").alias("legs"),
            *(F.max(name).alias(name) for name in ("last_oper_date", BATCH_ID.name)),
        )
    )


def maintain_ledger_turnover(
    runner: StreamRunner, postings: DataFrame, ledger: Ledger
) -> StreamingQuery:
    """Incrementally update month-to-date rouble turnover per ledger prefix and account type.

    Each leg is converted separately, so the totals do not depend on micro-batch boundaries.
    """
    table = LIVE_LEDGER_TURNOVER
    merge_totals = partial(accumulate_totals, key=table.key, batch=BATCH_ID.name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df, "oper_date")
        lookup = ledger.lookup_on(days)
        totals = (
            lookup.with_rate(
                lookup.accounts.attach_skewed(posting_legs(batch_df), "on_date")
            )
            .withColumns(
                {
                    name: to_roubles(amount)
                    for name, amount in _TURNOVER_AMOUNT_COLUMNS.items()
                }
            )
            .groupBy(
                month_start("on_date"), ledger_prefix().alias("prefix"), "char_type"
            )
            .agg(*sum_by_currency_class(_TURNOVER_AMOUNT_COLUMNS, is_rouble()))
        )
        increments = with_batch_id(totals, batch_id).to(table.schema)
        runner.warehouse.merge(
            table, increments, merge_totals, touched=get_month_starts(days)
        )

    return runner.start_adding(table.name, postings, process_batch)
