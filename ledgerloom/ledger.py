"""Access to the six detail tables and the as-of lookups that most jobs need."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.functions.bookkeeping import ledger_prefix
from ledgerloom.functions.money import (
    encode_amounts,
    rate_or_one,
    decode_amounts,
    to_roubles,
)
from ledgerloom.operators.sieve import add_bloom_filter_flag
from ledgerloom.operators.skew import (
    broadcast_if_small,
    sketch_frequent_keys,
    compute_salt_buckets,
)
from ledgerloom.operators.versions import (
    FEW_BLOCKS_THRESHOLD,
    VersionIndex,
    Versions,
    get_date_blocks,
)
from ledgerloom.periods import Period, collect_distinct_days
from ledgerloom.schema import Table
from ledgerloom.sources.folder import TableFolder

_VALIDITY_COLUMNS = ("data_actual_date", "data_actual_end_date")
_SIDES = ("debet", "credit")


@dataclass(frozen=True)
class _PostingStats:
    """Distinct posting dates, row count, and per-side leg counts of the most frequent accounts."""

    days: list[date]
    count: int
    legs: dict[str, Counter[int]]


class Ledger:
    """Provides the detail tables through a reader function, e.g. `Ledger(warehouse.read)`.

    Each table is opened once, on first use. Create a new ledger after loading data into its tables.
    """

    def __init__(self, read: Callable[[Table], DataFrame]) -> None:
        self.read = cache(read)
        self._lookup_in = cache(partial(AsOfLookup, self))
        self._profile: _PostingStats | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> Ledger:
        return cls(TableFolder(spark, path).read)

    def replacing(self, table: Table, df: DataFrame) -> Ledger:
        """Return a copy of this ledger with `table` replaced by `df`."""
        return Ledger(
            lambda requested: df if requested == table else self.read(requested)
        )

    def by_prefix(self) -> Ledger:
        """Return a copy with account numbers truncated to their prefix, for smaller lookup rows."""
        accounts_df = self.read(tables.ACCOUNTS).withColumn(
            "account_number", ledger_prefix()
        )
        return self.replacing(tables.ACCOUNTS, accounts_df)

    @property
    def postings(self) -> DataFrame:
        return self.read(tables.POSTINGS)

    @property
    def snapshots(self) -> DataFrame:
        """Closing balances as reported by the source system."""
        return self.read(tables.SNAPSHOTS)

    @cached_property
    def accounts(self) -> Versions:
        return Versions(self.read(tables.ACCOUNTS), "account_rk", *_VALIDITY_COLUMNS)

    @property
    def currencies(self) -> Versions:
        return Versions(self.read(tables.CURRENCIES), "currency_rk", *_VALIDITY_COLUMNS)

    @cached_property
    def rates(self) -> Versions:
        return Versions(self.read(tables.RATES), "currency_rk", *_VALIDITY_COLUMNS)

    @property
    def chart(self) -> Versions:
        """The chart of accounts."""
        return Versions(
            self.read(tables.CHART), "ledger_account", "start_date", "end_date"
        )

    def snapshot_on(self, day: date) -> DataFrame:
        return self.snapshots.filter(F.col("on_date") == day)

    def lookup_on(self, days: Iterable[date]) -> AsOfLookup:
        return self._lookup_in(get_date_blocks(days))

    def lookup_during(self, period: Period) -> AsOfLookup:
        return self.lookup_on(period.days())

    @cached_property
    def lookup(self) -> AsOfLookup:
        """The as-of lookup for all posting accounts and dates. May scan the posting dates once."""
        days = (
            self._profile.days
            if self._profile
            else collect_distinct_days(self.postings, "oper_date")
        )
        blocks = get_date_blocks(days)
        if len(blocks) <= FEW_BLOCKS_THRESHOLD:
            return self._lookup_in(blocks)
        accounts_expr = (
            "explode(array(debet_account_rk, credit_account_rk)) AS account_rk"
        )
        return AsOfLookup(
            self,
            blocks,
            self.postings.selectExpr(accounts_expr, "oper_date AS on_date"),
        )

    def hot_accounts(self, sides: Sequence[str] = _SIDES) -> dict[int, int]:
        """Return salt bucket counts for accounts with too many legs on `sides` for one task.

        The first call scans the postings once and caches the statistics for all sides and `lookup`.
        """
        spark = self.postings.sparkSession
        if self._profile is None:
            sketches = (
                sketch_frequent_keys(spark, f"{side}_account_rk") for side in _SIDES
            )
            stats = self.postings.agg(
                F.collect_set("oper_date"), F.count("*"), *sketches
            ).first()
            self._profile = _PostingStats(
                *stats[:2], dict(zip(_SIDES, map(Counter, stats[2:])))
            )
        leg_counts = sum((self._profile.legs[side] for side in sides), Counter())
        return compute_salt_buckets(spark, leg_counts, self._profile.count * len(sides))

    def sift_by_currency(
        self, df: DataFrame, currencies_df: DataFrame, *account_cols: str
    ) -> DataFrame:
        """Add a Bloom filter flag, `may_match`, for rows that may involve the given currencies.

        The flag is false only if none of the row's accounts ever used one of the currencies. It
        needs no shuffle of `df`, so it can cheaply prune rows before a lookup.
        """
        keys_df = currencies_df.select("currency_rk").distinct()
        keys_df = broadcast_if_small(keys_df, keys_df.count())
        matched_df = self.accounts.rows.join(
            keys_df, "currency_rk", "left_semi"
        ).select("account_rk")
        return add_bloom_filter_flag(
            df, list(account_cols), matched_df, self.accounts.count, "may_match"
        )

    def valued_postings(
        self, sides: Sequence[str] = _SIDES, only: DataFrame | None = None
    ) -> DataFrame:
        """Enrich postings with the account and rate for each of `sides`, as of the posting date.

        New columns are prefixed with the side: `debet_account_number`, `debet_char_type`,
        `debet_currency_rk`, `debet_currency_code`, `debet_rate`, `debet_amount_rub` and so on.
        Only the account joins may shuffle, so they run first, while the rows are narrow.

        Args:
            only: A subset of this ledger's postings to enrich. Defaults to all postings.
        """
        salt_buckets = {side: self.hot_accounts([side]) for side in sides}
        amount_cols = [f"{side}_amount" for side in _SIDES]
        df = encode_amounts(self.postings if only is None else only, *amount_cols)
        account_index = self.lookup.accounts
        input_cols = df.columns
        for side in sides:
            df = account_index.attach_skewed(
                df, "oper_date", f"{side}_", salt_buckets[side], input_cols
            )
        df = decode_amounts(df, *amount_cols)
        for side in sides:
            df = self.lookup.with_rate(df, "oper_date", f"{side}_")
            amount_rub = to_roubles(f"{side}_amount", f"{side}_rate")
            df = df.withColumn(f"{side}_amount_rub", amount_rub)
        return df


class AsOfLookup:
    """Joins accounts and rates as of each row's date. Only valid for the dates it was built for."""

    def __init__(
        self,
        ledger: Ledger,
        blocks: Sequence[int],
        account_days_df: DataFrame | None = None,
    ) -> None:
        self._ledger = ledger
        self._blocks = blocks
        self._account_days = account_days_df

    @cached_property
    def accounts(self) -> VersionIndex:
        return VersionIndex(self._ledger.accounts, self._blocks, self._account_days)

    @cached_property
    def _daily_rates(self) -> DataFrame:
        return VersionIndex(self._ledger.rates, self._blocks).daily()

    def with_account(self, df: DataFrame) -> DataFrame:
        """Join the effective account version to rows aggregated by `account_rk` and `on_date`."""
        return self.accounts.attach(df, "on_date")

    def with_rate(
        self, df: DataFrame, day: str = "on_date", prefix: str = ""
    ) -> DataFrame:
        """Join the exchange `rate` for `currency_rk`, in roubles per unit.

        A missing or null rate defaults to 1 and sets `is_default_rate`; rates are never
        forward-filled. `prefix` applies to all three column names. The lookup table has one row
        per currency and day, regardless of ledger size.
        """
        rates_df = self._daily_rates.selectExpr(
            "currency_rk AS _currency", "on_date AS _day", "reduced_cource AS _quote"
        )
        join_condition = F.expr(f"{prefix}currency_rk = _currency AND {day} = _day")
        rate_cols = {
            f"{prefix}rate": rate_or_one("_quote"),
            f"{prefix}is_default_rate": F.isnull("_quote"),
        }
        return (
            df.join(rates_df, join_condition, "left")
            .withColumns(rate_cols)
            .drop(*rates_df.columns)
        )

    def with_account_rate(self, df: DataFrame) -> DataFrame:
        """Join the account version, then its currency's rate (1 if no version matches)."""
        return self.with_rate(self.with_account(df))
