"""Effective-dated tables whose versions may overlap, leave gaps or end before they start.

A version *covers* the days from its start to its end, inclusive; a null end means open-ended. Among
the versions of an entity that cover a day, the one with the latest start is *effective*.

Joining facts to all versions of their entity and ranking the matches would fan out the largest
table, so overlaps are resolved on the dimension side instead. Dates are bucketed into 64-day
blocks, and each version gets a bitmask (its *claim*) of the days in a block that it covers and no
later version does. Each fact then finds its version with an equi-join on entity and block plus a
bit test.

    day of the block       0 1 2 3 4 5 6 7
    older version covers   x x x x x x x .     bitmask  1 1 0 0 0 1 1 0
    newer version covers   . . x x x . . .     bitmask  0 0 1 1 1 0 0 0
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.skew import broadcast_or_merge, join_lookup
from ledgerloom.periods import PERIOD_COLUMNS, Period, explode_periods

# About a year. Above this, a few mistyped dates could inflate the index for every entity.
FEW_BLOCKS_THRESHOLD = 6

_BLOCK_BITS = 6
_LAST_BIT = 2**_BLOCK_BITS - 1
_EPOCH = date(1970, 1, 1)


def get_date_blocks(days: Iterable[date]) -> tuple[int, ...]:
    """Return the sorted IDs of the blocks that contain `days`. A year spans about six blocks."""
    return tuple(sorted({(day - _EPOCH).days >> _BLOCK_BITS for day in days}))


@dataclass(frozen=True)
class Versions:
    """The `rows` of an effective-dated table, unique on `key` and `start`.

    An entity therefore has at most one version per start date, so per-entity windows are safe.
    """

    rows: DataFrame
    key: str
    start: str
    end: str

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    @cached_property
    def entity_count(self) -> int:
        return self.rows.select(self.key).distinct().count()

    @property
    def attributes(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (self.key, self.start, self.end)
        ]

    @cached_property
    def first_day(self) -> Column:
        return F.col(self.start)

    @cached_property
    def last_day(self) -> Column:
        """The version's end date, or `date.max` if it is open-ended."""
        return F.coalesce(self.end, F.lit(date.max))

    @cached_property
    def day_after(self) -> Column:
        return F.date_add(self.last_day, 1)

    def covering(self, period: Period | None = None) -> DataFrame:
        """Return the versions that cover at least one day, within `period` if given."""
        condition = self.first_day <= self.last_day
        if period is not None:
            condition &= (self.first_day <= period.end) & (
                self.last_day >= period.start
            )
        return self.rows.filter(condition)

    def each_covered_day(self, period: Period) -> DataFrame:
        """Explode each version, effective or not, to one row per covered `on_date` in `period`."""
        overlap_start = F.greatest(self.first_day, F.lit(period.start))
        overlap_end = F.least(self.last_day, F.lit(period.end))
        return self.covering(period).withColumn(
            "on_date", F.explode(F.sequence(overlap_start, overlap_end))
        )

    def latest(self, period: Period | None = None) -> DataFrame:
        """Return each entity's latest version by start, of those overlapping `period` if given."""
        df = self.rows if period is None else self.covering(period)
        return self._latest_per(df, self.key)

    def latest_during(self, periods: Sequence[Period]) -> DataFrame:
        """Compute `latest` for several periods in one pass, keyed by `from_date` and `to_date`."""
        return self._latest_in_bounds(
            self.covering().select("*", explode_periods(periods))
        )

    def latest_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Like `latest_during`, but only for the (entity, period) pairs in `lookup_keys`."""
        distinct_keys = lookup_keys.select(self.key, *PERIOD_COLUMNS).distinct()
        return self._latest_in_bounds(self.covering().join(distinct_keys, self.key))

    def in_force(self, day: date) -> DataFrame:
        return self.latest(Period.day(day))

    def _latest_in_bounds(self, df: DataFrame) -> DataFrame:
        overlaps = (self.first_day <= F.col("to_date")) & (
            self.last_day >= F.col("from_date")
        )
        return self._latest_per(df.filter(overlaps), *PERIOD_COLUMNS, self.key)

    def _latest_per(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(self.first_day.desc())
        ranked = df.withColumn("_rank", F.row_number().over(window))
        return ranked.filter("_rank = 1").drop("_rank", self.start, self.end)


class VersionIndex:
    """Point-in-time index of the effective version on any day within `blocks`.

    Args:
        lookup_keys: The only (key, `on_date`) pairs that will be looked up. If given, each entity
            is indexed only for the blocks it needs, which is cheaper when there are many blocks.
    """

    def __init__(
        self,
        versions: Versions,
        blocks: Sequence[int],
        lookup_keys: DataFrame | None = None,
    ) -> None:
        self._versions = versions
        self._block_count = len(blocks)
        if lookup_keys is None:
            all_blocks = F.explode(F.lit(list(blocks)).cast("array<int>"))
            version_blocks = versions.covering().withColumn("_block", all_blocks)
        else:
            entity_blocks = lookup_keys.selectExpr(
                versions.key, f"{_date_block_sql('on_date')} AS _block"
            )
            version_blocks = versions.covering().join(
                entity_blocks.distinct(), versions.key
            )
        self._claims = _claims(versions, version_blocks)

    @property
    def _max_claims(self) -> int:
        return self._versions.count * self._block_count

    def attach(self, df: DataFrame, date_col: str) -> DataFrame:
        """Left join the attributes effective on `date_col`. Expects few rows per key and day.

        With few blocks, the entity is the only join key. If the join shuffles, its output is
        therefore already partitioned for downstream per-entity joins and aggregations.
        """
        key = self._versions.key
        version_masks = broadcast_or_merge(
            self._claims.withColumnRenamed(key, "_key"), self._max_claims
        )
        join_condition = F.expr(f"{key} = _key") & _mask_covers_day(
            date_col, self._block_count > FEW_BLOCKS_THRESHOLD
        )
        return df.join(version_masks, join_condition, "left").drop(
            "_key", "_block", "_mask"
        )

    def attach_skewed(
        self,
        df: DataFrame,
        date_col: str,
        prefix: str = "",
        hot: dict[int, int] | None = None,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Like `attach`, but for skewed keys. Key and attribute column names take `prefix`."""
        columns = [self._versions.key, *self._versions.attributes]
        return join_lookup(
            df,
            self._claims.withColumnsRenamed({name: prefix + name for name in columns}),
            prefix + self._versions.key,
            table_rows=self._max_claims,
            also=_mask_covers_day(date_col),
            how="left",
            hot=hot,
            spread_by=spread_by,
        ).drop("_block", "_mask")

    def daily(self) -> DataFrame:
        """Return a lookup table of effective attributes per entity and covered day (`on_date`)."""
        date_sql = (
            f"date_from_unix_date(shiftleft(_block, {_BLOCK_BITS}) + _bit) AS on_date"
        )
        df = (
            self._claims.selectExpr("*", f"explode(sequence(0, {_LAST_BIT})) AS _bit")
            .filter("getbit(_mask, _bit) = 1")
            .selectExpr(self._versions.key, date_sql, *self._versions.attributes)
        )
        day_count = self._block_count * 2**_BLOCK_BITS
        return broadcast_or_merge(df, self._versions.entity_count * day_count)

    def changes(self, period: Period) -> DataFrame:
        """Return each entity's possible change dates in `period`, with the effective attributes.

        Attributes are null on dates that no version covers. A date may appear twice.
        """
        versions = self._versions
        overlap_start = F.greatest(versions.first_day, F.lit(period.start))
        boundaries = (
            versions.covering(period)
            .select(
                versions.key,
                F.explode(F.array(overlap_start, versions.day_after)).alias("on_date"),
            )
            .filter(period.contains("on_date"))
        )
        return self.attach(boundaries, "on_date")


def _claims(versions: Versions, version_blocks: DataFrame) -> DataFrame:
    """Compute the bitmask of effective days, `_mask`, for each version and `_block`."""
    block_start = F.shiftleft("_block", _BLOCK_BITS)
    day_offsets = {
        "_first": F.unix_date(versions.first_day) - block_start,
        "_last": F.unix_date(versions.last_day) - block_start,
    }
    start_mask = "shiftleft(-1L, greatest(_first, 0))"
    end_mask = f"shiftrightunsigned(-1L, greatest({_LAST_BIT} - _last, 0))"
    later_versions_window = (
        Window.partitionBy(versions.key, "_block")
        .orderBy(versions.first_day.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_mask = "_covered & ~coalesce(_taken, 0) AS _mask"
    return (
        version_blocks.withColumns(day_offsets)
        .filter(f"_first <= {_LAST_BIT} AND _last >= 0")
        .selectExpr("*", f"{start_mask} & {end_mask} AS _covered")
        .withColumn("_taken", F.bit_or("_covered").over(later_versions_window))
        .selectExpr(versions.key, "_block", effective_mask, *versions.attributes)
        .filter("_mask != 0")
    )


def _mask_covers_day(date_col: str, block_is_join_key: bool = True) -> Column:
    same_block = (
        f"{_date_block_sql(date_col)} = _block"
        if block_is_join_key
        else f"{_date_block_sql(date_col)} ^ _block = 0"
    )
    return F.expr(
        f"{same_block} AND getbit(_mask, unix_date({date_col}) & {_LAST_BIT}) = 1"
    )


def _date_block_sql(date_col: str) -> str:
    return f"shiftright(unix_date({date_col}), {_BLOCK_BITS})"
