"""Upserts that merge incoming rows into stored rows by key.

Every merge returns the columns of `stored`, expects at most one row per key on either side, and
is idempotent. Key comparisons are null-safe.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order_col`.

    Partial aggregation combines a hot key's rows before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), order_col).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*")


def upsert_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys and fully overwrite rows with existing keys, nulls included."""
    unchanged = stored.alias("old").join(
        incoming.alias("new"), _key_join_condition(key), "left_anti"
    )
    return incoming.select(*stored.columns).unionByName(unchanged)


def upsert_columns(
    stored: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order_col: str,
    update_conditions: Mapping[str, Column],
) -> DataFrame:
    """Apply partial `updates` ordered by `order_col`, overwriting only the columns each provides.

    A key may have many updates. Each column takes its value, even a null, from the key's latest
    update for which `update_conditions[column]` is true. If there is none, the stored value is kept.
    """
    incoming = updates.groupBy(*key).agg(
        *(
            F.max_by(F.struct(name), F.when(condition, F.col(order_col))).alias(name)
            for name, condition in update_conditions.items()
        )
    )
    return _merge(
        stored,
        incoming,
        key,
        lambda name: F.expr(f"if(new.{name} IS NULL, old.{name}, new.{name}.{name})"),
    )


def upsert_newer(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Like `upsert_rows`, but only overwrite stored rows with a lower or null `version`."""
    is_newer = (
        f"new IS NOT NULL AND (old.{version} IS NULL OR new.{version} > old.{version})"
    )
    return _merge(
        stored,
        incoming,
        key,
        lambda name: F.expr(f"if({is_newer}, new.{name}, old.{name})"),
    )


def accumulate_totals(
    stored: DataFrame,
    increments: DataFrame,
    key: Sequence[str],
    batch: str,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add a batch of increments to stored totals; the columns in `maxima` keep the greater value.

    Batches must arrive in ascending order of the `batch` column. Each stored row records the last
    batch applied to it, so a full or partial replay is not double-counted.
    """
    already_applied = F.col(f"old.{batch}") >= F.col(f"new.{batch}")

    def accumulate_column(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        if name == batch or name in maxima:
            return F.greatest(old, new)
        return F.when(already_applied, old).otherwise(F.coalesce(old + new, old, new))

    return _merge(stored, increments, key, accumulate_column)


def _merge(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    resolve: Callable[[str], Column],
) -> DataFrame:
    """Full outer join both sides as structs `old` and `new`, then `resolve` each non-key column."""
    old = stored.select(F.struct(*stored.columns).alias("old"))
    new = incoming.select(F.struct(*stored.columns).alias("new"))

    def merge_column(name: str) -> Column:
        return (
            F.expr(f"coalesce(old.{name}, new.{name})")
            if name in key
            else resolve(name)
        )

    joined = old.join(new, _key_join_condition(key), "full")
    return joined.select(*map(merge_column, stored.columns)).toDF(*stored.columns)


def _key_join_condition(key: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"old.{name} <=> new.{name}" for name in key))
