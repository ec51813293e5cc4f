"""Table definitions: typed fields, constraints, storage layout and delivery format."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

MONEY = DecimalType(23, 8)
TOTAL = DecimalType(38, 8)
# One less digit of precision than TOTAL, leaving room for the carry when two values are added.
ADDEND = DecimalType(37, 8)
# Narrow enough for MONEY * RATE to fit Spark's 38-digit precision limit without rounding.
RATE = DecimalType(14, 8)
SECONDS = DecimalType(10, 2)


class DateLayout(Enum):
    """The date format used in a table's deliveries."""

    YEAR_FIRST = "yyyy-M-d"
    DAY_FIRST_DASHED = "d-M-yyyy"
    DAY_FIRST_DOTTED = "d.M.yyyy"


@dataclass(frozen=True)
class Field:
    """A column definition. `required` and `width` (in characters) are enforced on file load."""

    name: str
    type: DataType
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Attributes:
        key: Primary key columns, used to upsert deliveries.
        partitions: Partition columns of the stored files.
        derived: SQL expression for the single integer partition column, if it is not a field.
        full_refresh: Whether a load overwrites the whole table instead of upserting into it.
        date_layout: Date format used in deliveries.
        null_words: Whether placeholders such as `N/A` in a delivery are parsed as null.
        utf8_only: Whether a non-UTF-8 delivery is rejected instead of decoded as Latin-1.
        stored_with: Another table in the same layer whose files this table shares.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()
    derived: str | None = None
    full_refresh: bool = False
    date_layout: DateLayout = DateLayout.YEAR_FIRST
    null_words: bool = True
    utf8_only: bool = False
    stored_with: Table | None = None

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def folder(self) -> str:
        """The table's storage path, relative to the warehouse root."""
        return f"{self.layer}/{(self.stored_with or self).name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def extended(self, name: str, *fields: Field, **overrides: object) -> Table:
        """Return a copy of this table definition with a new name and additional fields."""
        return replace(self, name=name, fields=self.fields + fields, **overrides)

    def overlaid(self, name: str, *fields: Field) -> Table:
        """Return an extended definition that shares this table's files under a new name.

        The additional fields are null in rows written through this table.
        """
        return self.extended(name, *fields, stored_with=self)
