"""Pure-Python, row-by-row reference implementation of the load rules, used to verify Spark jobs."""

import csv
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import DecimalType

from ledgerloom.functions.fields import NULL_MARKERS
from ledgerloom.schema import BIGINT, DATE, INT, DateLayout, Field, Table
from ledgerloom.tables import BUNDLE_OF
from tests.support.frames import read_table

_DAY = "(?P<day>[0-9]{1,2})"
_MONTH = "(?P<month>[0-9]{1,2})"
_YEAR = "(?P<year>[0-9]{4})"
_DATE_PATTERNS = {
    DateLayout.YEAR_FIRST: f"{_YEAR}-{_MONTH}-{_DAY}",
    DateLayout.DAY_FIRST_DASHED: f"{_DAY}-{_MONTH}-{_YEAR}",
    DateLayout.DAY_FIRST_DOTTED: f"{_DAY}[.]{_MONTH}[.]{_YEAR}",
}


def parse_field(
    text: str | None, field: Field, layout: DateLayout
) -> tuple[object, str | None]:
    """Return the parsed value and the validation rule it violates, if any."""
    try:
        value = (
            None
            if text is None or text in NULL_MARKERS
            else _convert(text, field, layout)
        )
    except (ValueError, ArithmeticError):
        return None, "unreadable"
    if value is None:
        return None, "required" if field.required else None
    return value, "too_long" if field.width and len(value) > field.width else None


def _convert(text: str, field: Field, layout: DateLayout) -> object:
    if field.type == DATE:
        match = re.fullmatch(_DATE_PATTERNS[layout], text)
        try:
            return match and date(
                **{part: int(n) for part, n in match.groupdict().items()}
            )
        except ValueError:
            return None
    if field.type in (INT, BIGINT):
        limit = 2 ** (31 if field.type == INT else 63)
        if set(text) - set(" +-0123456789") or not -limit <= int(text) < limit:
            raise ValueError(text)
        return int(text)
    if isinstance(field.type, DecimalType):
        value = Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        if set(text) - set(" +-.eE0123456789") or abs(value) >= 10 ** (
            field.type.precision - 8
        ):
            raise ValueError(text)
        return value
    if field.name == "currency_code":
        is_numeric = not set(text) - set(".-0123456789") and text.strip(".-")
        return str(int(Decimal(text))).zfill(3) if is_numeric else text[:3]
    return text


@dataclass
class ParsedFile:
    encoding: str
    verdict: str
    data_lines: int
    bad_lines: int | None = None
    updates: Iterable[dict] = ()


def split_file(content: bytes) -> tuple[str, list[list[str]]]:
    """Return the detected encoding and the fields of each non-empty line."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    return encoding, list(
        csv.reader(filter(None, re.split("\r?\n", text)), delimiter=";")
    )


def parse_file(content: bytes, table: Table) -> ParsedFile:
    encoding, rows = split_file(content)
    if not rows:
        return ParsedFile(encoding, "no_header", 0)
    header = [name.lower() for name in rows[0]]
    lines = rows[1:]
    if len(set(header)) < len(header) or set(header) - set(table.columns):
        return ParsedFile(encoding, "bad_header", len(lines))
    if any(len(line) > len(header) for line in lines):
        return ParsedFile(encoding, "long_line", len(lines))
    updates, bad_lines = [], 0
    for line in lines:
        record = dict(zip(header, line))
        fields = {
            f.name: parse_field(record.get(f.name), f, table.date_layout)
            for f in table.fields
        }
        bad_lines += any(rule for _, rule in fields.values())
        updates.append({name: fields[name][0] for name in header})
    if bad_lines:
        return ParsedFile(encoding, "bad_line", len(lines), bad_lines)
    return ParsedFile(encoding, "good", len(lines), 0, updates)


def find_first_fault(
    header: list[str] | None, lines: list[list], table: Table
) -> tuple | None:
    """Return the first validation error as (rule, data line number, column, value), or None."""
    if header is None:
        return "no_header", None, None, None
    columns = [name.lower() for name in header]
    for index, name in enumerate(columns):
        if name not in table.columns or name in columns[:index]:
            rule = "repeated_column" if name in table.columns else "unknown_column"
            return rule, None, name, header[index] or None
    for line_number, line in enumerate(lines, start=1):
        if len(line) > len(columns):
            return "long_line", line_number, None, None
        record = dict(zip(columns, line))
        for field in table.fields:
            if rule := parse_field(record.get(field.name), field, table.date_layout)[1]:
                return rule, line_number, field.name, record.get(field.name) or None
    return None


def read_bundled_files(data_dir: str, table: Table) -> dict[int, bytes]:
    """Return the contents of the table's bundled files, keyed and sorted by file number."""
    files = sorted(
        read_table(data_dir, BUNDLE_OF[table]), key=lambda file: file["file_no"]
    )
    return {
        f["file_no"]: f["content"] for f in files if f["target_table"] == table.name
    }


def load_files(
    table: Table, existing_rows: Iterable[dict], contents: Iterable[bytes]
) -> list[dict]:
    """Upsert the valid files into the existing rows line by line and return the result."""
    rows_by_key = {}
    updates = (
        update for content in contents for update in parse_file(content, table).updates
    )
    for update in (*existing_rows, *updates):
        key = tuple(update[name] for name in table.key)
        rows_by_key.setdefault(key, dict.fromkeys(table.columns)).update(update)
    return list(rows_by_key.values())


def load_bundled_files(data_dir: str, table: Table) -> list[dict]:
    return load_files(
        table, read_table(data_dir, table), read_bundled_files(data_dir, table).values()
    )
