"""Column expressions for decoding and splitting semicolon-delimited text.

Spark's CSV reader applies one header and one encoding to all files in a scan, and does not expose
a line's field count. Source files need all three handled per file, so they are read as text and
split with these expressions.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
QUOTE = '"'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f"({_QUOTED_FIELD_PATTERN}|[^{SEPARATOR}]*+)"


def has_byte_order_mark(content: Column) -> Column:
    bom = BYTE_ORDER_MARK.encode()
    return F.substring(content, 1, len(bom)) == F.lit(bom)


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def decode(content: Column, use_utf8: Column) -> Column:
    """Decode bytes as UTF-8 if `use_utf8` is true, otherwise as Latin-1, which accepts any byte."""
    return F.when(use_utf8, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping the byte-order mark."""
    return F.array_remove(F.split(text, rf"\r?\n|\A{BYTE_ORDER_MARK}"), "")


def split_fields(line: Column) -> Column:
    """Split a line into fields. An empty field becomes null, and `""` becomes an empty string."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(SEPARATOR)), F.lit(_FIELD_PATTERN + SEPARATOR)
    )
    fields = F.when(line.contains(QUOTE), raw_fields).otherwise(
        F.split(line, SEPARATOR)
    )
    # Unquoting column by column would make the generated parser too large for the JVM to compile.
    return F.transform(fields, _unquote)


def is_header_line(line: Column, column_names: Iterable[str]) -> Column:
    """Check whether a line contains only names from `column_names`, ignoring case."""
    return line.rlike(
        rf"(?i)\A(?:(?:{'|'.join(column_names)})\b|[{SEPARATOR}{QUOTE}])++\z"
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith(QUOTE) & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    unquoted = F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    return F.when(is_quoted, unquoted).when(field != "", field)
