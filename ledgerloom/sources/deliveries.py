"""Readers that parse the three delivery formats (extract, bundle, path) into string columns.

Files are `;`-delimited text, decoded as UTF-8, or entirely as Latin-1 if any byte is invalid UTF-8.
The first non-empty line is the header, which lists table columns in any order and case. Header and
encoding are detected per file, and all files in a delivery are read by a single Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import delimited
from ledgerloom.functions.fields import parse_integer
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.operators.union import union_all
from ledgerloom.schema import BIGINT, Table
from ledgerloom.sources import filesystem
from ledgerloom.sources.folder import TableFolder
from ledgerloom.sources.validation import NO_FAULT, build_fault_sql
from ledgerloom.tables import BUNDLE_OF, EXTRACT_OF

# Well above the combined length of all column names, so a longer first line is never a valid header.
_HEADER_BYTES = 1024


class Delivery(Protocol):
    """A set of input files to load into `table`."""

    table: Table

    def lines(self) -> DataFrame:
        """Return one row per data line. Rows with a null `position` are placeholders for a file.

        In addition to one string column per table column, each row has:

        - `file_no` and `file_name`: together, the file's identifier;
        - `position`: the sort key across all lines in the delivery;
        - `fault`: the file-level or line-structure error (see `build_fault_sql`), or null;
        - `has_<column>` for each column: whether it is present in the file's header.
        """


@dataclass(frozen=True)
class ExtractDelivery:
    """Pre-split lines with `line_no`, `file_name` and one string column per field."""

    table: Table
    rows: DataFrame

    def lines(self) -> DataFrame:
        return self.rows.selectExpr(
            "CAST(NULL AS bigint) AS file_no",
            "file_name",
            "line_no AS position",
            f"{NO_FAULT} AS fault",
            *self.table.columns,
            *(f"true AS has_{name}" for name in self.table.columns),
        )


@dataclass(frozen=True)
class BundleDelivery:
    """Small files stored as rows of `file_no`, `file_name` and `content`, ordered by `file_no`.

    Each output line also includes its file's `encoding` and `has_bom`.
    """

    table: Table
    files: DataFrame

    def lines(self) -> DataFrame:
        content = F.col("content")
        is_utf8 = F.col("_utf8")
        files_df = self.files.withColumn("_utf8", delimited.is_utf8(content)).select(
            "file_no",
            "file_name",
            F.when(is_utf8, "utf-8").otherwise("latin-1").alias("encoding"),
            delimited.has_byte_order_mark(content).alias("has_bom"),
            is_utf8,
            delimited.split_lines(delimited.decode(content, is_utf8)).alias("_lines"),
        )
        columns = tuple(self.table.columns)
        lines_df = (
            _read_headers(
                files_df.withColumn("_header", F.get("_lines", 0)), self.table, columns
            )
            .selectExpr(
                "*",
                "posexplode_outer(slice(_lines, 2, size(_lines))) AS (_index, _line)",
            )
            .withColumn(
                "position", F.expr("if(_line IS NULL, NULL, struct(file_no, _index))")
            )
        )
        return _map_fields_to_columns(lines_df, columns)


@dataclass(frozen=True)
class PathDelivery:
    """A single file of any size, or a folder of files applied in file name order.

    Large files are read in parallel splits. A subfolder is treated as one multipart file, with a
    header in each part, and is accepted or rejected as a whole. Spark cannot read files whose names
    start with `_` or `.`, so these are rejected; `_SUCCESS` and checksum files are ignored instead.

    Attributes:
        numbered_by: Optional extra column holding sender-assigned line numbers. If set, it takes
            precedence over file and line order.
    """

    table: Table
    spark: SparkSession
    path: str
    numbered_by: str | None = None

    def lines(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            raise FileNotFoundError(f"no delivery at {self.path}")
        # Unlike the CSV reader, the text reader preserves invalid bytes.
        scan_df = self.spark.read.text(
            self.path, lineSep="\n", recursiveFileLookup=True
        )
        raw_df = scan_df.selectExpr(
            "_metadata.file_path AS _part",
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _row",
            "_metadata.file_size AS _file_bytes",
            "octet_length(value) + 1 AS _line_bytes",
            r"substring(binary(value), 1, octet_length(value) - int(endswith(value, '\r'))) _bytes",
        )

        columns = tuple(self.table.columns) + (
            (self.numbered_by,) if self.numbered_by else ()
        )
        readable_paths = {urlparse(uri).path for uri in scan_df.inputFiles()}
        paths = sorted(readable_paths | self._unreadable(readable_paths))
        profiles_df = self._listing(paths, readable_paths).join(
            _profile(raw_df, columns), "_path", "left"
        )
        parts_df = _read_headers(profiles_df, self.table, columns)
        # Identify the header by its hash, because row IDs differ between scans if the executor
        # count changes.
        is_data = F.xxhash64("_bytes") != F.col("_header_hash")
        non_empty_df = raw_df.filter("length(_bytes) > 0")
        decoded_df = non_empty_df.join(
            broadcast_if_small(parts_df, len(paths)), "_part"
        ).select(
            *parts_df.columns,
            F.when(is_data, F.struct("_part_no", "_split", "_row")).alias("position"),
            F.when(is_data, delimited.decode(F.col("_bytes"), F.col("_utf8"))).alias(
                "_line"
            ),
        )
        repeated_header_fault = F.when(
            F.col("_header_count") > 1, F.expr(build_fault_sql("'repeated_header'"))
        )
        combined_df = union_all(
            [decoded_df, parts_df.filter("_header_hash IS NULL")]
        ).withColumn(
            "_header_fault", F.coalesce("_header_fault", repeated_header_fault)
        )
        lines_df = _map_fields_to_columns(combined_df, columns)
        return self._renumbered(lines_df) if self.numbered_by else lines_df

    def _unreadable(self, readable_paths: set[str]) -> set[str]:
        """Return the hidden files and folders that the scan skips entirely."""
        if not filesystem.is_folder(self.spark, self.path):
            file_path = urlparse(filesystem.qualify_path(self.spark, self.path)).path
            return set() if readable_paths else {quote(file_path)}
        hidden_paths = set(filesystem.list_hidden_entries(self.spark, self.path))
        return hidden_paths and hidden_paths - {
            path.rpartition("/")[0] for path in readable_paths
        }

    def _listing(self, paths: list[str], readable_paths: set[str]) -> DataFrame:
        """Return one row per physical file, including empty ones, mapped to its logical file."""
        depth = urlparse(filesystem.qualify_path(self.spark, self.path)).path.count("/")
        file_names = [unquote(path.split("/")[: depth + 2][-1]) for path in paths]
        file_numbers = {
            name: number
            for number, name in enumerate(dict.fromkeys(file_names), start=1)
        }
        listing = {
            "_path": pa.array(paths, pa.string()),
            "_part_no": pa.array(range(len(paths)), pa.int64()),
            "_hidden": pa.array(
                [path not in readable_paths for path in paths], pa.bool_()
            ),
            "file_no": pa.array(
                [file_numbers[name] for name in file_names], pa.int64()
            ),
            "file_name": pa.array(file_names, pa.string()),
        }
        return self.spark.createDataFrame(pa.table(listing))

    def _renumbered(self, lines_df: DataFrame) -> DataFrame:
        is_data = F.col("position").isNotNull()
        line_no = parse_integer(F.col(self.numbered_by), BIGINT)
        parse_fault = F.expr(
            build_fault_sql("'unreadable'", f"'{self.numbered_by}'", self.numbered_by)
        )
        return lines_df.withColumns(
            {
                "position": F.when(
                    is_data, F.struct(line_no.alias("number"), "position")
                ),
                "fault": F.coalesce(
                    "fault", F.when(is_data & line_no.isNull(), parse_fault)
                ),
            }
        ).drop(self.numbered_by, f"has_{self.numbered_by}")


def get_bundle_delivery(source: TableFolder, table: Table) -> BundleDelivery:
    """Return the bundled files in `source` whose `target_table` matches `table`."""
    bundle_df = source.read(BUNDLE_OF[table])
    return BundleDelivery(table, bundle_df.filter(F.col("target_table") == table.name))


def list_pending_deliveries(source: TableFolder) -> list[tuple[Table, Delivery]]:
    """Return the (input table, delivery) pairs in `source`: extracts first, then bundles."""
    extracts = [
        (e, ExtractDelivery(table, source.read(e))) for table, e in EXTRACT_OF.items()
    ]
    return extracts + [
        (b, get_bundle_delivery(source, table)) for table, b in BUNDLE_OF.items()
    ]


def _profile(raw_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return each physical file's encoding, header, and count of lines with only column names."""
    line = F.col("_bytes")
    line_prefix = F.substring(line, 1, _HEADER_BYTES).alias("start")
    header_candidate = F.struct(
        "_split", "_row", line_prefix, F.xxhash64(line).alias("hash")
    )
    # The text reader strips the BOM, so infer it from the missing byte count, allowing for a last
    # line with no line feed. In a non-UTF-8 file, the BOM is treated as part of the header.
    bom = delimited.BYTE_ORDER_MARK.encode()
    has_unexpected_bom = ~F.col("_utf8") & F.col("_dropped_bytes").isin(
        len(bom), len(bom) - 1
    )
    header = F.concat(F.when(has_unexpected_bom, bom).otherwise(b""), "_first.start")
    return (
        raw_df.groupBy("_part")
        .agg(
            # With `bool_and` instead of `collect_set`, the `min` below would force a sort of all lines.
            F.array_min(F.collect_set(delimited.is_utf8(line))).alias("_utf8"),
            F.min(F.when(F.length(line) > 0, header_candidate)).alias("_first"),
            F.count_if(delimited.is_header_line(line.cast("string"), columns)).alias(
                "_header_count"
            ),
            F.expr("max(_file_bytes) - sum(_line_bytes) AS _dropped_bytes"),
        )
        .select(
            "_part",
            "_utf8",
            "_header_count",
            F.col("_first.hash").alias("_header_hash"),
            delimited.decode(header, F.col("_utf8")).alias("_header"),
            # Strip the URI scheme and host, which the scan and the listing format differently.
            F.regexp_replace("_part", "^[^/]*(//[^/]*)?", "").alias("_path"),
        )
    )


def _read_headers(
    files_df: DataFrame, table: Table, columns: tuple[str, ...]
) -> DataFrame:
    """Validate the `_header` line and resolve column positions, once per file."""
    known_columns = ", ".join(f"'{name}'" for name in columns)
    is_invalid_name = (
        f"name NOT IN ({known_columns}) OR array_position(_names, name) <= n"
    )
    invalid_name = "get(_names, _wrong)"
    rule = (
        f"if({invalid_name} IN ({known_columns}), 'repeated_column', 'unknown_column')"
    )
    faults = {
        "_hidden" if "_hidden" in files_df.columns else "false": build_fault_sql(
            "'hidden_file'"
        ),
        "_header IS NULL": build_fault_sql("'no_header'"),
        f"{table.utf8_only} AND NOT _utf8": build_fault_sql("'bad_encoding'"),
        "_wrong >= 0": build_fault_sql(rule, invalid_name, "get(_written, _wrong)"),
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {fault}" for condition, fault in faults.items()
    )
    return (
        files_df.withColumn("_written", delimited.split_fields(F.col("_header")))
        .selectExpr(
            "*", "transform(_written, name -> coalesce(lower(name), '')) AS _names"
        )
        .selectExpr(
            "*",
            "size(_names) AS _width",
            f"int(array_position(transform(_names, (name, n) -> {is_invalid_name}), true)) - 1 _wrong",
            *(
                f"int(array_position(_names, '{name}')) - 1 AS _at_{name}"
                for name in columns
            ),
        )
        .selectExpr("*", f"CASE {when_clauses} END AS _header_fault")
        .drop("_header", "_written", "_names", "_wrong")
    )


def _map_fields_to_columns(lines_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Split each `_line` into fields and map them to columns using the file's header."""
    long_line_fault = build_fault_sql("'long_line'")
    public_columns = [name for name in lines_df.columns if not name.startswith("_")]
    return lines_df.withColumn(
        "_fields", delimited.split_fields(F.col("_line"))
    ).selectExpr(
        *public_columns,
        f"coalesce(_header_fault, if(size(_fields) > _width, {long_line_fault}, NULL)) AS fault",
        *(f"get(_fields, _at_{name}) AS {name}" for name in columns),
        *(f"_at_{name} >= 0 AS has_{name}" for name in columns),
    )
