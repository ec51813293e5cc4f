"""Tests for file ingestion. All file contents, including the corrupt files, are synthetic."""

import time
from collections import defaultdict
from dataclasses import dataclass

import pytest

from ledgerloom import tables
from ledgerloom.controls.queries import file_intake_report
from ledgerloom.plans import queries
from ledgerloom.plans.loads import (
    LoadCounts,
    RejectedFileError,
    find_rejected_files,
    load_delivery,
    load_detail_layer,
    load_file_by_file,
)
from ledgerloom.schema import Table
from ledgerloom.sources.deliveries import ExtractDelivery, PathDelivery
from ledgerloom.tables import CURRENCIES, LOG, LOG_DETAIL, POSTINGS, SNAPSHOTS
from tests.support import file_model
from tests.support.compare import assert_same_rows
from tests.support.frames import make_dataframe, read_table, to_typed_rows

POSTING_HEADER = (
    "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n"
)


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a factory that writes files to a new landing directory and builds a PathDelivery."""

    def make_delivery(table, files, **options):
        landing_dir = tmp_path_factory.mktemp("landing") / "with space+plus"
        for name, content in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return PathDelivery(table, spark, str(landing_dir), **options)

    return make_delivery


def read_load_outcomes(warehouse):
    return warehouse.read(LOG_DETAIL).select("file_name", "status", "row_count")


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.load_currencies, tables.CURRENCIES),
        (queries.load_exchange_rates, tables.RATES),
        (queries.load_ledger_accounts, tables.CHART),
        (queries.load_branch_balances, tables.SNAPSHOTS),
        (queries.load_branch_accounts, tables.ACCOUNTS),
    ],
)
def test_bundle_load_matches_reference_model(spark, data_dir, query, table):
    assert_same_rows(
        query(spark, data_dir),
        to_typed_rows(table, file_model.load_bundled_files(data_dir, table)),
    )


def test_intake_report_matches_reference_model(spark, data_dir):
    expected = []
    for table in (tables.SNAPSHOTS, tables.ACCOUNTS):
        for file_no, content in file_model.read_bundled_files(data_dir, table).items():
            parsed = file_model.parse_file(content, table)
            has_bom = content.startswith(b"\xef\xbb\xbf")
            summary = (parsed.data_lines, parsed.verdict, parsed.bad_lines)
            expected.append((file_no, table.name, parsed.encoding, has_bom, *summary))
    assert_same_rows(file_intake_report(spark, data_dir), expected)


@pytest.mark.parametrize(
    "table", [tables.SNAPSHOTS, tables.ACCOUNTS], ids=lambda t: t.name
)
def test_directory_load_matches_reference_model(warehouse, deliver, data_dir, table):
    files = {
        f"{no:08}.csv": c
        for no, c in file_model.read_bundled_files(data_dir, table).items()
    }
    load_delivery(warehouse, deliver(table, files))

    expected = file_model.load_files(table, [], files.values())
    assert_same_rows(warehouse.read(table), to_typed_rows(table, expected))
    parsed_files = {
        name: file_model.parse_file(content, table) for name, content in files.items()
    }
    expected_outcomes = [
        (
            (name, "SUCCESS", parsed.data_lines)
            if parsed.verdict == "good"
            else (name, "FAILED", None)
        )
        for name, parsed in parsed_files.items()
    ]
    assert_same_rows(read_load_outcomes(warehouse), expected_outcomes)


def test_line_order_and_encoding_are_consistent_across_input_splits(
    warehouse, deliver, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = "".join(f"{n % 2};2018-1-1;{n % 1000};я\r\n" for n in range(2000))
    header = "CURRENCY_RK;DATA_ACTUAL_DATE;CURRENCY_CODE;CODE_ISO_CHAR\r\n"
    content = (header + lines).encode() + b"2;2018-1-1;1;\xff"
    counts = load_delivery(warehouse, deliver(CURRENCIES, {"big.csv": content}))

    assert counts == LoadCounts(files_loaded=1, files_refused=0, lines_loaded=2001)
    mojibake = "я".encode().decode("latin-1")
    loaded_df = warehouse.read(CURRENCIES).select(
        "currency_rk", "currency_code", "code_iso_char"
    )
    assert_same_rows(
        loaded_df, [(0, "998", mojibake), (1, "999", mojibake), (2, "001", "ÿ")]
    )


def test_rejects_file_with_repeated_header(warehouse, deliver):
    content = POSTING_HEADER + "9-1-2018;5;6;7;7\n"
    load_delivery(
        warehouse, deliver(POSTINGS, {"one.csv": content, "joined.csv": content * 2})
    )
    expected = [("one.csv", "SUCCESS", 1), ("joined.csv", "FAILED", None)]
    assert_same_rows(read_load_outcomes(warehouse), expected)


def test_upsert_updates_only_columns_in_file_including_nulls(spark, warehouse, deliver):
    existing_rows = [
        ("2018-01-31", 1, 7, 10),
        ("2018-01-31", 2, 7, 20),
        ("2018-02-28", 1, 7, 30),
    ]
    warehouse.overwrite(SNAPSHOTS, make_dataframe(spark, SNAPSHOTS, existing_rows))
    delivery = deliver(
        SNAPSHOTS,
        {
            "1.csv": "account_rk;ON_DATE;balance_out\n1;31.1.2018;5\n1;31.01.2018\n3;31.1.2018;6",
            "2.csv": '"CURRENCY_RK";ON_DATE;ACCOUNT_RK\n8;31.1.2018;2\n',
        },
    )
    expected = [
        ("2018-01-31", 1, 7, None),
        ("2018-01-31", 2, 8, 20),
        ("2018-01-31", 3, None, 6),
    ]
    for _ in range(2):
        load_delivery(warehouse, delivery)
        assert_same_rows(
            warehouse.read(SNAPSHOTS),
            to_typed_rows(SNAPSHOTS, [*expected, existing_rows[2]]),
        )


def test_multipart_file_is_ordered_by_line_number_and_rejected_atomically(
    warehouse, deliver
):
    header = "LINE_NO;ON_DATE;ACCOUNT_RK;BALANCE_OUT\n"
    files = {
        "good/a.csv": header + "9;1.1.2018;1;90",
        "good/b.csv": header + "2;1.1.2018;1;20",
        "half bad/a.csv": header + "10;1.1.2018;1;100",
        "half bad/b.csv": header + "eleven;1.1.2018;2;110",
    }
    load_delivery(warehouse, deliver(SNAPSHOTS, files, numbered_by="line_no"))
    assert_same_rows(
        warehouse.read(SNAPSHOTS),
        to_typed_rows(SNAPSHOTS, [("2018-01-01", 1, None, 90)]),
    )
    assert_same_rows(
        read_load_outcomes(warehouse),
        [("good", "SUCCESS", 2), ("half bad", "FAILED", None)],
    )


def test_full_refresh_keeps_duplicates_and_requires_a_valid_file(
    spark, warehouse, deliver
):
    existing_rows = [("2017-01-01", 1, 2, 3, 3)]
    warehouse.overwrite(POSTINGS, make_dataframe(spark, POSTINGS, existing_rows))
    invalid_files = {
        "bad.csv": POSTING_HEADER + "9-1-2018;1;2;3;3\n9-1-2018;1;2;3;three"
    }
    load_delivery(warehouse, deliver(POSTINGS, invalid_files))
    assert_same_rows(warehouse.read(POSTINGS), to_typed_rows(POSTINGS, existing_rows))

    valid_files = {"good.csv": POSTING_HEADER + "9-1-2018;5;6;;7\n" * 2}
    load_delivery(warehouse, deliver(POSTINGS, invalid_files | valid_files))
    assert_same_rows(
        warehouse.read(POSTINGS),
        to_typed_rows(POSTINGS, [("2018-01-09", 5, 6, None, 7)] * 2),
    )

    load_delivery(warehouse, deliver(POSTINGS, {"header only.csv": POSTING_HEADER}))
    assert warehouse.read(POSTINGS).isEmpty()


def test_extract_loads_valid_files_in_line_number_order(spark, warehouse):
    lines = [
        (3, "a", "1.2.2018", "1", "7", None),
        (1, "b", "01.02.2018", " 1", "8", "5"),
        (9, "bad", "1.2.2018", "1", "9", "9"),
        (2, "bad", "30.2.2018", "1", "9", "9"),
    ]
    delivery = ExtractDelivery(
        SNAPSHOTS, make_dataframe(spark, tables.BALANCE_EXTRACT, lines)
    )
    assert load_delivery(warehouse, delivery) == LoadCounts(2, 1, 2)
    assert_same_rows(
        warehouse.read(SNAPSHOTS),
        to_typed_rows(SNAPSHOTS, [("2018-02-01", 1, 7, None)]),
    )


def test_strict_load_writes_no_rows_if_any_file_is_invalid(warehouse, deliver):
    files = {
        "good.csv": POSTING_HEADER + "9-1-2018;5;6;7;7",
        "wrong.csv": "COLOUR\nred",
    }
    with pytest.raises(RejectedFileError, match="wrong.csv: bad_header"):
        load_delivery(warehouse, deliver(POSTINGS, files), strict=True)
    assert warehouse.read(POSTINGS).isEmpty()
    assert_same_rows(
        read_load_outcomes(warehouse), [(name, "FAILED", None) for name in files]
    )


def test_hidden_files_are_rejected_and_logged(spark, warehouse, deliver):
    content = POSTING_HEADER + "9-1-2018;5;6;7;7"
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "parts/1.csv",
        "parts/_2.csv",
        "_SUCCESS",
        ".x.csv.crc",
    ]
    delivery = deliver(POSTINGS, dict.fromkeys(names, content))
    assert load_delivery(warehouse, delivery) == LoadCounts(1, 3, 1)
    rejected = [(name, "FAILED", None) for name in ("_b.csv", ".c.csv", "parts")]
    assert_same_rows(
        read_load_outcomes(warehouse), [("a.csv", "SUCCESS", 1), *rejected]
    )
    with pytest.raises(RejectedFileError, match="_b.csv: hidden_file"):
        load_delivery(
            warehouse, PathDelivery(POSTINGS, spark, f"{delivery.path}/_b.csv"), True
        )


def test_bom_invalidates_header_of_non_utf8_file(warehouse, deliver):
    prefix = "\N{BYTE ORDER MARK}CURRENCY_RK;DATA_ACTUAL_DATE;CODE_ISO_CHAR\n\n1;2018-1-1;".encode()
    files = {
        "a.csv": prefix + b"\xff",
        "b.csv": prefix + b"\xff\r\n",
        "c.csv": prefix[3:] + b"\xff",
    }
    rejected_df = find_rejected_files(warehouse, deliver(CURRENCIES, files)).select(
        "file_name", "raw_value"
    )
    assert_same_rows(
        rejected_df, [(name, "ï»¿CURRENCY_RK") for name in ("a.csv", "b.csv")]
    )


def test_load_and_dry_run_log_same_validation_error(warehouse, deliver, as_if_large):
    lines = "9-1-2018;5;6;7;7\n\n9-1-2018;5;six;7;seven\n9-1-2018;5;6;7;7;7"
    delivery = deliver(
        POSTINGS, {f"{file_no}.csv": POSTING_HEADER + lines for file_no in range(20)}
    )
    find_rejected_files(warehouse, delivery)
    load_delivery(warehouse, delivery)
    log_entries = warehouse.read(LOG).collect()
    error = 'unreadable in line 2 at column debet_account_rk with the value "six"'
    assert [entry.error_message for entry in log_entries] == [
        f"long_line: first fault {error}"
    ] * 40
    assert (
        len({entry.log_id for entry in log_entries if entry.log_id < time.time_ns()})
        == 40
    )


def test_lists_every_rejected_file_with_its_first_error(spark, data_dir):
    expected = []
    for table, extract in tables.EXTRACT_OF.items():
        lines_by_file = defaultdict(list)
        for line in sorted(
            read_table(data_dir, extract), key=lambda line: line["line_no"]
        ):
            lines_by_file[line["file_name"]].append(
                [line[name] for name in table.columns]
            )
        for name, lines in lines_by_file.items():
            if error := file_model.find_first_fault(table.columns, lines, table):
                expected.append((extract.name, None, name, *error))
    for table, bundle in tables.BUNDLE_OF.items():
        for file in read_table(data_dir, bundle):
            header, *lines = file_model.split_file(file["content"])[1] or [None]
            error = file_model.find_first_fault(header, lines, table)
            if error and file["target_table"] == table.name:
                expected.append(
                    (bundle.name, file["file_no"], file["file_name"], *error)
                )
    assert_same_rows(
        queries.load_refusals(spark, data_dir).drop("error_message"), expected
    )


def test_missing_file_logs_failure_and_raises(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_delivery(
            warehouse, PathDelivery(POSTINGS, spark, str(tmp_path / "absent.csv"))
        )
    (entry,) = warehouse.read(LOG).collect()
    assert (entry.affected_table_name, entry.status) == ("ds.ft_posting_f", "FAILED")
    assert "absent.csv" in entry.error_message
    elapsed = (entry.end_timestamp - entry.start_timestamp).total_seconds()
    assert float(entry.duration) == pytest.approx(elapsed, abs=0.0051)


@dataclass
class UnreachableDelivery:
    table: Table

    def lines(self):
        raise ConnectionError("the sender's storage is down")


def test_table_failure_does_not_block_other_tables(warehouse, deliver):
    postings_delivery = deliver(
        POSTINGS, {"a.csv": POSTING_HEADER + "9-1-2018;5;6;7;7", "b.csv": ""}
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        load_detail_layer(
            warehouse, [UnreachableDelivery(CURRENCIES), postings_delivery]
        )
    assert exc_info.group_contains(ConnectionError)

    report = load_detail_layer(warehouse, [postings_delivery])
    empty_table_rows = [
        (table.full_name, 0, 0, 0, 0, 0) for table in tables.DETAIL_TABLES[1:]
    ]
    assert_same_rows(report, [("ds.ft_posting_f", 1, 1, 1, 1, 1), *empty_table_rows])


def test_file_by_file_load_logs_separate_attempts(spark, warehouse):
    content = b"CURRENCY_RK;DATA_ACTUAL_DATE\n1;2018-1-1\n1;2018-1-1"
    files = [
        (1, "a", "md_currency_d", content),
        (2, "b", "md_currency_d", b""),
        (3, "c", "x", b""),
    ]
    errors = load_file_by_file(
        warehouse, make_dataframe(spark, tables.BRANCH_FILES, files), [CURRENCIES]
    )

    assert sorted(errors) == [2, 3]
    log_entries = warehouse.read(LOG_DETAIL).orderBy("file_no").collect()
    assert [
        (e.file_no, e.affected_table_name, e.status, e.row_count) for e in log_entries
    ] == [
        (1, "ds.md_currency_d", "SUCCESS", 2),
        (2, "ds.md_currency_d", "FAILED", None),
        (3, "ds.x", "FAILED", None),
    ]
    assert len({entry.log_id for entry in log_entries}) == 3
    assert log_entries[0].end_timestamp <= log_entries[1].start_timestamp
