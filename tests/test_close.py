"""Tests for the persisted data marts, month-end close and restatements."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import ArithmeticException

from ledgerloom import Ledger, Period, tables
from ledgerloom.defaults import MONTH, REPORT_DATE
from ledgerloom.plans import marts, queries
from ledgerloom.plans.close import calculate_month
from ledgerloom.plans.form_files import export_form, import_form
from ledgerloom.plans.layers import take_over
from ledgerloom.plans.loads import RejectedFileError
from ledgerloom.plans.restatements import (
    refresh,
    restate_forms,
    restate_late_postings,
    restate_rates,
)
from ledgerloom.sources.deliveries import BundleDelivery, get_bundle_delivery
from ledgerloom.sources.folder import TableFolder
from ledgerloom.tables import BALANCES, FORM, FORM_COPY, POSTINGS, RATES, TURNOVER
from tests.support import file_model, worked_example
from tests.support.compare import assert_same_rows, sort_rows, get_reference_rows
from tests.support.frames import (
    make_dataframe,
    make_ledger,
    read_audit_statuses,
    to_typed_rows,
    write_table,
)


def assert_january_marts(warehouse, data_dir):
    balances = get_reference_rows(data_dir, "opening_balance") + get_reference_rows(
        data_dir, "balance_backfill"
    )
    assert_same_rows(warehouse.read(BALANCES), balances)
    assert_same_rows(
        warehouse.read(TURNOVER), get_reference_rows(data_dir, "turnover_backfill")
    )


def test_rerun_completes_close_after_partial_failure(
    spark, warehouse, awkward_dir, monkeypatch
):
    ledger = Ledger.from_folder(spark, awkward_dir)
    original_carry_balances = marts.carry_balances

    def fail_in_second_half(ledger, period, *args):
        if period.start.day > 1:
            raise OSError("storage is unavailable")
        return original_carry_balances(ledger, period, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(marts, "carry_balances", fail_in_second_half)
        calculate_month(warehouse, ledger, REPORT_DATE, days_per_step=15)
    assert warehouse.days(BALANCES)[-1] == date(2018, 1, 15)
    assert warehouse.read(FORM).isEmpty()
    assert read_audit_statuses(warehouse)[-1] == (BALANCES.full_name, "FAILED")

    calculate_month(warehouse, ledger, REPORT_DATE, days_per_step=11)
    assert_january_marts(warehouse, awkward_dir)
    assert_same_rows(warehouse.read(FORM), get_reference_rows(awkward_dir, "form101"))
    assert read_audit_statuses(warehouse)[-1] == (FORM.full_name, "SUCCESS")


def test_later_months_continue_from_stored_balances_not_snapshots(
    spark, warehouse, awkward_dir
):
    for month in (2, 3, 4):
        calculate_month(
            warehouse, Ledger.from_folder(spark, awkward_dir), date(2018, month, 1)
        )
    assert_same_rows(
        warehouse.read(FORM), get_reference_rows(awkward_dir, "form101_quarter")
    )


def test_failed_calculation_skips_downstream_stages(spark, warehouse):
    overflow_postings = [("2018-01-05", 2, 1, None, 9 * 10**14)] * 2
    ledger = make_ledger(
        spark, **worked_example.TABLES | {"postings": overflow_postings}
    )
    with pytest.raises(ArithmeticException):
        calculate_month(warehouse, ledger, REPORT_DATE)
    assert read_audit_statuses(warehouse) == [
        (BALANCES.full_name, "SUCCESS"),
        (TURNOVER.full_name, "FAILED"),
    ]


def test_balances_require_seed_and_turnover(spark, warehouse):
    ledger = make_ledger(spark, **worked_example.TABLES)
    with pytest.raises(
        marts.MissingUpstreamError, match="seed the balances of 2017-12-31"
    ):
        marts.fill_balances(warehouse, ledger, MONTH)
    marts.seed_balances(warehouse, ledger, MONTH.eve)
    marts.fill_turnover(warehouse, ledger, Period.day(MONTH.start))
    with pytest.raises(
        marts.MissingUpstreamError, match="turnover of 2018-01-02 to 2018-01-31"
    ):
        marts.fill_balances(warehouse, ledger, MONTH)
    assert warehouse.days(BALANCES) == [MONTH.eve]


def test_close_fails_when_previous_month_is_missing(spark, warehouse, awkward_dir):
    ledger = Ledger.from_folder(spark, awkward_dir)
    calculate_month(warehouse, ledger, REPORT_DATE)
    with pytest.raises(
        marts.MissingUpstreamError, match="balances of 2018-02-01 to 2018-02-28"
    ):
        calculate_month(warehouse, ledger, date(2018, 4, 1))
    assert read_audit_statuses(warehouse)[-1] == (BALANCES.full_name, "FAILED")
    assert warehouse.periods(FORM) == [MONTH]


def test_form_requires_both_marts_but_allows_days_without_postings(spark, warehouse):
    ledger = make_ledger(spark, **worked_example.TABLES)
    upstream_steps = [
        ("turnover of", lambda: marts.fill_turnover(warehouse, ledger, MONTH)),
        ("seed the", lambda: marts.seed_balances(warehouse, ledger, MONTH.eve)),
        (
            "of 2018-01-31",
            lambda: marts.fill_balances(warehouse, ledger, MONTH.chunks(2)[0]),
        ),
    ]
    for expected_error, run_step in upstream_steps:
        with pytest.raises(marts.MissingUpstreamError, match=expected_error):
            marts.fill_form101(warehouse, ledger, [REPORT_DATE])
        run_step()
    assert read_audit_statuses(warehouse).count((FORM.full_name, "FAILED")) == 3
    assert not warehouse.periods(FORM)

    marts.fill_balances(warehouse, ledger, Period.day(MONTH.end))
    marts.fill_form101(warehouse, ledger, [REPORT_DATE])
    assert_same_rows(warehouse.read(FORM), to_typed_rows(FORM, worked_example.FORM))


def test_daily_run_reads_only_partitions_with_latest_balances(spark, warehouse):
    versions = [
        ("2018-01-01", "2018-12-31", 1, "А"),
        ("2018-01-31", "2018-12-31", 2, "А"),
        ("2018-01-01", "2018-12-31", 3, "?"),
        ("2018-01-01", "2018-01-10", 4, "А"),
        ("2018-01-31", "2018-12-31", 4, "А"),
        ("2018-01-01", "2018-12-31", 5, "П"),
        ("2018-01-21", "2018-01-30", 5, "?"),
    ]
    ledger = make_ledger(
        spark,
        accounts=[
            (*version[:3], "30102", version[3], 1, "643") for version in versions
        ],
        snapshots=[(MONTH.eve, key, 1, 100 * key) for key in range(1, 6)],
        postings=[("2018-01-05", 5, 4, 7, 7)],
    )
    calculate_month(warehouse, ledger, REPORT_DATE)
    opening_df = marts.read_latest_balances(warehouse, ledger, Period.day(MONTH.end))
    assert_same_rows(opening_df, [(1, 100), (2, 200), (4, 407), (5, 507)])
    partitions = {
        file.split("on_date=")[1][:10]
        for file in opening_df.inputFiles()
        if "on_date=" in file
    }
    assert partitions == {"2017-12-31", "2018-01-10", "2018-01-20", "2018-01-30"}


def test_daily_run_succeeds_on_first_day_after_seed(spark, awkward_dir):
    expected = [
        r
        for r in get_reference_rows(awkward_dir, "balance_backfill")
        if r[0] == MONTH.start
    ]
    assert_same_rows(
        queries.account_balance(spark, awkward_dir, day=MONTH.start), expected
    )


def test_late_posting_restatement_matches_full_recompute(spark, warehouse, awkward_dir):
    ledger = Ledger.from_folder(spark, awkward_dir)
    is_late = "credit_account_rk BETWEEN 0 AND 9 AND oper_date > '2018-01-09'"
    on_time_ledger = ledger.replacing(
        POSTINGS, ledger.postings.filter(f"NOT ({is_late})")
    )
    calculate_month(warehouse, on_time_ledger, REPORT_DATE)

    late_df = ledger.postings.filter(is_late)
    assert not restate_late_postings(warehouse, ledger, late_df, MONTH).isEmpty()
    assert restate_late_postings(warehouse, ledger, late_df, MONTH).isEmpty()
    assert_january_marts(warehouse, awkward_dir)


def test_refresh_detects_and_recomputes_partitions_changed_by_reload(
    spark, warehouse, awkward_dir
):
    ledger = Ledger.from_folder(spark, awkward_dir)
    deleted_df = make_dataframe(spark, POSTINGS, [("2018-01-09", 1, 500, 5, None)])
    stale_df = ledger.postings.filter("oper_date != '2018-01-16'").unionByName(
        deleted_df
    )
    calculate_month(warehouse, ledger.replacing(POSTINGS, stale_df), REPORT_DATE)

    changed_days = [date(2018, 1, 9), date(2018, 1, 16)]
    result = refresh(warehouse, ledger, Period(MONTH.start, changed_days[-1]))
    assert result.turnover_days == changed_days
    assert not result.form_changes.isEmpty()
    assert_january_marts(warehouse, awkward_dir)
    assert_same_rows(warehouse.read(FORM), get_reference_rows(awkward_dir, "form101"))

    files_before = [
        set(warehouse.read(table).inputFiles()) for table in (TURNOVER, BALANCES, FORM)
    ]
    assert refresh(warehouse, ledger, MONTH).turnover_days == []
    assert restate_forms(warehouse, ledger, since=REPORT_DATE).isEmpty()
    assert [
        set(warehouse.read(t).inputFiles()) for t in (TURNOVER, BALANCES, FORM)
    ] == files_before


def test_master_data_corrections_propagate_to_balances_and_form(spark, warehouse):
    def read_closing_balances():
        form_df = warehouse.read(FORM).filter("ledger_account = '30102'")
        return form_df.select("characteristic", "balance_out_rub", "balance_out_val")

    ledger = make_ledger(spark, **worked_example.TABLES)
    warehouse.overwrite(RATES, ledger.rates.rows)
    calculate_month(warehouse, ledger, REPORT_DATE)
    content = b"DATA_ACTUAL_DATE;CURRENCY_RK;REDUCED_COURCE\n2018-01-02;35;70"
    files_df = make_dataframe(spark, tables.FORM_FILES, [(1, "rates.csv", content)])
    restate_rates(warehouse, ledger, BundleDelivery(RATES, files_df))
    assert_same_rows(read_closing_balances(), [("А", 950, 840)])

    first_account, *other_accounts = worked_example.ACCOUNTS
    corrections = {
        "accounts": [(*first_account[:4], "П", *first_account[5:]), *other_accounts],
        "snapshots": [row for row in worked_example.SNAPSHOTS if row[1] != 2],
    }
    corrected_ledger = make_ledger(spark, **worked_example.TABLES | corrections)
    result = refresh(warehouse, corrected_ledger, Period(date(2017, 12, 1), MONTH.end))
    assert result.balance_days == [MONTH.eve, *MONTH.days()]
    assert_same_rows(read_closing_balances(), [("П", 1050, 0), ("А", 0, 120)])


def test_rate_restatement_matches_full_recompute(spark, warehouse, data_dir, tmp_path):
    corrected_dir = tmp_path / "corrected"
    corrected_dir.mkdir()
    for table in (POSTINGS, tables.ACCOUNTS):
        shutil.copy(f"{data_dir}/{table.name}.parquet", corrected_dir)
    write_table(corrected_dir, RATES, file_model.load_bundled_files(data_dir, RATES))

    source = TableFolder(spark, data_dir)
    ledger = Ledger(source.read)
    take_over(warehouse, source, [RATES])
    marts.fill_turnover(warehouse, ledger)
    changes_df = restate_rates(warehouse, ledger, get_bundle_delivery(source, RATES))

    before, after = (
        sort_rows(get_reference_rows(d, "daily_turnover"))
        for d in (data_dir, corrected_dir)
    )
    assert_same_rows(warehouse.read(TURNOVER), after)
    assert_same_rows(
        warehouse.read(RATES), TableFolder(spark, str(corrected_dir)).read(RATES)
    )
    old_rates, new_rates = (
        dict(
            get_reference_rows(folder, "daily_accounts", "(on_date, account_rk), rate")
        )
        for folder in (data_dir, corrected_dir)
    )
    expected = [
        (
            *old[:2],
            old_rates[old[:2]],
            new_rates[old[:2]],
            old[3],
            new[3],
            old[5],
            new[5],
        )
        for old, new in zip(before, after, strict=True)
        if old != new
    ]
    assert expected
    assert_same_rows(changes_df, expected)


def test_form_csv_round_trip_is_lossless(spark, warehouse, tmp_path):
    amounts = [0, "-0.00000001", "999999999999999.99999999", *[1] * 9]
    line_keys = [
        (None, None, " "),
        ("А", "455", ""),
        (";", "30102", '"'),
        ("N", "00455", "П"),
    ]
    line_keys.append(("Б", "NA", "А"))
    rows = [("2018-01-01", "2018-01-31", *key, *amounts) for key in line_keys]
    warehouse.overwrite(FORM, make_dataframe(spark, FORM, rows))
    path = export_form(
        warehouse, str(tmp_path / "new folder"), run_date=date(2018, 2, 3)
    )

    file = Path(urlparse(path).path)
    assert [entry.name for entry in file.parent.iterdir()] == [
        "dm_f101_round_f_20180203.csv"
    ]
    header, *data_lines = file.read_text(encoding="utf-8").splitlines()
    assert header == "\N{BYTE ORDER MARK}" + ";".join(FORM.columns)
    assert data_lines[0].startswith(
        "2018-01-01;2018-01-31;N;00455;П;0.00000000;-0.00000001;"
    )
    assert data_lines[-1].startswith("2018-01-01;2018-01-31;;; ;")
    for _ in range(2):
        import_form(warehouse, path)
        assert_same_rows(warehouse.read(FORM_COPY), to_typed_rows(FORM, rows))

    exported_bytes = file.read_bytes()
    edits = [(b"0.00000000", b"zero"), (b"30102", b"30102.0"), ("П".encode(), b"\xcf")]
    for edit, rule in zip(edits, ["unreadable", "too_long", "bad_encoding"]):
        file.write_bytes(exported_bytes.replace(*edit))
        with pytest.raises(RejectedFileError, match=rule):
            import_form(warehouse, path)
    assert_same_rows(warehouse.read(FORM_COPY), to_typed_rows(FORM, rows))


def test_form_diff_compares_latest_valid_file_line_by_line(spark, tmp_path):
    # The edited files are synthetic test data.
    stored = {
        "same": [1, 1],
        "gone": [2],
        "edit": [0],
        "twice": [3],
        "swap": [1, 3],
        None: [5],
    }
    edited = {
        "same": [1, 1],
        "new": [4],
        "edit": ["N/A"],
        "twice": [3, 3],
        "swap": [2, 2],
    }
    edited['""'] = [5]
    date_range = {"from_date": MONTH.start, "to_date": MONTH.end}
    archive_rows = [
        date_range | {"ledger_account": account, "turn_deb_val": amount}
        for account, amounts in stored.items()
        for amount in amounts
    ]
    header = "turn_deb_val;ledger_account;from_date;to_date\n"
    lines = "".join(
        f"{n};{account};2018-1-1;2018-1-31\n"
        for account, amounts in edited.items()
        for n in amounts
    )
    files = [
        header + lines * 2,
        header + lines,
        header + lines.replace("new", "39901.0"),
    ]
    write_table(tmp_path, tables.FORM_ARCHIVE, archive_rows)
    write_table(
        tmp_path, tables.FORM_FILES, [(n, "f", f.encode()) for n, f in enumerate(files)]
    )

    diff_df = queries.form101_copy_differences(spark, str(tmp_path))
    columns = [
        "change",
        "stored_rows",
        "copy_rows",
        "changed_columns",
        "turn_deb_val_diff",
    ]
    expected = [
        ("gone", "removed", 1, 0, None, -2),
        ("new", "added", 0, 1, None, 4),
        ("edit", "edited", 1, 1, "turn_deb_val", 0),
        ("twice", "repeated", 1, 2, None, 3),
        ("swap", "repeated", 2, 2, None, 0),
    ]
    assert_same_rows(diff_df.select("ledger_account", *columns), expected)
