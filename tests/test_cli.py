"""End-to-end CLI tests, from landing files to reports. All files are synthetic."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from ledgerloom import cli, tables
from ledgerloom.plans.loads import RejectedFileError
from ledgerloom.queries import discover_queries
from ledgerloom.schema import DATE
from ledgerloom.sources.database import CONNECTIONS_FILE_SETTING, Database
from ledgerloom.tables import BALANCES, FORM, FORM_COPY, TURNOVER
from tests.support import worked_example
from tests.support.compare import assert_same_rows, sort_rows
from tests.support.frames import (
    make_dataframe,
    read_audit_statuses,
    to_typed_rows,
    write_table,
)


def write_example_landing_files(landing_dir: Path) -> None:
    for name, rows in worked_example.TABLES.items():
        table = getattr(tables, name.upper())
        date_format = (
            table.date_layout.value.replace("d", "%d")
            .replace("M", "%m")
            .replace("yyyy", "%Y")
        )
        formats = [date_format if field.type == DATE else "" for field in table.fields]
        lines = [";".join(table.columns).upper()]
        for row in to_typed_rows(table, rows):
            lines.append(
                ";".join(
                    "" if v is None else format(v, f) for v, f in zip(row, formats)
                )
            )
        (landing_dir / f"{table.name}.csv").write_text(
            "\n".join(lines), encoding="utf-8"
        )


@pytest.fixture
def run(warehouse):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    return lambda *args: cli.main([*warehouse_args, *map(str, args)])


@pytest.fixture
def detail_layer(spark, warehouse):
    """Write the worked example to the detail layer and return the layer's path."""
    for name, rows in worked_example.TABLES.items():
        table = getattr(tables, name.upper())
        warehouse.overwrite(table, make_dataframe(spark, table, rows))
    return f"{warehouse.root}/ds"


def test_month_close_runs_from_files_and_steps_are_idempotent(run, warehouse, tmp_path):
    write_example_landing_files(tmp_path)
    run("close", tmp_path, "2018-02-01", tmp_path / "exports")
    assert_same_rows(
        warehouse.read(FORM_COPY), to_typed_rows(FORM, worked_example.FORM)
    )
    expected = [
        (t.full_name, "SUCCESS")
        for t in (BALANCES, TURNOVER, BALANCES, FORM, FORM_COPY)
    ]
    assert read_audit_statuses(warehouse)[6:] == expected

    before = {
        table: sort_rows(warehouse.read(table)) for table in (TURNOVER, BALANCES, FORM)
    }
    run("init")
    run("load", tmp_path, "--tables", "ft_posting_f")
    run("seed", "2017-12-31")
    run("turnover", "2018-01-02", "2018-01-31")
    run("balances", "2018-01-31")
    run("refresh", "2018-01-01", "2018-01-31")
    run("form101", "2018-02-01")
    assert {table: sort_rows(warehouse.read(table)) for table in before} == before


def test_strict_load_fails_on_rejected_file(run, tmp_path):
    (tmp_path / "md_currency_d.csv").write_text("COLOUR\nred")
    with pytest.raises(ExceptionGroup) as exc_info:
        run("load", tmp_path, "--strict", "--tables", "md_currency_d")
    assert exc_info.group_contains(RejectedFileError, match="bad_header")


@pytest.mark.parametrize("total", ["turnover", "account_balance", "ledger_turnover"])
def test_stream_requires_append_only_postings(run, warehouse, total):
    with pytest.raises(ValueError, match="append-only"):
        run("stream", total, f"{warehouse.root}/ds")


def test_stream_resumes_with_newly_appended_postings(spark, run, warehouse, tmp_path):
    write_table(tmp_path, tables.ACCOUNTS, worked_example.ACCOUNTS)
    write_table(tmp_path, tables.RATES, worked_example.RATES)
    for rows in (worked_example.POSTINGS, [("2018-01-02", 1, 2, 60, 1)]):
        postings_df = make_dataframe(spark, tables.POSTINGS, rows)
        postings_df.write.mode("append").parquet(str(tmp_path / tables.POSTINGS.name))
        run("stream", "turnover", tmp_path)
    usd_df = warehouse.read(TURNOVER).filter("account_rk = 2")
    assert_same_rows(
        usd_df, to_typed_rows(TURNOVER, [("2018-01-02", 2, None, None, 3, 180)])
    )


def test_watch_loads_account_files_into_account_table(run, warehouse, tmp_path):
    write_example_landing_files(tmp_path)
    run("watch", tmp_path)
    expected = to_typed_rows(tables.ACCOUNTS, worked_example.ACCOUNTS)
    assert_same_rows(warehouse.read(tables.ACCOUNTS), expected)
    assert sorted(status for _, status in read_audit_statuses(warehouse)) == [
        "FAILED"
    ] * 5 + ["SUCCESS"]


def test_publish_overwrites_atomically_and_preserves_table_definition(
    spark, run, warehouse, tmp_path, configure
):
    def publish(rows):
        warehouse.overwrite(FORM, make_dataframe(spark, FORM, rows))
        run("publish", FORM.name, "reports")

    database, (first_row, *other_rows) = Database.embedded(spark), worked_example.FORM
    (tmp_path / "connections.toml").write_text(f"[reports]\nurl = '{database.url}'")
    configure(CONNECTIONS_FILE_SETTING, str(tmp_path / "connections.toml"))
    publish([first_row])
    database.execute(
        f'CREATE UNIQUE INDEX one_per_line ON {FORM.name} ("ledger_account")'
    )
    publish(other_rows)
    with pytest.raises(Py4JJavaError, match="ONE_PER_LINE"):
        publish([first_row, first_row])
    with pytest.raises(ValueError, match="too_long in ledger_account"):
        publish([(*first_row[:3], "30102.0", *first_row[4:])])
    assert_same_rows(database.read(FORM.name), to_typed_rows(FORM, other_rows))
    assert [status for _, status in read_audit_statuses(warehouse)] == [
        "SUCCESS"
    ] * 2 + ["FAILED"] * 2


def test_as_written_flag_exports_legacy_form(spark, run, warehouse, tmp_path):
    legacy = tables.FORM_AS_WRITTEN
    warehouse.overwrite(
        legacy, make_dataframe(spark, legacy, worked_example.FORM_AS_WRITTEN)
    )
    run("export", tmp_path, "--as-written")
    (file,) = tmp_path.glob("dm_f101_round_f_*.csv")
    assert ";-11040.00000000\n" in file.read_text(encoding="utf-8")


def test_query_runs_on_warehouse_for_given_period(spark, detail_layer, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--period", "2018-01-01", "2018-01-02", "--output", output_path]
    cli.main(["query", "average_daily_balance", detail_layer, *options])

    averages_df = spark.read.parquet(output_path).select("account_rk", "avg_balance")
    assert_same_rows(averages_df, [(1, 1040.0), (2, 11.0), (3, 600.0), (4, 0.0)])


def test_lists_all_queries_with_descriptions(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["seed", "2017-12-31"], "seed needs --warehouse"),
        (["query", "form102", "tables"], "there is no query form102"),
        (
            ["query", "duplicate_postings", "tables", "--day", "2018-01-01"],
            "takes no --day",
        ),
        (["--conf", "verbose", "queries"], "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
