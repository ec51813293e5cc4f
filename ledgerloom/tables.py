"""Table definitions for the three layers: `ds` (detail), `dm` (marts) and `logs`.

The spellings `debet` and `reduced_cource` match the source system's files.
"""

from dataclasses import replace

from pyspark.sql.types import DataType

from ledgerloom.schema import (
    BIGINT,
    BINARY,
    DATE,
    INT,
    MONEY,
    RATE,
    SECONDS,
    TEXT,
    TIMESTAMP,
    TOTAL,
    DateLayout,
    Field,
    Table,
)

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", DATE, required=True),
        Field("credit_account_rk", BIGINT, required=True),
        Field("debet_account_rk", BIGINT, required=True),
        Field("credit_amount", MONEY),
        Field("debet_amount", MONEY),
    ),
    partitions=("oper_date",),
    full_refresh=True,
    date_layout=DateLayout.DAY_FIRST_DASHED,
)

SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("currency_rk", BIGINT),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitions=("on_date",),
    date_layout=DateLayout.DAY_FIRST_DOTTED,
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("account_number", TEXT, required=True, width=20),
        Field("char_type", TEXT, required=True, width=1),
        Field("currency_rk", BIGINT, required=True),
        Field("currency_code", TEXT, required=True, width=3),
    ),
    key=("data_actual_date", "account_rk"),
    partitions=("start_year",),
    derived="year(data_actual_date)",
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", BIGINT, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_code", TEXT, width=3),
        Field("code_iso_char", TEXT, width=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", BIGINT, required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", TEXT, width=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", TEXT, width=1),
        Field("chapter_name", TEXT, width=16),
        Field("section_number", INT),
        Field("section_name", TEXT, width=22),
        Field("subsection_name", TEXT, width=21),
        Field("ledger1_account", INT),
        Field("ledger1_account_name", TEXT, width=47),
        Field("ledger_account", BIGINT, required=True),
        Field("ledger_account_name", TEXT, width=153),
        Field("characteristic", TEXT, width=1),
        Field("is_resident", INT),
        Field("is_reserve", INT),
        Field("is_reserved", INT),
        Field("is_loan", INT),
        Field("is_reserved_assets", INT),
        Field("is_overdue", INT),
        Field("is_interest", INT),
        Field("pair_account", TEXT, width=5),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("is_rub_only", INT),
        Field("min_term", TEXT, width=1),
        Field("min_term_measure", TEXT, width=1),
        Field("max_term", TEXT, width=1),
        Field("max_term_measure", TEXT, width=1),
        Field("ledger_acc_full_name_translit", TEXT, width=1),
        Field("is_revaluation", TEXT, width=1),
        Field("is_correct", TEXT, width=1),
    ),
    key=("ledger_account", "start_date"),
)

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        Field("credit_amount", MONEY),
        Field("credit_amount_rub", MONEY),
        Field("debet_amount", MONEY),
        Field("debet_amount_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitions=("on_date",),
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", DATE),
        Field("account_rk", BIGINT),
        Field("balance_out", MONEY),
        Field("balance_out_rub", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitions=("on_date",),
)

FORM_LINE = ("chapter", "ledger_account", "characteristic")
FORM_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
# Every measure is in roubles, summed over rouble accounts, foreign-currency accounts and both.
CURRENCY_CLASSES = ("rub", "val", "total")
FORM_AMOUNTS = tuple(
    f"{measure}_{part}" for measure in FORM_MEASURES for part in CURRENCY_CLASSES
)


def _form_table(name: str, amount_type: DataType) -> Table:
    fields = (
        Field("from_date", DATE, required=True),
        Field("to_date", DATE, required=True),
        *(
            Field(column, TEXT, width=width)
            for column, width in zip(FORM_LINE, (1, 5, 1))
        ),
        *(Field(column, amount_type) for column in FORM_AMOUNTS),
    )
    partition_columns = ("from_date", "to_date")
    return Table(
        "dm",
        name,
        fields,
        partitions=partition_columns,
        null_words=False,
        utf8_only=True,
    )


FORM = _form_table("dm_f101_round_f", MONEY)
FORM_COPY = replace(FORM, name="dm_f101_round_f_v2", partitions=(), full_refresh=True)
FORM_AS_WRITTEN = _form_table("dm_f101_round_f_as_written", TOTAL)

SUCCESS = "SUCCESS"
FAILED = "FAILED"

LOG = Table(
    "logs",
    "logs",
    (
        Field("log_id", BIGINT, required=True),
        Field("affected_table_name", TEXT, width=50),
        Field("start_timestamp", TIMESTAMP, required=True),
        Field("end_timestamp", TIMESTAMP),
        Field("duration", SECONDS),
        Field("status", TEXT, width=20),
        Field("error_message", TEXT),
    ),
    key=("log_id",),
)

# Extends the log with each load's file, row count, and source stream and micro-batch. Both tables
# read the same files, so a single append updates both and keeps them consistent.
LOG_DETAIL = LOG.overlaid(
    "logs_detail",
    Field("file_no", BIGINT),
    Field("file_name", TEXT),
    Field("row_count", BIGINT),
    Field("origin", TEXT),
)

DETAIL_TABLES = (POSTINGS, SNAPSHOTS, ACCOUNTS, CURRENCIES, RATES, CHART)
CORE_TABLES = (*DETAIL_TABLES, TURNOVER, BALANCES, FORM, FORM_COPY, LOG)


def _extract_table(name: str, target: Table, *extra: Field) -> Table:
    text_fields = (Field(column, TEXT) for column in target.columns)
    return Table(
        "inbox",
        name,
        (Field("line_no", BIGINT), Field("file_name", TEXT), *extra, *text_fields),
    )


def _bundle_table(name: str) -> Table:
    fields = (
        Field("file_no", BIGINT),
        Field("file_name", TEXT),
        Field("target_table", TEXT),
        Field("content", BINARY),
    )
    return Table("inbox", name, fields)


# Raw inputs delivered as tables: an extract has one row per line, already split into text fields,
# and a bundle has one row per small file, with its binary content.
POSTING_EXTRACT = _extract_table(
    "posting_extract", POSTINGS, Field("received_on", DATE)
)
BALANCE_EXTRACT = _extract_table("balance_extract", SNAPSHOTS)
ACCOUNT_EXTRACT = _extract_table("account_extract", ACCOUNTS)
BRANCH_FILES = _bundle_table("branch_files")
HEAD_OFFICE_FILES = _bundle_table("reference_files")
LOG_HISTORY = replace(LOG, layer="inbox", name="load_log")
# Forms from previous months, and their exports that were manually edited and resubmitted.
FORM_ARCHIVE = replace(FORM, layer="inbox", name="form101_archive")
FORM_FILES = Table(
    "inbox",
    "form101_files",
    (Field("file_no", BIGINT), Field("file_name", TEXT), Field("content", BINARY)),
)

EXTRACT_OF = {
    POSTINGS: POSTING_EXTRACT,
    SNAPSHOTS: BALANCE_EXTRACT,
    ACCOUNTS: ACCOUNT_EXTRACT,
}
BUNDLE_OF = {
    SNAPSHOTS: BRANCH_FILES,
    ACCOUNTS: BRANCH_FILES,
    CURRENCIES: HEAD_OFFICE_FILES,
    RATES: HEAD_OFFICE_FILES,
    CHART: HEAD_OFFICE_FILES,
}
