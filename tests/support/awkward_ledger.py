"""Generate a small synthetic ledger with edge cases that still satisfy the tables' key constraints.

The data is skewed: one account has a third of the postings and account versions, and one posting
has 100 duplicates. Keys include the minimum and maximum 64-bit integers, some dates fall far
outside the quarter, and the files are deliberately corrupted.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from pyspark.sql.types import DecimalType

from ledgerloom import tables
from ledgerloom.functions.fields import NULL_MARKERS
from ledgerloom.schema import DATE, DateLayout, Field, Table
from tests.support.frames import write_table

HOT_ACCOUNT = 7
ACCOUNTS = [-(2**63), -5, *range(30), 2**63 - 1]
UNKNOWN_ACCOUNTS = [100, 101]
CURRENCIES = [1, 2, 3, 4]
PREFIXES = ["30102", "30109", "40702", "455", "00455", "99999"]
_OVERSIZED_NUMBER = "12345678901234567890123"
INVALID_VALUES = [
    "x",
    " ",
    "1,5",
    "6-43",
    "1e99",
    _OVERSIZED_NUMBER,
    "31.02.2018",
    "١٢",
    'a";b',
    "1\t",
]


def write_edge_case_ledger(output_dir: Path, seed: int = 1) -> None:
    generator = _LedgerGenerator(seed)
    row_counts = {
        tables.SNAPSHOTS: 200,
        tables.ACCOUNTS: 330,
        tables.CURRENCIES: 6,
        tables.RATES: 50,
        tables.CHART: 14,
    }
    for table, row_count in row_counts.items():
        rows = [generator.row(table) for _ in range(row_count)]
        generator.stored[table] = list(
            {tuple(row[c] for c in table.key): row for row in rows}.values()
        )
    open_ended_validity = {
        "data_actual_date": date(1999, 1, 1),
        "data_actual_end_date": date.max,
    }
    dormant_account = {"account_rk": 50, **open_ended_validity}
    generator.stored[tables.ACCOUNTS].append(
        generator.row(tables.ACCOUNTS) | dormant_account
    )
    for table, rows in generator.stored.items():
        write_table(output_dir, table, rows)
    write_table(output_dir, tables.POSTINGS, generator.postings())
    write_table(output_dir, tables.LOG_HISTORY, generator.log())
    for table, extract in tables.EXTRACT_OF.items():
        write_table(output_dir, extract, generator.extract(table))
    for bundle in (tables.BRANCH_FILES, tables.HEAD_OFFICE_FILES):
        write_table(output_dir, bundle, generator.bundle(bundle))


class _LedgerGenerator(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.stored: dict[Table, list[dict]] = {}

    def day(self) -> date:
        if self.random() < 0.03:
            return self.choice(
                [date(1969, 12, 31), date(2001, 5, 5), date(2044, 2, 29)]
            )
        if self.random() < 0.2:
            return self.choice(
                [date(2017, 12, 31), date(2018, 1, 16), date(2018, 1, 31)]
            )
        return date(2017, 12, 20) + timedelta(days=self.randrange(110))

    def amount(self) -> Decimal | None:
        typical_amount = Decimal(
            self.randrange(-(10**9), 10 ** self.randrange(10, 16))
        ).scaleb(-8)
        edge_cases = [Decimal(100), Decimal("5e-8"), Decimal(0), None]
        return self.choices([typical_amount, *edge_cases], [16, 2, 1, 1, 1])[0]

    def account(self) -> int:
        return HOT_ACCOUNT if self.random() < 0.35 else self.choice(ACCOUNTS)

    def row(self, table: Table) -> dict:
        start = self.day()
        end = self.choices(
            [start + timedelta(days=self.randrange(-3, 25)), date.max], [12, 1]
        )[0]
        if table != tables.ACCOUNTS and self.random() < 0.15:
            end = None
        if table == tables.CHART:
            start -= timedelta(days=self.choice([0, 60]))
        prefix = self.choice(PREFIXES)
        debit = self.amount()
        values = {
            "oper_date": start,
            "on_date": self.choice([start, start, date(2017, 12, 31)]),
            "data_actual_date": start,
            "start_date": start,
            "data_actual_end_date": end,
            "end_date": end,
            "account_rk": self.account(),
            "debet_account_rk": self.choices(
                [self.account(), *UNKNOWN_ACCOUNTS], [60, 1, 1]
            )[0],
            "credit_account_rk": self.choice(ACCOUNTS + UNKNOWN_ACCOUNTS),
            "debet_amount": debit,
            "credit_amount": self.choice([debit, debit, self.amount()]),
            "balance_out": self.amount(),
            "account_number": prefix + "0" * 15 if len(prefix) == 5 else prefix,
            "char_type": self.choices(
                ["А", "П", "A", " ", ";", '"'], [12, 12, 1, 1, 1, 1]
            )[0],
            "currency_rk": self.choice(
                CURRENCIES + [None] * (table == tables.SNAPSHOTS)
            ),
            "currency_code": self.choice(["810", "643", "840", "036", "RUB"]),
            "code_iso_char": self.choice(["RUB", "É$", None]),
            "code_iso_num": self.choice(["036", " 36", None]),
            "reduced_cource": self.choices(
                [Decimal(self.randrange(10**10)).scaleb(-8), Decimal("0.5"), None],
                [8, 1, 1],
            )[0],
            "ledger_account": self.choice([30102, 30109, 40702, 455]),
            "ledger_account_name": self.choice(['Счета; "прочие" ', None]),
            "chapter": self.choice(["А", "Б", None]),
            "section_number": self.choice([3, None]),
            "ledger1_account": self.choice([301, 407, None]),
            "characteristic": self.choice(["А", "П", None]),
            "is_loan": self.choice([0, 1, None]),
        }
        return {name: values.get(name) for name in table.columns}

    def postings(self) -> list[tuple]:
        rows = [tuple(self.row(tables.POSTINGS).values()) for _ in range(1500)]
        rows += [(self.day(), 3, HOT_ACCOUNT, 5, 6) for _ in range(100)]
        reversals = [
            (
                day + timedelta(days=self.randrange(9)),
                debit_account,
                credit_account,
                debit,
                credit,
            )
            for day, credit_account, debit_account, credit, debit in rows[-180:-30]
        ]
        large_postings = [
            (self.day(), self.randrange(9), self.randrange(9), 1, 10**7)
            for _ in range(90)
        ]
        rows += reversals + large_postings + [rows[-1]] * 100
        self.shuffle(rows)
        return rows

    def log(self) -> list[dict]:
        # Span New York's daylight saving time transition, when clocks skipped from 02:00 to 03:00.
        base_time = datetime(2018, 3, 10, 23)
        starts = [
            base_time + timedelta(minutes=15 * self.randrange(30)) for _ in range(200)
        ]
        durations = [
            timedelta(microseconds=n) for n in (5_000, -5_000, 4_999, 7_200_000_001)
        ]
        return [
            {
                "log_id": log_id,
                "affected_table_name": self.choice(
                    ["ds.hot", "ds.hot", "dm.other", None]
                ),
                "start_timestamp": start,
                "end_timestamp": self.choice(
                    [*(start + duration for duration in durations), None]
                ),
                "status": self.choice(["SUCCESS", "FAILED", "FAILED", "failed", None]),
                "error_message": self.choice([f"error\n{log_id}", None]),
            }
            for log_id, start in enumerate(starts, start=-3)
        ]

    def line(self, table: Table, dirty: bool) -> dict[str, str | None]:
        row = self.row(table)
        if table in self.stored and self.random() < 0.5:
            existing_row = self.choice(self.stored[table][:12])
            row |= {
                name: existing_row[name]
                for name in self.choice([table.key, table.columns])
            }
        return {
            f.name: self.text(row[f.name], f, table.date_layout, dirty)
            for f in table.fields
        }

    def text(
        self, value: object, field: Field, layout: DateLayout, dirty: bool
    ) -> str | None:
        if dirty and self.random() < 0.1:
            return self.choice([*INVALID_VALUES, "NA", None])
        if value is None:
            return self.choice(NULL_MARKERS)
        if field.type == DATE:
            day, month = (
                f"{n:0{self.choice([1, 2])}}" for n in (value.day, value.month)
            )
            year = str(value.year)
            return (
                layout.value.replace("yyyy", year).replace("M", month).replace("d", day)
            )
        if isinstance(field.type, DecimalType):
            return self.choice(["{:f}", " {:+f} ", "{:E}", "{:.8f}5"]).format(value)
        if field.name == "currency_code" and value.isdigit():
            return self.choice([value, f"{int(value)}.0", f"0{value}"])
        return str(value)

    def extract(self, table: Table) -> list[dict]:
        files = ["big.csv", "счета/ф 1.csv", "_hidden", "", "dirty.csv"]
        names = self.choices(files, [4, 1, 1, 1, 2], k=400)
        return [
            self.line(table, dirty=name == "dirty.csv")
            | {"line_no": line_no, "file_name": name, "received_on": self.day()}
            for line_no, name in zip(self.sample(range(-50, 1000), len(names)), names)
        ]

    def bundle(self, bundle: Table) -> list[tuple]:
        targets = [
            table for table, source in tables.BUNDLE_OF.items() if source == bundle
        ]
        files_per_table = 25 if bundle == tables.BRANCH_FILES else 3
        files = [(table.name, self.file(table)) for table in targets * files_per_table]
        files += [(targets[-1].name, content) for content in (b"", b"\xef\xbb\xbf\r\n")]
        files.append(("other_table", b"A\n1\n"))
        self.shuffle(files)
        return [(number, "same name.csv", *file) for number, file in enumerate(files)]

    def file(self, table: Table) -> bytes:
        header = [
            f.name
            for f in table.fields
            if self.random() < (0.99 if f.required else 0.7)
        ]
        self.shuffle(header)
        dirty = self.random() < 0.15
        lines = [self.line(table, dirty) for _ in range(self.randrange(12))]
        rows = [[self.choice([name, name.upper()]) for name in header]]
        rows += [[line[name] or "" for name in header] for line in lines]
        match self.randrange(20):
            case 0:
                rows[0].append(self.choice(["SOURCE", header[0], ""]))
            case 1:
                rows[-1].append("")
            case 2 | 3:
                rows[-1].pop()

        def format_csv_field(text: str) -> str:
            skip_quoting = not set(text) & set(';"') and self.random() < 0.9
            return text if skip_quoting else '"' + text.replace('"', '""') + '"'

        line_sep = self.choice(["\n", "\r\n", "\n\r\n"])
        text = self.choice(["", line_sep]) + line_sep.join(
            ";".join(map(format_csv_field, row)) for row in rows
        )
        encoding = self.choice(["utf-8", "utf-8", "utf-8-sig", "cp1251"])
        return (text + self.choice(["", line_sep])).encode(encoding, "replace")
