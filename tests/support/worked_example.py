"""Example ledger with four accounts, four postings and hand-calculated expected results."""

ACCOUNTS = [
    ("2018-01-01", "2018-01-31", 1, "30102810000000000001", "А", 34, "643"),
    ("2018-01-01", "2018-01-31", 2, "30102840000000000002", "А", 35, "840"),
    ("2018-01-01", "2018-01-31", 3, "30109810000000000003", "П", 34, "810"),
    ("2018-01-01", "2018-01-31", 4, "99999978000000000004", "А", 44, "978"),
]
SNAPSHOTS = [
    ("2017-12-31", 1, 34, 1000),
    ("2017-12-31", 2, 35, 10),
    ("2017-12-31", 3, 34, 500),
]
POSTINGS = [
    ("2018-01-01", 3, 1, 100, 100),
    ("2018-01-02", 1, 2, 120, 2),
    ("2018-01-31", 1, 3, 30, 30),
    ("2018-01-31", 3, 4, 7, 7),
]
RATES = [
    ("2017-12-01", "2018-01-01", 35, 50, "840"),
    ("2018-01-02", "2018-01-31", 35, 60, "840"),
]
CURRENCIES = [
    (34, "2008-01-01", None, "643", "RUB"),
    (35, "2008-01-01", None, "840", "USD"),
]
CHART = [
    {"chapter": "А", "ledger_account": account_number, "start_date": "2008-01-01"}
    for account_number in (30102, 30109)
]
TABLES = {
    "accounts": ACCOUNTS,
    "snapshots": SNAPSHOTS,
    "postings": POSTINGS,
    "rates": RATES,
    "currencies": CURRENCIES,
    "chart": CHART,
}

_JANUARY = ("2018-01-01", "2018-01-31")
FORM = [
    (
        *_JANUARY,
        "А",
        "30102",
        "А",
        1000,
        500,
        1500,
        100,
        120,
        220,
        150,
        0,
        150,
        950,
        720,
        1670,
    ),
    (*_JANUARY, "А", "30109", "П", 500, 0, 500, 30, 0, 30, 107, 0, 107, 577, 0, 577),
    (*_JANUARY, None, None, "А", 0, 0, 0, 0, 7, 7, 0, 0, 0, 0, 7, 7),
]
FORM_AS_WRITTEN = [
    (*_JANUARY, "А", "30102", "А", 9000, 1500, 10500, 15000, 360, 15360)
    + (27000, 0, 27000, -8280, -2760, -11040),
    (
        *_JANUARY,
        "А",
        "30109",
        "П",
        3000,
        0,
        3000,
        5400,
        0,
        5400,
        16260,
        0,
        16260,
        -5520,
        0,
        -5520,
    ),
    (*_JANUARY, None, None, "А", 0, 0, 0, 0, 420, 420, 0, 0, 0, 0, 0, 0),
]
