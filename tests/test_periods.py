from datetime import date

import pytest

from ledgerloom import Period


@pytest.mark.parametrize(
    ("report_date", "start", "end"),
    [
        ("2018-02-01", "2018-01-01", "2018-01-31"),
        ("2018-01-01", "2017-12-01", "2017-12-31"),
        ("2018-03-31", "2018-02-28", "2018-03-30"),
        ("2020-03-30", "2020-02-29", "2020-03-29"),
    ],
)
def test_reporting_period_covers_month_before_report_date(report_date, start, end):
    period = Period.reported_on(date.fromisoformat(report_date))
    assert (period.start.isoformat(), period.end.isoformat()) == (start, end)


def test_months_and_chunks_cover_every_day_once():
    period = Period(date(2017, 12, 20), date(2019, 1, 3))
    for subperiods in (period.months(), period.chunks(15), period.chunks(1000)):
        assert [
            day for subperiod in subperiods for day in subperiod.days()
        ] == period.days()
    assert len(period.months()) == 14


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2018, 1, 2), date(2018, 1, 1))
