"""Reports on unique flights: how their rows travel between tasks."""

import datetime as dt

import pytest

from tarmac import schemas
from tarmac.plans import analytics, cleaning, deliveries
from tests.helpers import plan_text

# Two flights that connect at BBB, one of them delivered twice; made up for the test.
FIRST = {"CRSDepTime": 800, "CRSArrTime": 900, "Origin": "AAA", "Dest": "BBB", "FlightNum": 1, "ArrDelay": 50}
SECOND = {"CRSDepTime": 1000, "CRSArrTime": 1100, "Origin": "BBB", "Dest": "CCC", "FlightNum": 2, "ArrDelay": 0}


@pytest.fixture()
def raw(spark):
    common = {"Year": 2024, "Month": 4, "DayofMonth": 1, "UniqueCarrier": "XX", "Cancelled": 0, "Diverted": 0}
    rows = [common | flight | {"dw_load_date": dt.date(2024, 4, 2)} for flight in (FIRST, FIRST, SECOND)]
    fields = schemas.FLIGHTS_RAW.fieldNames()
    return spark.createDataFrame([tuple(row.get(c) for c in fields) for row in rows], schemas.FLIGHTS_RAW)


def grouped_before_dealt(df) -> bool:
    """Whether rows are grouped in the tasks that read them, below the lowest exchange."""
    tree = plan_text(df).split("\n\n\n")[0]
    return "Aggregate" in tree[tree.rindex("Exchange") :]


def test_flights_are_dealt_over_tasks_before_they_are_grouped(raw):
    unique = deliveries.unique_flights(cleaning.clean_flights(raw, with_row_id=False))
    assert sorted((r.FlightNum, r.deliveries) for r in unique.collect()) == [(1, 2), (2, 1)]
    assert not grouped_before_dealt(unique)


def test_flying_days_fill_up_from_flights_dealt_before_grouping(raw):
    filled = deliveries.flight_day_completeness(deliveries.unique_flights(cleaning.clean_flights(raw, with_row_id=False)))
    assert [(r.new_flights, r.complete_share) for r in filled.collect()] == [(2, 1.0)]
    assert not grouped_before_dealt(filled)


def test_raw_repeats_are_dealt_over_tasks_before_they_are_grouped(raw):
    report = analytics.flight_repeat_report(raw)
    assert [tuple(r) for r in report.collect()] == [(dt.date(2024, 4, 2), 3, 2, 1)]
    assert not grouped_before_dealt(report)


def test_both_ends_of_connections_share_one_shuffle_of_the_flights(raw):
    missed = deliveries.missed_connections(deliveries.unique_flights(cleaning.clean_flights(raw, with_row_id=False)))
    assert [tuple(r) for r in missed.collect()] == [("XX", "BBB", 1, 0, 0, 1)]
    assert "ReusedExchange" in plan_text(missed)
