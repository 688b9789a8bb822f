import datetime as dt

import pytest

from tarmac.plans import lookups
from tests.helpers import assert_same_rows

CASES = [
    (lookups.run_carrier_duplicate_codes, lookups.CARRIER_DUPLICATE_CODES_SQL),
    (lookups.run_carrier_code_conflicts, lookups.CARRIER_CODE_CONFLICTS_SQL),
    (lookups.run_distinct_carriers, lookups.DISTINCT_CARRIERS_SQL),
    (lookups.run_carrier_renames, lookups.CARRIER_RENAMES_SQL),
    (lookups.run_plane_attribute_changes, lookups.PLANE_ATTRIBUTE_CHANGES_SQL),
    (lookups.run_plane_junk_rows, lookups.PLANE_JUNK_ROWS_SQL),
    (lookups.run_airport_description_quality, lookups.AIRPORT_DESCRIPTION_QUALITY_SQL),
    (lookups.run_airport_current, lookups.AIRPORT_CURRENT_SQL),
    (lookups.run_cancellation_current, lookups.CANCELLATION_CURRENT_SQL),
    (lookups.run_airline_directory, lookups.AIRLINE_DIRECTORY_SQL),
    (lookups.run_airline_code_match, lookups.AIRLINE_CODE_MATCH_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lookup_reports_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    assert_same_rows(job(spark, path), con, sql)


def test_carrier_renames_small_case(spark):
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 8), dt.date(2024, 3, 15)
    rows = [
        ("AA", "Old", d1), ("AA", "Old", d1), ("AA", "New", d2), ("AA", None, d3), ("AA", "New", d3),
        ("BB", "Same", d1), ("BB", "Same", d3),
    ]
    df = spark.createDataFrame(rows, "Code string, Description string, dw_load_date date")
    got = sorted((tuple(r) for r in lookups.carrier_renames(df).collect()), key=repr)
    assert got == sorted([("AA", d2, "New", "added"), ("AA", d2, "Old", "removed"), ("AA", d3, None, "added")], key=repr)


def test_plane_junk_reasons_take_first_match(spark):
    d = dt.date(2024, 3, 1)
    row = ("#Classification:", None, None, None, None, None, None, None, None, d)
    rows = [row, row, ("N1",) + (None,) * 8 + (d,), ("N1",) + (None,) * 8 + (d,), ("N1",) + (None,) * 8 + (d,),
            ("tailnum",) + (None,) * 8 + (d,), (None,) * 9 + (d,)]
    df = spark.createDataFrame(rows, "tailnum string, type string, manufacturer string, issue_date string, model string, "
                               "status string, aircraft_type string, engine_type string, year int, dw_load_date date")
    got = {r["reason"]: r["rows"] for r in lookups.plane_junk_rows(df).collect()}
    assert got == {"sentinel": 2, "repeat": 2, "header_line": 1, "null_tailnum": 1}
