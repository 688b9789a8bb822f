import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators import quality
from tarmac.plans import history
from tests.helpers import assert_same_rows

CASES = [
    (history.run_latest_load, history.LATEST_LOAD_SQL),
    (history.run_volume_check, history.VOLUME_CHECK_SQL),
    (history.run_history_write_gaps, history.HISTORY_WRITE_GAPS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_checks_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    assert_same_rows(job(spark, path), con, sql)


def _loop_gate(counts, limit=10.0):
    baseline, out = None, []
    for day, n in counts:
        if baseline is None:
            ok, pct = True, None
        elif baseline == 0:
            ok, pct = n == 0, None
        else:
            pct = (n - baseline) * 100.0 / baseline
            ok = pct <= limit
        out.append((day, n, baseline, None if pct is None else round(pct, 6), "ACCEPTED" if ok else "REJECTED"))
        if ok:
            baseline = n
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flights_gate_matches_sequential_loop(spark, request, folder):
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    counts = con.sql("SELECT dw_load_date, count(*) FROM flight_legs GROUP BY 1 ORDER BY 1").fetchall()
    want = _loop_gate(counts)
    got = history.run_flights_volume_gate(spark, request.getfixturevalue(folder)).orderBy("dw_load_date").collect()
    got = [
        (r["dw_load_date"], r["row_count"], r["previous_count"], None if r["change_pct"] is None else round(r["change_pct"], 6), r["status"])
        for r in got
    ]
    assert got == want
    assert any(s == "REJECTED" for *_, s in got)


def test_gate_boundaries(spark):
    d = [dt.date(2024, 3, i) for i in range(1, 8)]
    rows = [("t", d[0], 100), ("t", d[1], 110), ("t", d[2], 122), ("t", d[3], 55), ("t", d[4], 200), ("t", d[5], 60), ("z", d[0], 0), ("z", d[1], 0), ("z", d[2], 5)]
    counts = spark.createDataFrame(rows, "table_name string, dw_load_date date, row_count long")
    got = {(r["table_name"], r["dw_load_date"]): (r["previous_count"], r["status"]) for r in quality.gate_loads(counts, ["table_name"], "dw_load_date").collect()}
    assert got[("t", d[0])] == (None, "ACCEPTED")
    assert got[("t", d[1])] == (100, "ACCEPTED")
    assert got[("t", d[2])] == (110, "REJECTED")
    assert got[("t", d[3])] == (110, "ACCEPTED")
    assert got[("t", d[4])] == (55, "REJECTED")
    assert got[("t", d[5])] == (55, "ACCEPTED")
    assert got[("z", d[1])] == (0, "ACCEPTED")
    assert got[("z", d[2])] == (0, "REJECTED")
    drop = quality.gate_loads(counts.where("table_name = 't'"), ["table_name"], "dw_load_date", max_drop_pct=10.0)
    assert {r["dw_load_date"]: r["status"] for r in drop.collect()}[d[3]] == "REJECTED"


def test_volume_check_cases(spark):
    ts = dt.datetime(2024, 3, 1, 12, 0)
    rows = [
        ("t", 0, ts, "CREATE TABLE", {}),
        ("t", 1, ts, "WRITE", {"numOutputRows": "100"}),
        ("t", 2, ts, "OPTIMIZE", {}),
        ("t", 3, ts, "WRITE", {"numOutputRows": "110"}),
        ("t", 4, ts, "WRITE", {"numOutputRows": "122"}),
        ("t", 5, ts, "WRITE", {}),
        ("z", 1, ts, "WRITE", {"numOutputRows": "0"}),
        ("z", 2, ts, "WRITE", {"numOutputRows": "5"}),
    ]
    df = spark.createDataFrame(rows, "table_name string, version long, commit_ts timestamp, operation string, operation_metrics map<string,string>")
    got = {(r["table_name"], r["version"]): (r["previous_count"], r["passed"]) for r in quality.volume_check(df).collect()}
    assert got[("t", 1)] == (None, True)
    assert got[("t", 3)] == (100, True)
    assert got[("t", 4)] == (110, False)
    assert got[("t", 5)] == (122, None)
    assert got[("z", 2)] == (0, False)


def test_enforce_names_percentage(spark):
    verdicts = spark.createDataFrame([(dt.date(2024, 3, 2), 111, 100, 11.0, "REJECTED")], "d date, row_count long, previous_count long, change_pct double, status string")
    with pytest.raises(quality.VolumeCheckError, match="11.00%"):
        quality.enforce(verdicts)
    quality.enforce(verdicts.where(F.lit(False)))
