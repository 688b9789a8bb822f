import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import hhmm_to_timestamp
from tarmac.plans import city

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
DAY = dt.date(2024, 2, 28)


def _clock_reference(v):
    if v is None or not (0 <= v <= 2400) or v % 100 >= 60:
        return None
    return dt.datetime.combine(DAY, dt.time()) + dt.timedelta(hours=v // 100, minutes=v % 100)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-200, max_value=3000)), min_size=1, max_size=60))
def test_clock_conversion_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int").select("v", hhmm_to_timestamp(F.lit(DAY), "v").alias("ts"))
    assert [r["ts"] for r in df.collect()] == [_clock_reference(v) for v in values]


ROW = st.tuples(
    st.integers(min_value=1, max_value=5),
    st.sampled_from(["a", "b", "A", "a ", None]),
    st.sampled_from([10, 20, None]),
)


def _simulate(loads):
    """Applies loads in date order to an empty history, one row at a time."""
    history, current = [], {}
    for day in sorted(loads):
        for key, values in sorted(loads[day].items()):
            active = next((h for h in history if h["id"] == key and h["is_active"] == 1), None)
            if active is None or (active["name"], active["population"]) != values:
                if active is not None:
                    active["is_active"] = 0
                history.append({"id": key, "name": values[0], "population": values[1], "is_active": 1, "day": day})
            created = current.get(key, (None, day))[1]
            current[key] = (values, created, day)
    versions = sorted(((h["id"], h["name"], h["population"], h["is_active"], h["day"]) for h in history), key=repr)
    state = sorted(((k, v[0][0], v[0][1], v[1], v[2]) for k, v in current.items()), key=repr)
    return versions, state


@SETTINGS
@given(st.lists(st.lists(ROW, min_size=0, max_size=6), min_size=1, max_size=4), st.integers(min_value=0, max_value=2))
def test_history_and_upsert_match_row_by_row_simulation(spark, batches, copies):
    loads, rows = {}, []
    for i, batch in enumerate(batches):
        day = dt.date(2024, 3, 1) + dt.timedelta(days=7 * i)
        seen = {}
        for key, name, population in batch:
            seen.setdefault(key, (name, population))
        if not seen:
            continue
        loads[day] = seen
        for key, (name, population) in seen.items():
            for _ in range(1 + copies):
                rows.append((key, name, "AAA", "d", population, day))
    if not rows:
        return
    df = spark.createDataFrame(rows, schemas.CITY_RAW_DDL)
    versions, state = _simulate(loads)
    history = city.scd2_city(df).collect()
    got_versions = sorted(((r["id"], r["name"], r["population"], r["is_active"], r["dw_load_date"]) for r in history), key=repr)
    assert got_versions == versions
    upserted = city.city_upsert(df).collect()
    got_state = sorted(((r["id"], r["name"], r["population"], r["created_on"], r["updated_on"]) for r in upserted), key=repr)
    assert got_state == state
