import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import changes
from tarmac.plans import city
from tests.helpers import assert_same_rows, spark_rows

CASES = [
    (city.run_scd2_city, city.SCD2_CITY_SQL),
    (city.run_city_change_classes, city.CITY_CHANGE_CLASSES_SQL),
    (city.run_city_upsert, city.CITY_UPSERT_SQL),
    (city.run_city_change_sets, city.CITY_CHANGE_SETS_SQL),
    (city.run_city_version_timeline, city.CITY_VERSION_TIMELINE_SQL),
    (city.run_new_city_keys, city.NEW_CITY_KEYS_SQL),
    (city.run_city_as_of, city.CITY_AS_OF_SQL),
    (city.run_city_load_validation, city.CITY_LOAD_VALIDATION_SQL),
]

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 8), dt.date(2024, 3, 15)
HISTORY_SCHEMA = schemas.CITY_BRONZE_DDL + ", is_active int, dw_load_date date"


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_city_reports_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    assert_same_rows(job(spark, path), con, sql)


def _loads(spark, rows):
    return spark.createDataFrame(rows, schemas.CITY_RAW_DDL)


def _three_days(spark):
    def row(i, pop, day):
        return (i, f"c{i}", "AAA", "d", pop, day)

    rows = [
        row(1, 100, D1), row(2, 200, D1), row(3, 300, D1), row(4, 400, D1),
        row(1, 100, D2), row(2, 250, D2), row(3, None, D2), row(5, 500, D2), row(5, 500, D2),
        row(1, 100, D3), row(2, 200, D3), row(3, None, D3), row(5, 500, D3),
    ]
    return _loads(spark, rows)


def test_scd2_edge_cases(spark):
    got = [(r["id"], r["population"], r["is_active"], r["dw_load_date"]) for r in city.scd2_city(_three_days(spark)).collect()]
    assert sorted(got, key=repr) == sorted(
        [
            (1, 100, 1, D1),
            (2, 200, 0, D1),
            (2, 250, 0, D2),
            (2, 200, 1, D3),
            (3, 300, 0, D1),
            (3, None, 1, D2),
            (4, 400, 1, D1),
            (5, 500, 1, D2),
        ],
        key=repr,
    )


def test_change_classes_edge_cases(spark):
    got = {(r["id"], r["dw_load_date"]): (r["change"], list(r["changed_columns"])) for r in city.city_change_classes(_three_days(spark)).collect()}
    assert got[(1, D2)] == ("unchanged", [])
    assert got[(2, D2)] == ("changed", ["population"])
    assert got[(3, D2)] == ("changed", ["population"])
    assert got[(5, D2)] == ("new", [])
    assert got[(2, D3)] == ("changed", ["population"])


def test_conflicting_load_is_rejected(spark):
    bad = _loads(spark, [(1, "a", "AAA", "d", 1, D1), (1, "b", "AAA", "d", 1, D1)])
    with pytest.raises(Exception, match="different rows"):
        city.scd2_city(bad).collect()
    with pytest.raises(Exception, match="different rows"):
        city.city_upsert(bad).collect()


def test_null_key_is_rejected(spark):
    bad = _loads(spark, [(None, "a", "AAA", "d", 1, D1)])
    with pytest.raises(Exception, match="NULL key"):
        city.scd2_city(bad).collect()


def _apply_loads_one_by_one(spark, loads):
    """Applies each load with the incremental operators, as the daily job does."""
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    current = spark.createDataFrame([], schemas.CITY_BRONZE_DDL + ", created_on date, updated_on date")
    days = [r[0] for r in loads.select("dw_load_date").distinct().orderBy("dw_load_date").collect()]
    for day in days:
        batch = loads.where(F.col("dw_load_date") == day)
        active = history.where(F.col("is_active") == 1)
        found = changes.detect_changes(active, batch, city.KEYS, city.TRACKED)
        change_set = found.where(F.col("change") != "unchanged").select(*city.KEYS, *city.TRACKED)
        history = changes.scd2_merge(history, change_set, city.KEYS, city.TRACKED, day).checkpoint()
        current = changes.upsert(current, batch, city.KEYS, city.TRACKED, day).checkpoint()
    return history, current


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_bulk_history_equals_load_by_load(spark, request, folder):
    loads = city.city_loads(spark, request.getfixturevalue(folder))
    history, current = _apply_loads_one_by_one(spark, loads)
    cols = ["id", *city.TRACKED, "is_active", "dw_load_date"]
    assert sorted(spark_rows(history, cols), key=repr) == sorted(spark_rows(city.scd2_city(loads), cols), key=repr)
    ucols = ["id", *city.TRACKED, "created_on", "updated_on"]
    assert sorted(spark_rows(current, ucols), key=repr) == sorted(spark_rows(city.city_upsert(loads), ucols), key=repr)


def test_history_laws(spark, sf001):
    loads = city.city_loads(spark, sf001)
    history = city.scd2_city(loads)
    assert history.groupBy("id").agg(F.sum("is_active").alias("a")).where("a <> 1").count() == 0
    replayed = loads.unionByName(loads.where(F.col("dw_load_date") == F.lit(dt.date(2024, 5, 24))))
    assert sorted(spark_rows(city.scd2_city(replayed)), key=repr) == sorted(spark_rows(history), key=repr)


def test_new_rows_are_keys_the_target_lacks(spark):
    target = _loads(spark, [(1, "a", "AAA", "d", 5, D1), (2, "b", "AAA", "d", 6, D1)])
    batch = _loads(spark, [(2, "b", "AAA", "d", 7, D2), (3, "c", "AAA", None, 8, D2), (3, "c", "AAA", None, 8, D2)])
    got = sorted(r["id"] for r in changes.new_rows(batch, target, city.KEYS).collect())
    assert got == [3, 3]


def test_upsert_keeps_update_to_null(spark):
    target = spark.createDataFrame([(1, "a", "AAA", "d", 5, D1, D1)], schemas.CITY_BRONZE_DDL + ", created_on date, updated_on date")
    batch = _loads(spark, [(1, "a", "AAA", None, 5, D2), (2, "b", "BBB", "e", 6, D2)])
    got = {r["id"]: r for r in changes.upsert(target, batch, city.KEYS, city.TRACKED, D2).collect()}
    assert got[1]["district"] is None and got[1]["created_on"] == D1 and got[1]["updated_on"] == D2
    assert got[2]["created_on"] == D2
