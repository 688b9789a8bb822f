import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.quality import VolumeCheckError
from tarmac.plans import daily
from tarmac.sources import catalog
from tarmac.sources.writers import read_audit
from tests.helpers import land, spark_rows

D = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(10)]
TABLES = list(daily.SILVER_TABLES.values()) + [daily.GOLD_TABLE]


# Flights, carriers and aircraft below are made up for the tests.
def _flight_rows(day, n, carrier="AA"):
    rows = []
    for i in range(n):
        rows.append(
            (day.year, day.month, day.day, 1, 900 + i % 50, 900, 1100, 1100, carrier, i, f"N{i % 7}")
            + (60, 60, 50, 5, 3, "AAA", "BBB", 300, 5, 10, 0, None, 0, None, None, None, None, None)
        )
    return rows


def _land_flights(spark, layout, day, n):
    df = spark.createDataFrame(_flight_rows(day, n), schemas.FLIGHTS_BRONZE)
    df.write.mode("overwrite").option("header", "true").csv(f"{layout.bronze('flights')}/dw_load_date={day.isoformat()}")


def _land_lookups(spark, layout, day):
    spark.createDataFrame([('"AA"', '"Alpha Air"')], schemas.CODES_BRONZE_DDL).write.mode("overwrite").parquet(
        f"{layout.bronze('carriers')}/dw_load_date={day.isoformat()}"
    )
    planes = [(f"N{i}", "Corp", "Maker", "01/01/2000", "M1", "Valid", "Fixed", "Jet", 2000) for i in range(7)]
    spark.createDataFrame(planes, schemas.PLANES_BRONZE_DDL).write.mode("overwrite").csv(
        f"{layout.bronze('planes')}/dw_load_date={day.isoformat()}"
    )


def test_multi_day_run_with_rejected_day_and_retry(spark, tmp_dir):
    layout = daily.Layout(os.path.join(tmp_dir, "lake"))
    _land_lookups(spark, layout, D[0])
    _land_flights(spark, layout, D[0], 100)
    daily.daily_load(spark, layout.root, D[0])
    assert spark.table("gold.reporting").count() == 100
    _land_flights(spark, layout, D[1], 110)
    daily.daily_load(spark, layout.root, D[1])
    assert spark.table("silver.flights").count() == 110
    _land_flights(spark, layout, D[2], 130)
    with pytest.raises(VolumeCheckError, match="18.18%"):
        daily.daily_load(spark, layout.root, D[2])
    assert spark.table("silver.flights").count() == 110
    assert spark.table("gold.reporting").where(F.col("dw_load_date") == F.lit(D[1])).count() == 110
    audit = read_audit(spark, layout.audit).where("table_name = 'flights'").orderBy("version").collect()
    assert [(r["operation"], r["row_count"]) for r in audit] == [("WRITE", 100), ("WRITE", 110), ("REJECTED", 130)]
    _land_flights(spark, layout, D[2], 115)
    daily.daily_load(spark, layout.root, D[2])
    assert spark.table("gold.reporting").count() == 115
    assert spark.table("gold.reporting").where(F.col("Airline_Name") == "Alpha Air").count() == 115


def test_unknown_layer_is_an_error(spark, tmp_dir):
    with pytest.raises(ValueError, match="unknown layer"):
        daily.daily_load(spark, tmp_dir, D[0], layer="reporting")


def test_empty_day_is_refused(spark, tmp_dir):
    layout = daily.Layout(os.path.join(tmp_dir, "lake"))
    with pytest.raises(daily.EmptyBatchError):
        daily.daily_load(spark, layout.root, D[0], layer="cleaning")


def _snapshot(spark):
    out = {}
    for name in TABLES:
        df = spark.table(name)
        cols = [c for c in df.columns if c != "stg_id"]
        out[name] = sorted(spark_rows(df, cols), key=repr)
    return out


def _audit_rows(spark, layout):
    rows = read_audit(spark, layout.audit).where("table_name = 'flights'").collect()
    return sorted((r["version"], r["operation"], r["dw_load_date"], r["row_count"]) for r in rows)


def test_catch_up_equals_day_by_day_runs(spark, sf0001, tmp_dir):
    stepwise = daily.Layout(os.path.join(tmp_dir, "stepwise"))
    land(spark, sf0001, stepwise.root)
    last = D[8]
    for day in D[:9]:
        try:
            daily.daily_load(spark, stepwise.root, day)
        except VolumeCheckError:
            pass
    expected, expected_audit = _snapshot(spark), _audit_rows(spark, stepwise)

    bulk = daily.Layout(os.path.join(tmp_dir, "bulk"))
    land(spark, sf0001, bulk.root)
    daily.catch_up(spark, bulk.root, through=last)
    assert _audit_rows(spark, bulk) == expected_audit
    got = _snapshot(spark)
    for name in TABLES:
        assert got[name] == expected[name], name

    rejected_last = ("REJECTED" in {op for _, op, day, _ in expected_audit if day == last})
    if rejected_last:
        with pytest.raises(VolumeCheckError):
            daily.daily_load(spark, bulk.root, last)
    else:
        daily.daily_load(spark, bulk.root, last)
    replayed = _snapshot(spark)
    for name in TABLES:
        assert replayed[name] == expected[name], name


def test_command_line_catch_up(spark, sf0001, tmp_dir, capsys):
    from tarmac.__main__ import main

    root = os.path.join(tmp_dir, "lake")
    land(spark, sf0001, root)
    assert main(["catch-up", "--root", root, "--through", D[4].isoformat()]) == 0
    assert "flights" in capsys.readouterr().out
    assert spark.table("gold.reporting").count() > 0
    with pytest.raises(ValueError, match="unknown layer"):
        main(["daily", "--root", root, "--date", D[5].isoformat(), "--layer", "publish"])


def _land_cities(spark, layout, day, rows):
    spark.createDataFrame(rows, schemas.CITY_BRONZE_DDL).write.mode("overwrite").parquet(
        f"{layout.bronze('cities')}/dw_load_date={day.isoformat()}"
    )


def test_late_and_repeated_drops_end_like_runs_in_date_order(spark, tmp_dir):
    layout = daily.Layout(os.path.join(tmp_dir, "lake"))
    # Made-up cities: the name changes with every load.
    for i in (0, 2):
        _land_lookups(spark, layout, D[i])
        _land_flights(spark, layout, D[i], 100)
        _land_cities(spark, layout, D[i], [(1, f"Name {i}", "AAA", "X", 5)])
    daily.catch_up(spark, layout.root)
    _land_cities(spark, layout, D[1], [(1, "Name 1", "AAA", "X", 5)])
    _land_lookups(spark, layout, D[1])
    daily.catch_up(spark, layout.root)
    expected = [("Name 0", 0), ("Name 1", 0), ("Name 2", 1)]

    def history():
        return sorted((r["name"], r["is_active"]) for r in spark.table("silver.city").collect())

    assert history() == expected
    assert spark.table("silver.carriers").select("dw_load_date").distinct().count() == 3
    daily.load_city(spark, layout, D[0])
    assert history() == expected


def test_a_day_sent_again_is_compared_with_an_earlier_day(spark, tmp_dir):
    layout = daily.Layout(os.path.join(tmp_dir, "lake"))
    _land_lookups(spark, layout, D[0])
    _land_flights(spark, layout, D[0], 100)
    daily.daily_load(spark, layout.root, D[0])
    _land_flights(spark, layout, D[1], 109)
    daily.daily_load(spark, layout.root, D[1])
    for n in (118, 128):
        _land_flights(spark, layout, D[1], n)
        with pytest.raises(VolumeCheckError):
            daily.daily_load(spark, layout.root, D[1])


def test_a_gold_day_sent_again_leaves_no_old_rows(spark, tmp_dir):
    layout = daily.Layout(os.path.join(tmp_dir, "lake"))
    _land_lookups(spark, layout, D[0])
    for day in D[:2]:
        _land_flights(spark, layout, day, 20)
        daily.daily_load(spark, layout.root, day, incremental_gold=True)
    assert spark.table("gold.reporting").count() == 40
    # The day comes again with fewer flights, all flown on another date.
    moved = spark.createDataFrame(_flight_rows(D[5], 15), schemas.FLIGHTS_BRONZE)
    moved.write.mode("overwrite").option("header", "true").csv(f"{layout.bronze('flights')}/dw_load_date={D[1].isoformat()}")
    daily.daily_load(spark, layout.root, D[1], incremental_gold=True)
    rows = spark.table("gold.reporting").groupBy("dw_load_date", "fly_date").count().collect()
    assert sorted(tuple(r) for r in rows) == [(D[0], D[0], 20), (D[1], D[5], 15)]


def test_an_empty_table_is_registered_and_takes_a_new_column(spark, tmp_dir):
    path = os.path.join(tmp_dir, "planes")
    columns = "tailnum string, dw_load_date date"
    none = spark.createDataFrame([], columns)
    none.write.partitionBy("dw_load_date").parquet(path)
    daily._publish(spark, "planes", path, none.schema)
    assert spark.table("silver.planes").count() == 0
    for day, more in ((D[0], None), (D[1], 1999)):
        rows = spark.createDataFrame([("N1", day)], columns)
        rows = rows if more is None else rows.withColumn("year", F.lit(more))
        rows.write.mode("append").partitionBy("dw_load_date").parquet(path)
        daily._publish(spark, "planes", path, rows.schema)
    got = spark.table("silver.planes").select("tailnum", "year", "dw_load_date").collect()
    assert sorted(map(tuple, got), key=lambda r: r[2]) == [("N1", None, D[0]), ("N1", 1999, D[1])]


def _land_airports(spark, layout, day, rows):
    folder = f"{layout.bronze('airports')}/dw_load_date={day.isoformat()}"
    spark.createDataFrame(rows, schemas.CODES_BRONZE_DDL).write.mode("overwrite").option("header", "true").csv(folder)


def test_late_days_and_empty_drops_lose_nothing(spark, tmp_dir):
    layout = daily.Layout(os.path.join(tmp_dir, "lake"))
    _land_lookups(spark, layout, D[0])
    for i, n in ((0, 100), (2, 109)):
        _land_flights(spark, layout, D[i], n)
        daily.daily_load(spark, layout.root, D[i])
    _land_flights(spark, layout, D[1], 105)
    daily.daily_load(spark, layout.root, D[1])

    def published():
        flights = spark.table("silver.flights").groupBy("dw_load_date").count().collect()
        gold = spark.table("gold.reporting").groupBy("dw_load_date").count().collect()
        return [tuple(r) for r in flights], [tuple(r) for r in gold]

    assert published() == ([(D[2], 109)], [(D[2], 109)])
    # The newest airport drop has no rows; the one before it must not be passed over.
    _land_airports(spark, layout, D[1], [("AAA", "Alpha, AL: Alpha Field")])
    _land_airports(spark, layout, D[2], [])
    daily.catch_up(spark, layout.root)
    assert [(r["Code"], r["dw_load_date"]) for r in spark.table("silver.airport").collect()] == [("AAA", D[1])]
    audit = read_audit(spark, layout.audit)
    assert audit.where("table_name = 'flights'").count() == 3 and published() == ([(D[2], 109)], [(D[2], 109)])
    # Nothing new has landed: another run leaves every file as it is.
    files = sorted(os.path.join(d, n) for d, _, names in os.walk(layout.root) for n in names)
    daily.catch_up(spark, layout.root)
    assert files == sorted(os.path.join(d, n) for d, _, names in os.walk(layout.root) for n in names)
    # The empty drop's rows come after all.
    _land_airports(spark, layout, D[2], [("BBB", "Beta, BE: Beta Field")])
    daily.catch_up(spark, layout.root)
    assert [r["Code"] for r in spark.table("silver.airport").collect()] == ["BBB"]
    kept = {(r["dataset"], r["dw_load_date"]): (r["status"], r["rows_kept"]) for r in daily.drop_report(spark, layout.root).collect()}
    assert kept["airports", D[1]] == ("ACCEPTED", 0) and kept["flights", D[2]] == ("ACCEPTED", 109)


def test_a_late_day_changes_later_verdicts():
    load = daily.FlightLoad
    known = {D[0]: load(100, "a", True, 1), D[3]: load(120, "d", False, 2), D[4]: load(105, "e", True, 3)}
    settled, changed, reasons = daily._judge(known, {D[1]: load(110, "b"), D[2]: load(200, "c")}, 10.0)
    assert {day: x.accepted for day, x in settled.items()} == {D[0]: True, D[1]: True, D[2]: False, D[3]: True, D[4]: True}
    assert [(day, x.accepted) for day, x in changed] == [(D[1], True), (D[2], False), (D[3], True)]
    assert list(reasons) == [D[2]]
    # A day sent again that is too large keeps its accepted load.
    settled, changed, reasons = daily._judge(known, {D[4]: load(900, "x")}, 10.0)
    assert settled[D[4]].path == "e" and [(x.path, x.accepted) for _, x in changed] == [("x", False)]


def test_a_table_keeps_its_name_while_it_changes(spark, tmp_dir):
    """Made-up rows: a name that moves to other files with one more column is never dropped."""
    catalog.create_layers(spark)
    old = spark.createDataFrame([(1, D[0]), (2, D[1])], "x int, dw_load_date date")
    old.write.partitionBy("dw_load_date").parquet(f"{tmp_dir}/old")
    catalog.register(spark, "silver.test_moving", f"{tmp_dir}/old", old.schema, ["dw_load_date"])
    created = spark.sql("DESCRIBE TABLE EXTENDED silver.test_moving").where("col_name = 'Created Time'").first()
    new = spark.createDataFrame([(3, "y", D[1]), (4, "z", None)], "x int, y string, dw_load_date date")
    new.write.partitionBy("dw_load_date").parquet(f"{tmp_dir}/new")
    table = catalog.register(spark, "silver.test_moving", f"{tmp_dir}/new", new.schema, ["dw_load_date"])
    assert sorted(map(tuple, table.collect())) == [(3, "y", D[1]), (4, "z", None)]
    assert created == spark.sql("DESCRIBE TABLE EXTENDED silver.test_moving").where("col_name = 'Created Time'").first()
