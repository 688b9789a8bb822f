import datetime as dt

from tarmac import schemas
from tarmac.plans import cleaning, daily, reporting, restatement
from tarmac.sources import parts

D = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(4)]


def test_a_late_lookup_drop_corrects_only_the_days_it_concerns(spark, tmp_dir):
    """Made-up flights of four days; the carrier drop of the second day comes after all were stored."""
    gold = f"{tmp_dir}/gold"
    rows = [(2024, 3, d.day, 1, 900, 900, 1000, 1000, c, i, "N1", *[None] * 5, "AAA", "BBB", 9, 1, 1, 0, None, 0, *[None] * 5, d) for d in D for i, c in enumerate(("AA", "BB"))]
    flights = cleaning.clean_flights(spark.createDataFrame(rows, schemas.FLIGHTS_RAW))
    carriers = [("AA", "Alpha", D[0]), ("BB", "Beta", D[0]), ("AA", "Alpha Air", D[1]), ("AA", "Alpha", D[3])]
    drops = spark.createDataFrame(carriers, schemas.CODES_RAW_DDL)
    planes = cleaning.clean_planes(spark.createDataFrame([("N1", *[None] * 8, D[0])], schemas.PLANES_RAW_DDL))
    early = drops.where(f"dw_load_date <> '{D[1]}'")
    daily.add_gold_days(flights, reporting.carrier_versions(early), reporting.plane_versions(planes), gold, "gold.test_restated")
    before = parts.part_folders(spark, gold)

    report = restatement.restate_gold_days(drops, planes, gold, "gold.test_restated")
    assert sorted(map(tuple, report.collect())) == [(D[1], 2, 1, 0, 1), (D[2], 2, 1, 0, 1)]
    after = parts.part_folders(spark, gold)
    assert {part for part in after if after[part] != before[part]} == {f"dw_load_date={D[1]}", f"dw_load_date={D[2]}"}
    names = {(r["dw_load_date"], r["UniqueCarrier"]): r["Airline_Name"] for r in spark.table("gold.test_restated").collect()}
    assert [names[d, "AA"] for d in D] == ["Alpha", "Alpha Air", "Alpha Air", "Alpha"]
    assert all(names[d, "BB"] == "Beta" for d in D) and len(names) == 8
    assert restatement.restate_gold_days(drops, planes, gold, "gold.test_restated").count() == 0
    assert parts.part_folders(spark, gold) == after
