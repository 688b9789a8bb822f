import pytest
from pyspark.sql import functions as F

from tarmac.plans import analytics, deliveries, star
from tests.helpers import assert_same_rows, plan_text

CASES = [
    (analytics.run_carrier_daily_performance, analytics.CARRIER_DAILY_PERFORMANCE_SQL),
    (analytics.run_route_delay_summary, analytics.ROUTE_DELAY_SUMMARY_SQL),
    (analytics.run_top_delayed_routes, analytics.TOP_DELAYED_ROUTES_SQL),
    (analytics.run_delay_cause_by_month, analytics.DELAY_CAUSE_BY_MONTH_SQL),
    (analytics.run_cancellations_by_reason, analytics.CANCELLATIONS_BY_REASON_SQL),
    (analytics.run_departures_by_hour, analytics.DEPARTURES_BY_HOUR_SQL),
    (analytics.run_aircraft_daily_utilization, analytics.AIRCRAFT_DAILY_UTILIZATION_SQL),
    (analytics.run_aircraft_rotations, analytics.AIRCRAFT_ROTATIONS_SQL),
    (analytics.run_overnight_legs, analytics.OVERNIGHT_LEGS_SQL),
    (analytics.run_aircraft_chain_breaks, analytics.AIRCRAFT_CHAIN_BREAKS_SQL),
    (analytics.run_aircraft_delay_chains, analytics.AIRCRAFT_DELAY_CHAINS_SQL),
    (analytics.run_airport_traffic_report, analytics.AIRPORT_TRAFFIC_REPORT_SQL),
    (deliveries.run_unique_flights, deliveries.UNIQUE_FLIGHTS_SQL),
    (deliveries.run_flight_day_completeness, deliveries.FLIGHT_DAY_COMPLETENESS_SQL),
    (deliveries.run_missed_connections, deliveries.MISSED_CONNECTIONS_SQL),
    (star.run_gold_star_schema, star.GOLD_STAR_SCHEMA_SQL),
    (analytics.run_delay_by_aircraft_type, analytics.DELAY_BY_AIRCRAFT_TYPE_SQL),
    (analytics.run_carrier_share_by_airport, analytics.CARRIER_SHARE_BY_AIRPORT_SQL),
    (analytics.run_daily_on_time_rate, analytics.DAILY_ON_TIME_RATE_SQL),
    (analytics.run_airline_name_volume, analytics.AIRLINE_NAME_VOLUME_SQL),
    (analytics.run_weekday_delay_profile, analytics.WEEKDAY_DELAY_PROFILE_SQL),
    (analytics.run_gold_reconciliation, analytics.GOLD_RECONCILIATION_SQL),
    (analytics.run_flight_value_checks, analytics.FLIGHT_VALUE_CHECKS_SQL),
    (analytics.run_flight_repeat_report, analytics.FLIGHT_REPEAT_REPORT_SQL),
    (analytics.run_flight_row_count, analytics.FLIGHT_ROW_COUNT_SQL),
    (analytics.run_lookup_miss_report, analytics.LOOKUP_MISS_REPORT_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    assert_same_rows(job(spark, path), con, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_tails_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    exact = dict(
        (r[0], (r[1], r[2]))
        for r in con.sql(
            "SELECT UniqueCarrier, count(DISTINCT TailNum), count(*) FROM flight_legs WHERE TailNum IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = analytics.run_approx_distinct_tails(spark, path).collect()
    assert {r["UniqueCarrier"] for r in got} == set(exact)
    for r in got:
        distinct, legs = exact[r["UniqueCarrier"]]
        assert r["legs"] == legs
        assert abs(r["tails"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck_sf001" if folder == "sf001" else "duck_odd")
    values = {}
    for carrier, delay in con.sql("SELECT UniqueCarrier, ArrDelay FROM flight_legs WHERE ArrDelay IS NOT NULL").fetchall():
        values.setdefault(carrier, []).append(delay)
    got = analytics.run_approx_delay_quantiles(spark, path).collect()
    assert {r["UniqueCarrier"] for r in got} == set(values)
    for r in got:
        sample = sorted(values[r["UniqueCarrier"]])
        n = len(sample)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            ranks = [i + 1 for i, x in enumerate(sample) if x == v]
            assert ranks, f"{name}={v} is not a delay of {r['UniqueCarrier']}"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_reports_aggregate_before_joining(spark, sf001):
    plan = plan_text(analytics.run_airline_name_volume(spark, sf001))
    assert "partial_count" in plan
    assert "SortMergeJoin" not in plan


def test_rotations_window_sees_distinct_departures_only(spark, sf001):
    df = analytics.run_aircraft_rotations(spark, sf001)
    flights = analytics.cleaning.report_flights(spark, sf001)
    flown = flights.where(
        (F.col("Cancelled") == 0) & F.col("TailNum").isNotNull() & F.col("DepTime").isNotNull() & F.col("ArrTime").isNotNull()
    )
    assert df.count() == flown.count()
