"""Operational reports over silver flights and the gold reporting table.

Each report aggregates the flights first and joins lookups afterwards, so the large side
is reduced map-side (partial aggregation) before anything is shuffled, and a join only ever
sees one row per group. Aggregations keyed on a hot value (a carrier holding a tenth of the
flights, a hub airport) stay cheap: every task ships at most one partial row per key.

Report functions take DataFrames; ``run_*`` functions read a raw table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import bad_hhmm, date_from_parts
from tarmac.operators.changes import new_rows
from tarmac.operators.dedupe import meet_equal_rows
from tarmac.operators.lookup import lookup
from tarmac.plans import cleaning, lookups, reporting
from tarmac.sources.readers import raw_table

ON_TIME_MINUTES = 15  # an arrival less than 15 minutes late is on time
DELAYED_DEPARTURE_MINUTES = 15  # a departure more than 15 minutes late counts as delayed
MIN_ROUTE_ARRIVALS = 50  # routes with fewer measured arrivals are left out of the delay ranking
TOP_ROUTES = 20


def _count_if(condition) -> F.Column:
    return F.count(F.when(condition, F.lit(1)))


def _sum_or_zero(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def carrier_daily_performance(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier and flight day: flights, cancellations, diversions, on-time arrivals, mean delay, name."""
    daily = (
        flights.where(F.col("fly_date").isNotNull())
        .groupBy("UniqueCarrier", "fly_date")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _count_if(F.col("Cancelled") == 1).alias("cancelled"),
            _count_if(F.col("Diverted") == 1).alias("diverted"),
            F.count("ArrDelay").alias("arrived"),
            _count_if(F.col("ArrDelay") < ON_TIME_MINUTES).alias("on_time"),
            F.avg("ArrDelay").alias("avg_arr_delay"),
        )
    )
    named = lookup(daily, reporting.latest_carriers(carriers), "UniqueCarrier", "Code", {"Description": "Airline_Name"})
    return named.select(
        "UniqueCarrier", "fly_date", "Airline_Name", "flights", "cancelled", "diverted", "arrived", "on_time", "avg_arr_delay"
    )


def route_delay_summary(flights: DataFrame) -> DataFrame:
    """Per origin and destination: volume, cancellations, mean delays, worst arrival delay, distance."""
    return flights.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.max("ArrDelay").alias("max_arr_delay"),
        F.max("Distance").alias("distance"),
    )


def top_delayed_routes(flights: DataFrame, top: int = TOP_ROUTES, min_arrivals: int = MIN_ROUTE_ARRIVALS) -> DataFrame:
    """The ``top`` routes by mean arrival delay among routes with at least ``min_arrivals`` measured arrivals.

    The ranking is a top-k: each task keeps its best ``top`` routes and only those are merged.
    """
    routes = (
        flights.where(F.col("ArrDelay").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(F.count(F.lit(1)).alias("arrivals"), F.avg("ArrDelay").alias("avg_arr_delay"))
        .where(F.col("arrivals") >= min_arrivals)
    )
    order = [F.col("avg_arr_delay").desc(), F.col("Origin").asc(), F.col("Dest").asc()]
    best = routes.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "Origin", "Dest", "arrivals", "avg_arr_delay")


def delay_cause_by_month(flights: DataFrame) -> DataFrame:
    """Minutes of arrival delay per cause, per carrier and calendar month."""
    return (
        flights.where(F.col("fly_date").isNotNull())
        .withColumn("month", F.trunc("fly_date", "month"))
        .groupBy("UniqueCarrier", "month")
        .agg(
            F.count("CarrierDelay").alias("delayed_flights"),
            _sum_or_zero("CarrierDelay").alias("carrier_min"),
            _sum_or_zero("WeatherDelay").alias("weather_min"),
            _sum_or_zero("NASDelay").alias("nas_min"),
            _sum_or_zero("SecurityDelay").alias("security_min"),
            _sum_or_zero("LateAircraftDelay").alias("late_aircraft_min"),
        )
    )


def cancellations_by_reason(flights: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancelled flights per flight day and cancellation code, with the reason text."""
    daily = (
        flights.where((F.col("Cancelled") == 1) & F.col("fly_date").isNotNull())
        .groupBy("fly_date", "CancellationCode")
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )
    named = lookup(daily, reporting.latest_cancellations(cancellations), "CancellationCode", "Code", {"Description": "reason"})
    return named.select("fly_date", "CancellationCode", "reason", "cancelled")


def departures_by_hour(flights: DataFrame) -> DataFrame:
    """Departures and delayed departures per origin airport and hour of the actual departure."""
    return (
        flights.where(F.col("DepTime").isNotNull())
        .withColumn("hour", F.hour("DepTime").cast("int"))
        .groupBy("Origin", "hour")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            _count_if(F.col("DepDelay") > DELAYED_DEPARTURE_MINUTES).alias("delayed"),
        )
    )


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Legs flown, airborne minutes and miles per aircraft and flight day (flown legs only)."""
    return (
        flights.where((F.col("Cancelled") == 0) & F.col("fly_date").isNotNull() & F.col("TailNum").isNotNull())
        .groupBy("TailNum", "fly_date")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            _sum_or_zero("AirTime").alias("air_minutes"),
            F.sum("Distance").cast("long").alias("miles"),
        )
    )


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each flown leg with the aircraft's next departure, the ground time before it and chain breaks.

    The next leg is the aircraft's smallest departure time strictly after this one (the smallest
    origin among legs sharing it). Departure times are first reduced to distinct
    (aircraft, departure) pairs, so the per-aircraft window sorts at most one row per minute of
    the period, however many legs a placeholder tail number collects; the legs then pick up their
    successor by an equi-join on (aircraft, departure), which spreads a busy tail across tasks.
    """
    legs = flights.where(
        (F.col("Cancelled") == 0)
        & F.col("TailNum").isNotNull()
        & F.col("DepTime").isNotNull()
        & F.col("ArrTime").isNotNull()
    ).select("TailNum", "DepTime", "ArrTime", "Origin", "Dest")
    starts = legs.groupBy("TailNum", "DepTime").agg(F.min("Origin").alias("first_origin"))
    by_tail = Window.partitionBy("TailNum").orderBy("DepTime")
    successors = starts.select(
        "TailNum",
        "DepTime",
        F.lead("DepTime").over(by_tail).alias("next_dep"),
        F.lead("first_origin").over(by_tail).alias("next_origin"),
    )
    joined = legs.join(successors, ["TailNum", "DepTime"], "inner")
    return joined.select(
        "TailNum",
        "DepTime",
        "Origin",
        "Dest",
        "next_dep",
        "next_origin",
        F.timestamp_diff("MINUTE", F.col("ArrTime"), F.col("next_dep")).cast("long").alias("ground_minutes"),
        (F.col("next_origin") != F.col("Dest")).alias("breaks_chain"),
    )


def aircraft_chain_breaks(flights: DataFrame) -> DataFrame:
    """Per aircraft and departure day: flown legs, legs with a next leg, chain breaks and the shortest ground time.

    A chain break is a next departure from another airport than where the aircraft landed:
    a missing leg in the feed or a wrong tail number.
    """
    rotations = aircraft_rotations(flights).withColumn("dep_date", F.to_date("DepTime"))
    return rotations.groupBy("TailNum", "dep_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count("next_dep").alias("followed"),
        _count_if(F.col("breaks_chain")).alias("breaks"),
        F.min("ground_minutes").alias("min_ground_minutes"),
    )


def aircraft_delay_chains(flights: DataFrame) -> DataFrame:
    """Runs of two or more late legs that one aircraft flies in a row on a day, and the minutes passed on.

    Legs are first reduced to one per aircraft and departure minute, so repeats change nothing and a day's window
    holds at most one row per minute, however many legs a placeholder tail number collects. A late leg
    belongs to the run that began after the last leg in time.
    """
    legs = (
        flights.where(
            (F.col("Cancelled") == 0) & F.col("TailNum").isNotNull() & F.col("fly_date").isNotNull() & F.col("DepTime").isNotNull()
        )
        .groupBy("TailNum", "fly_date", "DepTime")
        .agg(F.max("ArrDelay").alias("delay"), F.max("LateAircraftDelay").alias("passed"))
        .withColumn("late", F.coalesce(F.col("delay") >= ON_TIME_MINUTES, F.lit(False)))
    )
    day = Window.partitionBy("TailNum", "fly_date").orderBy("DepTime")
    runs = legs.select(
        "*",
        F.sum(F.when(F.col("late"), 0).otherwise(1)).over(day).alias("run"),
        F.lag("late", 1, False).over(day).alias("follows"),
    )
    return (
        runs.where("late")
        .groupBy("TailNum", "fly_date", "run")
        .agg(
            F.min("DepTime").alias("first_dep"),
            F.max("DepTime").alias("last_dep"),
            F.count(F.lit(1)).alias("legs"),
            F.min_by("delay", "DepTime").alias("first_delay"),
            F.max_by("delay", "DepTime").alias("last_delay"),
            F.sum(F.when(F.col("follows"), F.coalesce("passed", F.lit(0))).otherwise(0)).alias("passed_on_minutes"),
        )
        .where("legs > 1")
        .drop("run")
    )


def airport_traffic_report(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and mean delays per airport, with its city, country and name.

    ``airports`` is the current airport lookup. Flights are first added up per route, so that only routes
    are counted at both ends. Airports without flights follow with counts of 0.
    """
    flown, landed = F.col("Cancelled") == 0, (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
    routes = flights.groupBy("Origin", "Dest").agg(
        _count_if(flown).alias("departures"),
        _count_if(F.col("Cancelled") == 1).alias("cancelled"),
        _count_if(landed).alias("arrivals"),
        _count_if(flown & (F.col("Diverted") == 1)).alias("diverted"),
        F.sum(F.when(flown, F.col("DepDelay"))).alias("dep_delay"),
        F.count(F.when(flown, F.col("DepDelay"))).alias("dep_measured"),
        F.sum(F.when(landed, F.col("ArrDelay"))).alias("arr_delay"),
        F.count(F.when(landed, F.col("ArrDelay"))).alias("arr_measured"),
    )
    outbound = ["departures", "cancelled", "dep_delay", "dep_measured"]
    inbound = ["arrivals", "diverted", "arr_delay", "arr_measured"]
    ends = F.array(
        *[
            F.struct(F.col(end).alias("airport"), *[F.when(F.lit(c in own), F.col(c)).alias(c) for c in outbound + inbound])
            for end, own in (("Origin", outbound), ("Dest", inbound))
        ]
    )
    traffic = routes.select(F.inline(ends)).groupBy("airport").agg(*[_sum_or_zero(c).alias(c) for c in outbound + inbound])
    known = airports.select(F.col("Code").alias("airport"), "City", "Country", "Airport_Name")
    named = lookup(traffic, known, "airport", "airport", ["City", "Country", "Airport_Name"])
    idle = new_rows(known, traffic, ["airport"]).select("*", *[F.lit(0).cast("long").alias(c) for c in outbound + inbound])
    return named.unionByName(idle).select(
        "airport",
        "City",
        "Country",
        "Airport_Name",
        "departures",
        "cancelled",
        "arrivals",
        "diverted",
        F.try_divide(F.col("dep_delay").cast("double"), F.col("dep_measured")).alias("avg_dep_delay"),
        F.try_divide(F.col("arr_delay").cast("double"), F.col("arr_measured")).alias("avg_arr_delay"),
    )


def overnight_legs(flights: DataFrame) -> DataFrame:
    """Legs per carrier and day with both clocks known, and those whose arrival clock precedes departure."""
    return (
        flights.where(F.col("DepTime").isNotNull() & F.col("ArrTime").isNotNull())
        .groupBy("UniqueCarrier", "fly_date")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            _count_if(F.col("ArrTime") < F.col("DepTime")).alias("overnight"),
        )
    )


def delay_by_aircraft_type(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Flights, cancellations, mean arrival delay and late-aircraft minutes per manufacturer and engine type.

    The report's aircraft attributes are a function of the tail number, so flights are first
    reduced to one row per tail; only those rows meet the aircraft dimension and are regrouped.
    """
    per_tail = flights.groupBy("TailNum").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("Cancelled") == 1).alias("cancelled"),
        F.sum("ArrDelay").alias("arr_delay_sum"),
        F.count("ArrDelay").alias("arr_delay_n"),
        F.sum("LateAircraftDelay").alias("late_sum"),
    )
    typed = lookup(per_tail, reporting.latest_planes(planes), "TailNum", "tailnum", ["manufacturer", "engine_type"])
    return typed.groupBy("manufacturer", "engine_type").agg(
        F.sum("flights").cast("long").alias("flights"),
        F.sum("cancelled").cast("long").alias("cancelled"),
        F.try_divide(F.sum("arr_delay_sum").cast("double"), F.sum("arr_delay_n")).alias("avg_arr_delay"),
        F.sum("late_sum").cast("long").alias("late_aircraft_min"),
    )


def carrier_share_by_airport(flights: DataFrame) -> DataFrame:
    """Each carrier's departures at each origin, its share of the origin's departures and its rank there."""
    counts = flights.groupBy("Origin", "UniqueCarrier").agg(F.count(F.lit(1)).alias("departures"))
    at_origin = Window.partitionBy("Origin")
    ranked = Window.partitionBy("Origin").orderBy(F.col("departures").desc(), F.col("UniqueCarrier").asc())
    return counts.select(
        "Origin",
        "UniqueCarrier",
        "departures",
        (F.col("departures") / F.sum("departures").over(at_origin)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def daily_on_time_rate(flights: DataFrame) -> DataFrame:
    """Network-wide on-time arrival rate and cancellation rate per flight day."""
    daily = (
        flights.where(F.col("fly_date").isNotNull())
        .groupBy("fly_date")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _count_if(F.col("ArrDelay") < ON_TIME_MINUTES).alias("on_time"),
            F.count("ArrDelay").alias("arrived"),
            _count_if(F.col("Cancelled") == 1).alias("cancelled"),
        )
    )
    return daily.select(
        "fly_date",
        "flights",
        F.try_divide(F.col("on_time").cast("double"), F.col("arrived")).alias("on_time_rate"),
        (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
    )


def airline_name_volume(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Reporting-table flights per resolved airline name (NULL for unresolved codes), with their span.

    The name is a function of the carrier code, so flights are reduced per code first.
    """
    per_code = flights.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("fly_date").alias("first_day"),
        F.max("fly_date").alias("last_day"),
    )
    named = lookup(per_code, reporting.latest_carriers(carriers), "UniqueCarrier", "Code", {"Description": "Airline_Name"})
    return named.groupBy("Airline_Name").agg(
        F.sum("flights").cast("long").alias("flights"),
        F.count_distinct("UniqueCarrier").alias("carriers"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def weekday_delay_profile(flights: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per carrier and ISO weekday of the flight date (1 is Monday)."""
    return (
        flights.where(F.col("fly_date").isNotNull())
        .withColumn("weekday", (F.weekday("fly_date") + 1).cast("int"))
        .groupBy("UniqueCarrier", "weekday")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("DepDelay").alias("avg_dep_delay"),
            F.avg("ArrDelay").alias("avg_arr_delay"),
        )
    )


def gold_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver and gold row counts per (load day, flight day) partition, and gold rows missing enrichment."""
    keys = [schemas.LOAD_DATE, "fly_date"]
    s = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("gold_rows"),
        _count_if(F.col("Airline_Name").isNull()).alias("no_airline"),
        _count_if(F.col("manufacturer").isNull()).alias("no_aircraft"),
    )
    cond = s[keys[0]].eqNullSafe(g[keys[0]]) & s[keys[1]].eqNullSafe(g[keys[1]])
    joined = s.join(g, cond, "full")
    return joined.select(
        F.coalesce(s[keys[0]], g[keys[0]]).alias(keys[0]),
        F.coalesce(s[keys[1]], g[keys[1]]).alias(keys[1]),
        F.coalesce(F.col("silver_rows"), F.lit(0)).alias("silver_rows"),
        F.coalesce(F.col("gold_rows"), F.lit(0)).alias("gold_rows"),
        F.coalesce(F.col("no_airline"), F.lit(0)).alias("no_airline"),
        F.coalesce(F.col("no_aircraft"), F.lit(0)).alias("no_aircraft"),
    )


def flight_value_checks(raw: DataFrame) -> DataFrame:
    """Per load day: rows whose date or clocks cannot be converted, and late or future-dated rows."""
    fly_date = date_from_parts("Year", "Month", "DayofMonth")
    age = F.datediff(F.col(schemas.LOAD_DATE), fly_date)
    return raw.groupBy(schemas.LOAD_DATE).agg(
        _count_if(fly_date.isNull()).alias("bad_date"),
        _count_if(bad_hhmm("DepTime")).alias("bad_dep_clock"),
        _count_if(bad_hhmm("ArrTime")).alias("bad_arr_clock"),
        _count_if(F.col("DepTime").isNull()).alias("null_dep_clock"),
        _count_if(age > 1).alias("late_rows"),
        _count_if(age < 0).alias("future_rows"),
    )


def flight_repeat_report(raw: DataFrame) -> DataFrame:
    """Per load day: rows, distinct rows (all columns, NULL equal to NULL) and repeated rows."""
    copies = meet_equal_rows(raw, raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy(schemas.LOAD_DATE).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def lookup_miss_report(raw: DataFrame, carriers: DataFrame, planes: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per load day: flights whose carrier, tail number or cancellation code has no cleaned lookup row.

    Flights are first reduced to distinct (day, carrier, tail, code) combinations with counts;
    only those meet the three code lists.
    """
    combos = raw.groupBy(schemas.LOAD_DATE, "UniqueCarrier", "TailNum", "CancellationCode").agg(
        F.count(F.lit(1)).alias("n")
    )
    carrier_codes = carriers.where(F.col("Code").isNotNull()).select("Code").distinct().withColumn("carrier_known", F.lit(True))
    tails = planes.select("tailnum").distinct().withColumn("tail_known", F.lit(True))
    codes = cancellations.where(F.col("Code").isNotNull()).select("Code").distinct().withColumn("code_known", F.lit(True))
    flagged = lookup(combos, carrier_codes, "UniqueCarrier", "Code", ["carrier_known"])
    flagged = lookup(flagged, tails, "TailNum", "tailnum", ["tail_known"])
    flagged = lookup(flagged, codes, "CancellationCode", "Code", ["code_known"])

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0))).cast("long")

    return flagged.groupBy(schemas.LOAD_DATE).agg(
        F.sum("n").cast("long").alias("flights"),
        rows_where(F.col("carrier_known").isNull()).alias("unknown_carrier"),
        rows_where(F.col("TailNum").isNull()).alias("null_tail"),
        rows_where(F.col("TailNum").isNotNull() & F.col("tail_known").isNull()).alias("unknown_tail"),
        rows_where(F.col("CancellationCode").isNotNull() & F.col("code_known").isNull()).alias("unknown_cancellation"),
    )


def approx_distinct_tails(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct aircraft per carrier (HyperLogLog++), with the exact count of legs behind it.

    Each task keeps a fixed-size sketch per carrier, so the estimate costs one pass and a
    shuffle of sketches, however many tails a carrier flies.
    """
    return (
        raw.where(F.col("TailNum").isNotNull())
        .groupBy("UniqueCarrier")
        .agg(
            F.approx_count_distinct("TailNum", rsd=relative_error).alias("tails"),
            F.count(F.lit(1)).alias("legs"),
        )
    )


def approx_delay_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival delay per carrier, with the exact row count.

    ``percentile_approx`` keeps a bounded quantile summary per carrier and task; with the default
    accuracy the rank error is at most n / 10000, and every returned value is a real delay.
    """
    return (
        raw.where(F.col("ArrDelay").isNotNull())
        .groupBy("UniqueCarrier")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "UniqueCarrier",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


# Runs over a raw table folder.


def run_carrier_daily_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return carrier_daily_performance(cleaning.report_flights(spark, raw_dir), cleaning.silver_carriers(spark, raw_dir))


def run_route_delay_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return route_delay_summary(cleaning.report_flights(spark, raw_dir))


def run_top_delayed_routes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_delayed_routes(cleaning.report_flights(spark, raw_dir))


def run_delay_cause_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delay_cause_by_month(cleaning.report_flights(spark, raw_dir))


def run_cancellations_by_reason(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cancellations_by_reason(cleaning.report_flights(spark, raw_dir), cleaning.silver_cancellations(spark, raw_dir))


def run_departures_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return departures_by_hour(cleaning.report_flights(spark, raw_dir))


def run_aircraft_daily_utilization(spark: SparkSession, raw_dir: str) -> DataFrame:
    return aircraft_daily_utilization(cleaning.report_flights(spark, raw_dir))


def run_aircraft_rotations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return aircraft_rotations(cleaning.report_flights(spark, raw_dir))


def run_aircraft_chain_breaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return aircraft_chain_breaks(cleaning.report_flights(spark, raw_dir))


def run_aircraft_delay_chains(spark: SparkSession, raw_dir: str) -> DataFrame:
    return aircraft_delay_chains(cleaning.report_flights(spark, raw_dir))


def run_airport_traffic_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return airport_traffic_report(cleaning.report_flights(spark, raw_dir), lookups.run_airport_current(spark, raw_dir))


def run_overnight_legs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return overnight_legs(cleaning.report_flights(spark, raw_dir))


def run_delay_by_aircraft_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delay_by_aircraft_type(cleaning.report_flights(spark, raw_dir), cleaning.silver_planes(spark, raw_dir))


def run_carrier_share_by_airport(spark: SparkSession, raw_dir: str) -> DataFrame:
    return carrier_share_by_airport(cleaning.report_flights(spark, raw_dir))


def run_daily_on_time_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return daily_on_time_rate(cleaning.report_flights(spark, raw_dir))


def run_airline_name_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return airline_name_volume(cleaning.report_flights(spark, raw_dir), cleaning.silver_carriers(spark, raw_dir))


def run_weekday_delay_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return weekday_delay_profile(cleaning.report_flights(spark, raw_dir))


def run_gold_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold_reconciliation(cleaning.report_flights(spark, raw_dir), reporting.run_flight_report(spark, raw_dir))


def run_flight_value_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return flight_value_checks(raw_table(spark, raw_dir, "flight_legs"))


def run_flight_repeat_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return flight_repeat_report(raw_table(spark, raw_dir, "flight_legs"))


def run_flight_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of silver flights after a full load over every day."""
    return cleaning.report_flights(spark, raw_dir).agg(F.count(F.lit(1)).alias("row_count"))


def run_lookup_miss_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lookup_miss_report(
        raw_table(spark, raw_dir, "flight_legs"),
        cleaning.silver_carriers(spark, raw_dir),
        cleaning.silver_planes(spark, raw_dir),
        cleaning.silver_cancellations(spark, raw_dir),
    )


def run_approx_distinct_tails(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_distinct_tails(raw_table(spark, raw_dir, "flight_legs"))


def run_approx_delay_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_delay_quantiles(raw_table(spark, raw_dir, "flight_legs"))


# DuckDB SQL over the raw tables stating what each report returns; the tests compare the
# reports with it. The approximate reports have none: they are checked against exact counts.
_WITH_FLIGHTS = f"WITH clean_flights AS ({cleaning.CLEAN_FLIGHTS_WITHOUT_ROW_ID_SQL})\n"

CARRIER_DAILY_PERFORMANCE_SQL = _WITH_FLIGHTS + f"""
, names AS ({reporting.LATEST_CARRIERS_SQL})
SELECT f.UniqueCarrier, f.fly_date, any_value(n.Description) AS Airline_Name, count(*) AS flights,
       count(*) FILTER (WHERE f.Cancelled = 1) AS cancelled, count(*) FILTER (WHERE f.Diverted = 1) AS diverted,
       count(f.ArrDelay) AS arrived, count(*) FILTER (WHERE f.ArrDelay < 15) AS on_time,
       avg(f.ArrDelay) AS avg_arr_delay
FROM clean_flights f LEFT JOIN names n ON n.Code = f.UniqueCarrier
WHERE f.fly_date IS NOT NULL
GROUP BY f.UniqueCarrier, f.fly_date
"""

ROUTE_DELAY_SUMMARY_SQL = _WITH_FLIGHTS + """
SELECT Origin, Dest, count(*) AS flights, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay, max(ArrDelay) AS max_arr_delay,
       max(Distance) AS distance
FROM clean_flights
GROUP BY Origin, Dest
"""

TOP_DELAYED_ROUTES_SQL = _WITH_FLIGHTS + """
SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC, Origin, Dest) AS INTEGER) AS rank,
       Origin, Dest, arrivals, avg_arr_delay
FROM (
    SELECT Origin, Dest, count(*) AS arrivals, avg(ArrDelay) AS avg_arr_delay
    FROM clean_flights WHERE ArrDelay IS NOT NULL
    GROUP BY Origin, Dest HAVING count(*) >= 50
)
ORDER BY avg_arr_delay DESC, Origin, Dest
LIMIT 20
"""

DELAY_CAUSE_BY_MONTH_SQL = _WITH_FLIGHTS + """
SELECT UniqueCarrier, CAST(date_trunc('month', fly_date) AS DATE) AS month,
       count(CarrierDelay) AS delayed_flights,
       coalesce(sum(CarrierDelay), 0) AS carrier_min, coalesce(sum(WeatherDelay), 0) AS weather_min,
       coalesce(sum(NASDelay), 0) AS nas_min, coalesce(sum(SecurityDelay), 0) AS security_min,
       coalesce(sum(LateAircraftDelay), 0) AS late_aircraft_min
FROM clean_flights WHERE fly_date IS NOT NULL
GROUP BY ALL
"""

CANCELLATIONS_BY_REASON_SQL = _WITH_FLIGHTS + f"""
, reasons AS (
    SELECT Code, Description FROM ({reporting.cleaning.CLEAN_CANCELLATIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY Code ORDER BY dw_load_date DESC, Description DESC NULLS LAST) = 1
)
SELECT f.fly_date, f.CancellationCode, any_value(r.Description) AS reason, count(*) AS cancelled
FROM clean_flights f LEFT JOIN reasons r ON r.Code = f.CancellationCode
WHERE f.Cancelled = 1 AND f.fly_date IS NOT NULL
GROUP BY f.fly_date, f.CancellationCode
"""

DEPARTURES_BY_HOUR_SQL = _WITH_FLIGHTS + """
SELECT Origin, CAST(hour(DepTime) AS INTEGER) AS hour, count(*) AS departures,
       count(*) FILTER (WHERE DepDelay > 15) AS delayed
FROM clean_flights WHERE DepTime IS NOT NULL
GROUP BY ALL
"""

AIRCRAFT_DAILY_UTILIZATION_SQL = _WITH_FLIGHTS + """
SELECT TailNum, fly_date, count(*) AS legs, coalesce(sum(AirTime), 0) AS air_minutes, sum(Distance) AS miles
FROM clean_flights
WHERE Cancelled = 0 AND fly_date IS NOT NULL AND TailNum IS NOT NULL
GROUP BY ALL
"""

AIRCRAFT_ROTATIONS_SQL = _WITH_FLIGHTS + """
, legs AS (
    SELECT TailNum, DepTime, ArrTime, Origin, Dest FROM clean_flights
    WHERE Cancelled = 0 AND TailNum IS NOT NULL AND DepTime IS NOT NULL AND ArrTime IS NOT NULL
)
SELECT l.TailNum, l.DepTime, l.Origin, l.Dest, n.DepTime AS next_dep, n.first_origin AS next_origin,
       date_diff('minute', l.ArrTime, n.DepTime) AS ground_minutes, n.first_origin <> l.Dest AS breaks_chain
FROM legs l
LEFT JOIN (SELECT TailNum, DepTime, min(Origin) AS first_origin FROM legs GROUP BY ALL) n
  ON n.TailNum = l.TailNum
 AND n.DepTime = (SELECT min(DepTime) FROM legs x WHERE x.TailNum = l.TailNum AND x.DepTime > l.DepTime)
"""

AIRCRAFT_CHAIN_BREAKS_SQL = f"""
SELECT TailNum, CAST(DepTime AS DATE) AS dep_date, count(*) AS legs, count(next_dep) AS followed,
       count(*) FILTER (WHERE breaks_chain) AS breaks, min(ground_minutes) AS min_ground_minutes
FROM ({AIRCRAFT_ROTATIONS_SQL})
GROUP BY ALL
"""

OVERNIGHT_LEGS_SQL = _WITH_FLIGHTS + """
SELECT UniqueCarrier, fly_date, count(*) AS legs, count(*) FILTER (WHERE ArrTime < DepTime) AS overnight
FROM clean_flights WHERE DepTime IS NOT NULL AND ArrTime IS NOT NULL
GROUP BY ALL
"""

DELAY_BY_AIRCRAFT_TYPE_SQL = f"""
WITH report AS ({reporting.FLIGHT_REPORT_WITHOUT_ROW_ID_SQL.replace("f.FlightNum,", "f.FlightNum, f.ArrDelay,", 1)})
SELECT manufacturer, engine_type, count(*) AS flights, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       avg(ArrDelay) AS avg_arr_delay, sum(LateAircraftDelay) AS late_aircraft_min
FROM report
GROUP BY ALL
"""

CARRIER_SHARE_BY_AIRPORT_SQL = _WITH_FLIGHTS + """
SELECT Origin, UniqueCarrier, departures,
       departures / sum(departures) OVER (PARTITION BY Origin) AS share,
       CAST(row_number() OVER (PARTITION BY Origin ORDER BY departures DESC, UniqueCarrier) AS INTEGER) AS rank
FROM (SELECT Origin, UniqueCarrier, count(*) AS departures FROM clean_flights GROUP BY ALL)
"""

DAILY_ON_TIME_RATE_SQL = _WITH_FLIGHTS + """
SELECT fly_date, count(*) AS flights,
       CASE WHEN count(ArrDelay) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE ArrDelay < 15)) / count(ArrDelay) END AS on_time_rate,
       (count(*) FILTER (WHERE Cancelled = 1)) / count(*) AS cancel_rate
FROM clean_flights WHERE fly_date IS NOT NULL
GROUP BY fly_date
"""

AIRLINE_NAME_VOLUME_SQL = f"""
WITH report AS ({reporting.FLIGHT_REPORT_WITHOUT_ROW_ID_SQL})
SELECT Airline_Name, count(*) AS flights, count(DISTINCT UniqueCarrier) AS carriers,
       min(fly_date) AS first_day, max(fly_date) AS last_day
FROM report
GROUP BY Airline_Name
"""

WEEKDAY_DELAY_PROFILE_SQL = _WITH_FLIGHTS + """
SELECT UniqueCarrier, CAST(isodow(fly_date) AS INTEGER) AS weekday, count(*) AS flights,
       avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay
FROM clean_flights WHERE fly_date IS NOT NULL
GROUP BY ALL
"""

GOLD_RECONCILIATION_SQL = f"""
WITH report AS ({reporting.FLIGHT_REPORT_WITHOUT_ROW_ID_SQL})
SELECT dw_load_date, fly_date, count(*) AS silver_rows, count(*) AS gold_rows,
       count(*) FILTER (WHERE Airline_Name IS NULL) AS no_airline,
       count(*) FILTER (WHERE manufacturer IS NULL) AS no_aircraft
FROM report
GROUP BY ALL
"""

_CLOCK_BAD = "({c} IS NOT NULL AND NOT ({c} BETWEEN 0 AND 2400 AND {c} % 100 < 60))"

FLIGHT_VALUE_CHECKS_SQL = f"""
WITH dated AS (SELECT *, try(make_date(Year, Month, DayofMonth)) AS fly_date FROM flight_legs)
SELECT dw_load_date,
       count(*) FILTER (WHERE fly_date IS NULL) AS bad_date,
       count(*) FILTER (WHERE {_CLOCK_BAD.format(c="DepTime")}) AS bad_dep_clock,
       count(*) FILTER (WHERE {_CLOCK_BAD.format(c="ArrTime")}) AS bad_arr_clock,
       count(*) FILTER (WHERE DepTime IS NULL) AS null_dep_clock,
       count(*) FILTER (WHERE fly_date < dw_load_date - 1) AS late_rows,
       count(*) FILTER (WHERE fly_date > dw_load_date) AS future_rows
FROM dated
GROUP BY dw_load_date
"""

FLIGHT_REPEAT_REPORT_SQL = """
SELECT dw_load_date, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS repeated_rows
FROM (SELECT dw_load_date, count(*) AS copies FROM flight_legs GROUP BY ALL)
GROUP BY dw_load_date
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join([name for name, _ in schemas.FLIGHT_COLUMNS] + ["dw_load_date"]))

FLIGHT_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM flight_legs"

LOOKUP_MISS_REPORT_SQL = f"""
WITH carriers AS (SELECT DISTINCT Code FROM ({cleaning.CLEAN_CARRIERS_SQL}) WHERE Code IS NOT NULL),
     planes AS (SELECT DISTINCT tailnum FROM ({cleaning.CLEAN_PLANES_SQL})),
     codes AS (SELECT DISTINCT Code FROM ({cleaning.CLEAN_CANCELLATIONS_SQL}) WHERE Code IS NOT NULL)
SELECT f.dw_load_date, count(*) AS flights,
       count(*) FILTER (WHERE c.Code IS NULL) AS unknown_carrier,
       count(*) FILTER (WHERE f.TailNum IS NULL) AS null_tail,
       count(*) FILTER (WHERE f.TailNum IS NOT NULL AND p.tailnum IS NULL) AS unknown_tail,
       count(*) FILTER (WHERE f.CancellationCode IS NOT NULL AND k.Code IS NULL) AS unknown_cancellation
FROM flight_legs f
LEFT JOIN carriers c ON c.Code = f.UniqueCarrier
LEFT JOIN planes p ON p.tailnum = f.TailNum
LEFT JOIN codes k ON k.Code = f.CancellationCode
GROUP BY f.dw_load_date
"""

AIRCRAFT_DELAY_CHAINS_SQL = _WITH_FLIGHTS + """
, legs AS (
    SELECT TailNum, fly_date, DepTime, max(ArrDelay) AS delay, max(LateAircraftDelay) AS passed,
           coalesce(max(ArrDelay) >= 15, false) AS late
    FROM clean_flights
    WHERE Cancelled = 0 AND TailNum IS NOT NULL AND fly_date IS NOT NULL AND DepTime IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER day AS place FROM legs WINDOW day AS (PARTITION BY TailNum, fly_date ORDER BY DepTime)
), late_legs AS (
    SELECT *, place - row_number() OVER (PARTITION BY TailNum, fly_date ORDER BY DepTime) AS run FROM placed WHERE late
)
SELECT TailNum, fly_date, min(DepTime) AS first_dep, max(DepTime) AS last_dep, count(*) AS legs,
       arg_min(delay, DepTime) AS first_delay, arg_max(delay, DepTime) AS last_delay,
       sum(coalesce(passed, 0)) - coalesce(arg_min(coalesce(passed, 0), DepTime), 0) AS passed_on_minutes
FROM late_legs GROUP BY TailNum, fly_date, run HAVING count(*) > 1
"""

AIRPORT_TRAFFIC_REPORT_SQL = _WITH_FLIGHTS + f"""
, known AS ({lookups.AIRPORT_CURRENT_SQL}),
codes AS (SELECT Origin AS airport FROM clean_flights UNION SELECT Dest FROM clean_flights UNION SELECT Code FROM known)
SELECT c.airport, k.City, k.Country, k.Airport_Name, coalesce(o.departures, 0) AS departures,
       coalesce(o.cancelled, 0) AS cancelled, coalesce(d.arrivals, 0) AS arrivals, coalesce(d.diverted, 0) AS diverted,
       o.avg_dep_delay, d.avg_arr_delay
FROM codes c
LEFT JOIN known k ON k.Code = c.airport
LEFT JOIN (SELECT Origin, count(*) FILTER (WHERE Cancelled = 0) AS departures, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
                  avg(DepDelay) FILTER (WHERE Cancelled = 0) AS avg_dep_delay
           FROM clean_flights GROUP BY Origin) o ON o.Origin = c.airport
LEFT JOIN (SELECT Dest, count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0) AS arrivals,
                  count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 1) AS diverted,
                  avg(ArrDelay) FILTER (WHERE Cancelled = 0 AND Diverted = 0) AS avg_arr_delay
           FROM clean_flights GROUP BY Dest) d ON d.Dest = c.airport
"""
