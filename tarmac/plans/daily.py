"""The daily load: one load day from bronze landing folders through silver, the gate and gold.

Storage layout under one root URI::

    bronze/<dataset>/dw_load_date=YYYY-MM-DD/   raw drops in their landing format
    silver/<table>/...                          cleaned tables (Parquet)
    gold/reporting/<version>/dw_load_date=.../fly_date=.../
    audit/loads/                                one row per table write: version, rows, path

Each step reads only its load day's folder (never a listing of all days), writes, and then
publishes by registering the catalog table at the written files. Steps are safe to re-run:

- tables that accumulate days (planes, carriers) overwrite only their load day's partition,
  so a replay replaces that day's rows instead of appending them twice;
- tables replaced on every load (flights, city, gold) are written to a fresh folder, checked, and
  only then published; a failed or rejected write leaves the published table as it was;
- a day without a drop for a dataset leaves that table untouched instead of emptying it.

Layers, run in this order by ``layer="all"``: ``env_setup`` (databases and table names),
``cleaning`` (six lookups, then flights behind the volume gate), ``dq_checks`` (re-checks the
accepted flight loads) and ``transform`` (the gold reporting table).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas
from tarmac.operators import changes, quality
from tarmac.plans import cleaning, reporting
from tarmac.sources import catalog, parts
from tarmac.sources.readers import read
from tarmac.sources.workspace import folder_names, path_exists, scratch_dir
from tarmac.sources.writers import (
    append_audit,
    append_audit_rows,
    check_append_schema,
    deal_days,
    next_version,
    observed_write,
    read_audit,
    save_table,
    stored_schema,
    write,
)

LAYERS = ("env_setup", "cleaning", "dq_checks", "transform")
LOAD = schemas.LOAD_DATE


@dataclass(frozen=True)
class BronzeSpec:
    """How one dataset lands: its folder, file format, fixed schema and reader options."""

    folder: str
    fmt: str
    schema: T.StructType | str
    options: tuple[tuple[str, object], ...] = ()


# CSV drops write NULL as an empty field and an empty string as a quoted empty field (""). The
# reader's NULL marker is set to a character that never occurs in the feeds, so an unquoted empty
# field still reads as NULL while "" stays an empty string.
CSV_NULL_MARKER = "\u0000"

# Landing formats of the raw drops.
BRONZE = {
    "flights": BronzeSpec("flights", "csv", schemas.FLIGHTS_BRONZE, (("header", True), ("nullValue", CSV_NULL_MARKER))),
    "planes": BronzeSpec("planes", "csv", schemas.PLANES_BRONZE_DDL, (("header", False), ("nullValue", CSV_NULL_MARKER))),
    "airports": BronzeSpec("airports", "csv", schemas.CODES_BRONZE_DDL, (("header", True), ("nullValue", CSV_NULL_MARKER))),
    "cancellations": BronzeSpec("cancellations", "parquet", schemas.CODES_BRONZE_DDL),
    "carriers": BronzeSpec("carriers", "parquet", schemas.CODES_BRONZE_DDL),
    "cities": BronzeSpec("cities", "parquet", schemas.CITY_BRONZE_DDL),
    "airline_feed": BronzeSpec("airline_feed", "json", schemas.AIRLINE_FEED_BRONZE),
}

# Catalog names of the published tables.
SILVER_TABLES = {
    "flights": "silver.flights",
    "planes": "silver.planes",
    "airport": "silver.airport",
    "cancellation": "silver.cancellation",
    "carriers": "silver.carriers",
    "city": "silver.city",
    "airlines": "silver.airlines",
}
ACCUMULATING = ("planes", "carriers")  # keep every day's drop in one folder
CITY_CHANGES_TABLE = "silver.city_changes"
GOLD_TABLE = "gold.reporting"
GOLD = "reporting"  # its name in the load audit
DROPS_DDL = "dataset string, dw_load_date date"
CITY_HISTORY_DDL = schemas.CITY_BRONZE_DDL + ", is_active int, dw_load_date date"


class EmptyBatchError(RuntimeError):
    """A load would replace a table with an empty batch."""


@dataclass(frozen=True)
class Layout:
    """Folder layout of one deployment under ``root``. Its drops may land under another folder, ``landing``."""

    root: str
    landing: str | None = None

    def bronze(self, dataset: str) -> str:
        return f"{(self.landing or self.root).rstrip('/')}/bronze/{BRONZE[dataset].folder}"

    def silver(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/silver/{table}"

    @property
    def gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold/reporting"

    @property
    def gold_days(self) -> str:
        """Gold kept day by day, where it isn't replaced by the latest load."""
        return f"{self.root.rstrip('/')}/gold/reporting_days"

    @property
    def audit(self) -> str:
        return f"{self.root.rstrip('/')}/audit/loads"

    @property
    def drops(self) -> str:
        """Which load days of each dataset have been loaded."""
        return f"{self.root.rstrip('/')}/audit/drops"

    def fresh(self, table: str, load_date: dt.date) -> str:
        """A new, unique folder for one write of a table that is replaced on every load."""
        return f"{self.silver(table)}/{load_date.isoformat()}-{uuid.uuid4().hex[:12]}"


def _day(load_date) -> dt.date:
    return load_date if isinstance(load_date, dt.date) else dt.date.fromisoformat(str(load_date))


def read_bronze_day(spark: SparkSession, layout: Layout, dataset: str, load_date) -> DataFrame | None:
    """One load day of a bronze dataset, read from that day's folder only; None if nothing landed."""
    spec = BRONZE[dataset]
    base = layout.bronze(dataset)
    folder = f"{base}/{LOAD}={_day(load_date).isoformat()}"
    if not path_exists(spark, folder):
        return None
    df = read(spark, folder, spec.fmt, spec.schema, basePath=base, **dict(spec.options))
    return df.withColumn(LOAD, F.col(LOAD).cast("date"))


def read_bronze_all(spark: SparkSession, layout: Layout, dataset: str) -> DataFrame | None:
    """Every landed day of a bronze dataset; None if nothing landed yet."""
    spec = BRONZE[dataset]
    if not path_exists(spark, layout.bronze(dataset)):
        return None
    df = read(spark, layout.bronze(dataset), spec.fmt, spec.schema, **dict(spec.options))
    return df.withColumn(LOAD, F.col(LOAD).cast("date"))


def landed_days(spark: SparkSession, layout: Layout, dataset: str) -> set[dt.date]:
    """Load days that have a drop of ``dataset``, from the folder names alone."""
    names = folder_names(spark, layout.bronze(dataset))
    return {dt.date.fromisoformat(n.partition("=")[2]) for n in names if n.startswith(f"{LOAD}=")}


def loaded_days(spark: SparkSession, layout: Layout, dataset: str) -> set[dt.date]:
    """Load days of ``dataset`` on record as loaded."""
    if not path_exists(spark, layout.drops):
        return set()
    rows = read(spark, layout.drops, "parquet", DROPS_DDL).where(F.col("dataset") == dataset)
    return {r[0] for r in rows.select(LOAD).distinct().collect()}


def _record(spark: SparkSession, layout: Layout, dataset: str, days) -> None:
    """Puts load days on record after their tables were written. Until then a restart loads them again."""
    rows = spark.createDataFrame([(dataset, day) for day in sorted(days)], DROPS_DDL)
    write(rows.coalesce(1), layout.drops, mode="append")


@dataclass(frozen=True)
class FlightLoad:
    """One load of a flight day: its rows, its folder (filled when the load is published) and the gate's verdict."""

    rows: int
    path: str
    accepted: bool = False
    version: int = 0


def flight_loads(spark: SparkSession, layout: Layout) -> dict[dt.date, FlightLoad]:
    """The load that counts for each flight day: its newest accepted one, else its newest rejected one."""
    audited = (
        read_audit(spark, layout.audit)
        .where((F.col("table_name") == "flights") & F.col("operation").isin(quality.WRITE, quality.REJECTED))
        .groupBy(LOAD, "path")
        .agg(F.max(F.struct("version", "row_count", "operation")).alias("last"))
        .select(LOAD, "path", "last.*")
    )
    loads: dict[dt.date, FlightLoad] = {}
    for r in audited.collect():  # one row per load of a day
        load = FlightLoad(r["row_count"], r["path"], r["operation"] == quality.WRITE, r["version"])
        known = loads.get(r[LOAD])
        if known is None or (load.accepted, load.version) > (known.accepted, known.version):
            loads[r[LOAD]] = load
    return loads


def _newest(loads: dict[dt.date, FlightLoad], before: dt.date = dt.date.max) -> dt.date | None:
    """The latest accepted day before another."""
    return max((day for day, load in loads.items() if load.accepted and day < before), default=None)


def current_path(spark: SparkSession, layout: Layout, table: str) -> str | None:
    """Folder of the published version of a table replaced on every load, from the audit table."""
    if table == "flights":
        loads = flight_loads(spark, layout)
        newest = _newest(loads)
        return None if newest is None else loads[newest].path
    writes = read_audit(spark, layout.audit).where(
        (F.col("table_name") == table) & F.col("operation").isin(quality.WRITE, quality.MERGE)
    )
    return writes.agg(F.max_by("path", "version")).first()[0]


def _columns(spark: SparkSession, table: str, path: str) -> T.StructType | None:
    """A silver table's columns: those on record for its name, or else those of its files."""
    return catalog.registered_schema(spark, SILVER_TABLES[table], path) or stored_schema(spark, path)


def _publish(spark: SparkSession, table: str, path: str, written: T.StructType | None = None, fresh: bool = False) -> None:
    """Makes a silver table's name show the files at ``path``, with all known columns and those just ``written``.

    A ``fresh`` folder holds nothing but what was just written. A table without any row yet can be published too.
    """
    stored = None if fresh else _columns(spark, table, path)
    fields = {f.name.lower(): f for s in (stored, written) if s is not None for f in s.fields}
    partitions = [] if table == "airlines" else [LOAD]
    catalog.create_layers(spark)
    catalog.register(spark, SILVER_TABLES[table], path, T.StructType(list(fields.values())), partitions)


def _judge(
    known: dict[dt.date, FlightLoad], new: dict[dt.date, FlightLoad], max_growth_pct: float
) -> tuple[dict[dt.date, FlightLoad], list[tuple[dt.date, FlightLoad]], dict[dt.date, str]]:
    """Judges new flight loads, and all later days again, each against the accepted day before it.

    Returns the load that then counts for each day, the loads with a new verdict, and why new ones were rejected.
    A day sent again that is rejected keeps its accepted load.
    """
    first = min(new)
    settled = {day: load for day, load in known.items() if day < first}
    last = _newest(settled)
    baseline = None if last is None else settled[last].rows
    changed, reasons = [], {}
    for day in sorted(new.keys() | {day for day in known if day >= first}):
        for load in (new.get(day), known.get(day)):
            if load is None:
                continue
            ok, pct = quality.judge_load(baseline, load.rows, max_growth_pct)
            judged = FlightLoad(load.rows, load.path, ok, load.version)
            if load is new.get(day) or ok != load.accepted:
                changed.append((day, judged))
            if not ok and load is new.get(day):
                shown = "growth from zero rows" if pct is None else f"{pct:.2f}%"
                reasons[day] = f"{load.rows} rows against {baseline}, a change of {shown} (limit {max_growth_pct}%)"
            if ok or day not in settled:
                settled[day] = judged
            if ok:
                baseline = load.rows
                break
    return settled, changed, reasons


def settle_flights(
    spark: SparkSession, layout: Layout, new: dict[dt.date, FlightLoad], max_growth_pct: float = quality.DEFAULT_MAX_GROWTH_PCT
) -> dict[dt.date, str]:
    """Takes new flight loads on record and publishes the latest accepted day, wherever the new ones lie in time.

    A late day can change the verdict on later ones. All verdicts that are new are audited, rejected loads as
    ``REJECTED``. A load whose rows aren't written yet is written from its drop when it is to be published.
    Returns the days rejected among ``new``, with the reason.
    """
    settled, changed, reasons = _judge(flight_loads(spark, layout), new, max_growth_pct)
    newest = _newest(settled)
    if newest is not None and not path_exists(spark, f"{settled[newest].path}/_SUCCESS"):
        raw = read_bronze_day(spark, layout, "flights", newest)
        write(cleaning.clean_flights(raw), settled[newest].path, partition_by=[LOAD], schema_mode="replace")
    version = next_version(spark, layout.audit, "flights")
    rows = [
        ("flights", version + i, quality.WRITE if load.accepted else quality.REJECTED, day, load.rows, load.path)
        for i, (day, load) in enumerate(changed)
    ]
    append_audit_rows(spark, layout.audit, rows)
    if newest is not None and catalog.registered_schema(spark, SILVER_TABLES["flights"], settled[newest].path) is None:
        _publish(spark, "flights", settled[newest].path)
    return reasons


def load_flights(
    spark: SparkSession,
    layout: Layout,
    load_date,
    raw_day: DataFrame,
    gate: bool = True,
    max_growth_pct: float = quality.DEFAULT_MAX_GROWTH_PCT,
    version: int | None = None,
) -> int:
    """Cleans one day of flights into a fresh folder, gates it, audits it and publishes the latest accepted day.

    The row count is observed during the write. An empty batch is refused. A load that grew more than
    ``max_growth_pct`` over the latest accepted load of an earlier day is audited ``REJECTED`` and raises
    ``VolumeCheckError`` naming the percentage; it never replaces the published table. A day older than the
    published one is judged and kept on record in the same way, and the newer day stays published.

    Without ``gate`` the load is only written and audited, under ``version`` if a single writer gives it.
    Returns the rows written.
    """
    day = _day(load_date)
    path = layout.fresh("flights", day)
    rows = observed_write(
        cleaning.clean_flights(raw_day), path, mode="overwrite", partition_by=[LOAD], schema_mode="replace"
    )
    if rows == 0:
        raise EmptyBatchError(f"flights load of {day} is empty; the published table is kept")
    if not gate:
        if version is None:
            version = next_version(spark, layout.audit, "flights")
        append_audit(spark, layout.audit, "flights", version, quality.WRITE, day, rows, path)
        return rows
    rejected = settle_flights(spark, layout, {day: FlightLoad(rows, path)}, max_growth_pct)
    if day in rejected:
        raise quality.VolumeCheckError(f"flights load of {day} rejected: {rejected[day]}")
    return rows


def append_days(df: DataFrame, layout: Layout, table: str) -> int:
    """Writes load days as their partitions of an accumulating silver table, replacing only those days.

    A column whose type changed is refused before anything is written. New columns show up under
    the table's name, NULL for older rows. Returns the rows written.
    """
    spark, path = df.sparkSession, layout.silver(table)
    check_append_schema(df.schema, _columns(spark, table, path))
    rows = observed_write(df, path, mode="overwrite", partition_by=[LOAD], dynamic_partitions=True)
    _publish(spark, table, path, df.schema)
    return rows


def _load_accumulating(spark: SparkSession, layout: Layout, load_date, table: str, transform) -> int | None:
    """Adds the day's cleaned drop to a table that keeps every day; None when no drop landed."""
    raw = read_bronze_day(spark, layout, table, load_date)
    if raw is None:
        return None
    rows = append_days(transform(raw), layout, table)
    if rows:
        _record(spark, layout, table, [_day(load_date)])
    return rows


def load_planes(spark: SparkSession, layout: Layout, load_date) -> int | None:
    """Appends the day's cleaned registry drop to silver planes (idempotent per day).

    Returns the rows written, or None when no drop landed that day.
    """
    return _load_accumulating(spark, layout, load_date, "planes", cleaning.clean_planes)


def load_carriers(spark: SparkSession, layout: Layout, load_date) -> int | None:
    """Appends the day's unquoted carrier drop to silver carriers (idempotent per day).

    Returns the rows written, or None when no drop landed that day.
    """
    return _load_accumulating(spark, layout, load_date, "carriers", cleaning.clean_codes)


def load_snapshot(spark: SparkSession, layout: Layout, load_date, dataset: str, table: str, transform) -> int | None:
    """Replaces a lookup that each drop replaces whole (airports, cancellation reasons).

    A day without a drop leaves the table as it is rather than emptying it, and so does a drop older
    than one already loaded. A drop without rows is not put on record: it is loaded once its rows have come.
    """
    raw = read_bronze_day(spark, layout, dataset, load_date)
    if raw is None:
        return None
    if any(day > _day(load_date) for day in loaded_days(spark, layout, dataset)):
        _record(spark, layout, dataset, [_day(load_date)])
        return None
    path = layout.fresh(table, _day(load_date))
    cleaned = transform(raw)
    rows = observed_write(cleaned, path, mode="overwrite", partition_by=[LOAD])
    if rows == 0:
        return 0
    version = next_version(spark, layout.audit, table)
    append_audit(spark, layout.audit, table, version, quality.WRITE, _day(load_date), rows, path)
    _publish(spark, table, path, cleaned.schema, fresh=True)
    _record(spark, layout, dataset, [_day(load_date)])
    return rows


def rebuild_airlines(spark: SparkSession, layout: Layout, days: set[dt.date]) -> int:
    """Builds silver airlines from the feed pages of ``days``."""
    pages = _days(read_bronze_all(spark, layout, "airline_feed"), days)
    path = layout.fresh("airlines", max(days))
    airlines = cleaning.clean_airlines(pages)
    rows = observed_write(airlines, path, mode="overwrite", fmt="parquet")
    version = next_version(spark, layout.audit, "airlines")
    append_audit(spark, layout.audit, "airlines", version, quality.WRITE, max(days), rows, path)
    _publish(spark, "airlines", path, airlines.schema, fresh=True)
    return rows


def load_airlines(spark: SparkSession, layout: Layout, load_date) -> int | None:
    """Rebuilds silver airlines with the day's feed pages, when any landed that day."""
    day = _day(load_date)
    if read_bronze_day(spark, layout, "airline_feed", day) is None:
        return None
    rows = rebuild_airlines(spark, layout, loaded_days(spark, layout, "airline_feed") | {day})
    _record(spark, layout, "airline_feed", [day])
    return rows


def rebuild_city(spark: SparkSession, layout: Layout, days: set[dt.date]) -> int:
    """Builds the type-2 history that the landed loads of ``days`` leave in date order, in one shuffle."""
    loads = read_bronze_all(spark, layout, "cities").where(F.col(LOAD).isin(*sorted(days)))
    history = changes.scd2_history(loads, [schemas.CITY_KEY], schemas.CITY_TRACKED)
    path = layout.fresh("city", max(days))
    rows = observed_write(history, path, mode="overwrite", partition_by=[LOAD])
    version = next_version(spark, layout.audit, "city")
    append_audit(spark, layout.audit, "city", version, quality.MERGE, max(days), rows, path)
    _publish(spark, "city", path, history.schema, fresh=True)
    return rows


def load_city(spark: SparkSession, layout: Layout, load_date) -> int | None:
    """Applies the day's city load to the type-2 history.

    The batch is validated, compared with the active rows, and its change set (new and changed
    cities) is staged as ``silver.city_changes``. The staged set is merged into the history
    (matched active rows retired, change rows inserted active) and written, partitioned by load
    day, to a fresh folder that is then published as ``silver.city``. A load that is late or comes again
    cannot be merged on top of later ones: the history is then rebuilt from all loads in date order.
    """
    batch = read_bronze_day(spark, layout, "cities", load_date)
    if batch is None:
        return None
    day = _day(load_date)
    loaded = loaded_days(spark, layout, "cities")
    if any(other >= day for other in loaded):
        rows = rebuild_city(spark, layout, loaded | {day})
        _record(spark, layout, "cities", [day])
        return rows
    stored = current_path(spark, layout, "city")
    if stored is None:
        history = spark.createDataFrame([], CITY_HISTORY_DDL)
    else:
        history = read(spark, stored, "parquet", CITY_HISTORY_DDL)
    keys, tracked = [schemas.CITY_KEY], schemas.CITY_TRACKED
    found = changes.detect_changes(history.where(F.col(changes.ACTIVE) == 1), batch, keys, tracked)
    change_set = found.where(F.col("change") != "unchanged").select(*keys, *tracked)
    catalog.create_layers(spark)
    save_table(change_set, CITY_CHANGES_TABLE, layout.silver("city_changes"))
    merged = changes.scd2_merge(history, spark.table(CITY_CHANGES_TABLE), keys, tracked, day)
    path = layout.fresh("city", day)
    rows = observed_write(merged, path, mode="overwrite", partition_by=[LOAD])
    version = next_version(spark, layout.audit, "city")
    append_audit(spark, layout.audit, "city", version, quality.MERGE, day, rows, path)
    _publish(spark, "city", path, merged.schema, fresh=True)
    _record(spark, layout, "cities", [day])
    return rows


def run_cleaning(spark: SparkSession, layout: Layout, load_date, max_growth_pct: float = quality.DEFAULT_MAX_GROWTH_PCT) -> dict:
    """The cleaning layer for one day: the six lookups, then flights behind the volume gate."""
    day = _day(load_date)
    done = {
        "planes": load_planes(spark, layout, day),
        "carriers": load_carriers(spark, layout, day),
        "airport": load_snapshot(spark, layout, day, "airports", "airport", cleaning.clean_airports),
        "cancellation": load_snapshot(spark, layout, day, "cancellations", "cancellation", cleaning.clean_codes),
        "airlines": load_airlines(spark, layout, day),
        "city": load_city(spark, layout, day),
    }
    raw = read_bronze_day(spark, layout, "flights", day)
    if raw is None:
        raise EmptyBatchError(f"no flights landed for {day}; the published table is kept")
    done["flights"] = load_flights(spark, layout, day, raw, gate=True, max_growth_pct=max_growth_pct)
    return done


def run_dq_checks(spark: SparkSession, layout: Layout, max_growth_pct: float = quality.DEFAULT_MAX_GROWTH_PCT) -> None:
    """Re-checks the published flights load against the accepted load of an earlier day."""
    loads = flight_loads(spark, layout)
    latest = _newest(loads)
    previous = None if latest is None else _newest(loads, before=latest)
    if previous is None:
        return
    ok, pct = quality.judge_load(loads[previous].rows, loads[latest].rows, max_growth_pct)
    if not ok:
        shown = "growth from zero rows" if pct is None else f"{pct:.2f}%"
        raise quality.VolumeCheckError(f"accepted flights load of {latest} changed by {shown}")


def _gold_inputs(spark: SparkSession, layout: Layout) -> str:
    """Tells one state of gold's inputs from another: the flights load and the lookup drops loaded so far."""
    days = [sorted(map(str, loaded_days(spark, layout, dataset))) for dataset in ("carriers", "planes")]
    return hashlib.sha256(repr((current_path(spark, layout, "flights"), days)).encode()).hexdigest()[:12]


def add_gold_days(
    flights: DataFrame, carriers: DataFrame, planes: DataFrame, gold_days: str, name: str = GOLD_TABLE, in_turn: bool = False
) -> None:
    """Adds the load days of ``flights`` to a gold table that keeps all days, each replacing only its own rows.

    ``carriers`` and ``planes`` are versions (``reporting.carrier_versions``, ``reporting.plane_versions``): a flight
    takes what was known on its load day. The table lies under ``gold_days`` in parts (``tarmac.sources.parts``).
    With ``in_turn`` each load day is a write of its own, in date order. All days are looked up together before, so that
    the versions are sent to the executors once and not for every day. They are also split into gold's folders then, so
    that the writes of single days need no shuffle.
    """
    rows = reporting.flight_report_as_of(flights, carriers, planes)
    if not in_turn:
        replace_gold_days(rows, gold_days, name)
        return
    spark = flights.sparkSession
    by_day = scratch_dir(spark, "gold-by-day")
    write(deal_days(rows, "fly_date"), by_day, partition_by=schemas.GOLD_PARTITIONS)
    stored = read(spark, by_day, "parquet", schemas.GOLD_DDL).select(*schemas.GOLD_COLUMNS)
    for folder in folder_names(spark, by_day):
        if folder.startswith(f"{LOAD}="):
            day = _day(folder.partition("=")[2])
            replace_gold_days(stored.where(F.col(LOAD) == F.lit(day)), gold_days, name, dealt=True)


def replace_gold_days(rows: DataFrame, gold_days: str, name: str = GOLD_TABLE, dealt: bool = False) -> None:
    """Makes gold ``rows`` all that a table that keeps all days holds of their load days.

    ``dealt`` rows are written without a shuffle (see ``parts.write_parts``).
    """
    spark = rows.sparkSession
    number = parts.write_parts(rows, gold_days, schemas.GOLD_PARTITIONS, dealt=dealt)
    folders = parts.part_folders(spark, gold_days)
    known = catalog.registered_schema(spark, name, gold_days) is not None
    if known:
        folders = {day: path for day, path in folders.items() if f"/{parts.WRITE}={number:010d}/" in path}
        for day, path in folders.items():
            catalog.set_partitions(spark, name, _fly_dates(spark, {day: path}), within=day)
    else:
        register_gold_days(spark, gold_days, name)


def _fly_dates(spark: SparkSession, days: dict[str, str]) -> dict[str, str]:
    """Folders of the flight dates within load days."""
    return {f"{day}/{date}": path for day, folder in days.items() for date, path in catalog.leaf_folders(spark, folder, 1).items()}


def register_gold_days(spark: SparkSession, gold_days: str, name: str = GOLD_TABLE) -> None:
    """Makes ``name`` show a gold table that keeps all days."""
    catalog.create_layers(spark)
    folders = _fly_dates(spark, parts.part_folders(spark, gold_days))
    catalog.register(spark, name, gold_days, schemas.GOLD_DDL, schemas.GOLD_PARTITIONS, folders=folders)


def run_transform(spark: SparkSession, layout: Layout, load_date=None, incremental: bool = False) -> None:
    """Builds gold from the published silver tables and publishes ``gold.reporting``.

    By default the whole table is replaced: it is written to a fresh folder and published when
    complete, so that a failed write leaves the old table readable. With ``incremental`` the accepted
    flights of ``load_date`` are added to the days that the table holds already.
    """
    catalog.create_layers(spark)
    carriers, planes = spark.table(SILVER_TABLES["carriers"]), spark.table(SILVER_TABLES["planes"])
    version = next_version(spark, layout.audit, GOLD)
    day = None if load_date is None else _day(load_date)
    if incremental:
        if day is None:
            raise ValueError("an incremental refresh needs a load date")
        load = flight_loads(spark, layout).get(day)
        if load is None or not load.accepted:
            raise EmptyBatchError(f"no accepted flights of {day}; the gold table is kept")
        flights = spark.read.option("basePath", load.path).parquet(load.path)
        add_gold_days(flights, reporting.carrier_versions(carriers), reporting.plane_versions(planes), layout.gold_days)
        append_audit(spark, layout.audit, GOLD, version, quality.WRITE, day, load.rows, layout.gold_days)
        return
    path = f"{layout.gold}/{_gold_inputs(spark, layout)}-{uuid.uuid4().hex[:12]}"
    report = reporting.flight_report(spark.table(SILVER_TABLES["flights"]), carriers, planes)
    balanced = report.hint("rebalance", *schemas.GOLD_PARTITIONS)
    rows = observed_write(balanced, path, mode="overwrite", partition_by=schemas.GOLD_PARTITIONS)
    append_audit(spark, layout.audit, GOLD, version, quality.WRITE, day, rows, path)
    catalog.declare_partitioned_table(spark, GOLD_TABLE, path, schemas.GOLD_DDL, schemas.GOLD_PARTITIONS)


def setup_environment(spark: SparkSession, layout: Layout) -> list[str]:
    """Creates the layer databases, drops stale table names (files are kept) and registers the tables found.

    A name is stale when it stands for other files than this deployment's. Tables replaced on every load are
    registered at the folder the audit table names as current, accumulating tables at their fixed folders.
    Returns the names that now show a table.
    """
    catalog.create_layers(spark)
    catalog.drop_tables(spark, [CITY_CHANGES_TABLE])
    paths = {t: layout.silver(t) if t in ACCUMULATING else current_path(spark, layout, t) for t in SILVER_TABLES}
    gold = current_path(spark, layout, GOLD)
    registered = []
    for name, path in [*((SILVER_TABLES[t], path) for t, path in paths.items()), (GOLD_TABLE, gold)]:
        if path is not None and catalog.registered_schema(spark, name, path) is not None:
            registered.append(name)
        else:
            catalog.drop_tables(spark, [name])
    for table, path in paths.items():
        if SILVER_TABLES[table] not in registered and path is not None and stored_schema(spark, path) is not None:
            _publish(spark, table, path)
            registered.append(SILVER_TABLES[table])
    if gold is not None and GOLD_TABLE not in registered:
        if gold == layout.gold_days:
            register_gold_days(spark, gold)
        else:
            catalog.declare_partitioned_table(spark, GOLD_TABLE, gold, schemas.GOLD_DDL, schemas.GOLD_PARTITIONS)
        registered.append(GOLD_TABLE)
    return registered


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every published table of the deployment at ``root``, read from its current files.

    Unlike the catalog, this does not depend on which deployment the session registered last,
    so two deployments can be compared side by side.
    """
    layout = Layout(root)
    frames = {}
    for table, name in SILVER_TABLES.items():
        path = layout.silver(table) if table in ACCUMULATING else current_path(spark, layout, table)
        if path is not None and path_exists(spark, path):
            frames[name] = spark.read.parquet(path)
    gold = current_path(spark, layout, GOLD)
    if gold is not None:
        days = gold == layout.gold_days
        frames[GOLD_TABLE] = parts.read_parts(spark, gold, schemas.GOLD_DDL) if days else read(spark, gold, "parquet", schemas.GOLD_DDL)
    return frames


def daily_load(
    spark: SparkSession,
    root: str,
    load_date,
    layer: str = "all",
    max_growth_pct: float = quality.DEFAULT_MAX_GROWTH_PCT,
    incremental_gold: bool = False,
    landing: str | None = None,
) -> dict:
    """Runs one load day through every layer, or through the one named (case ignored).

    Drops are read from under ``landing``, if given, else from under ``root``.

    An unknown layer name is an error. A rejected flights load raises
    ``VolumeCheckError`` before gold is touched.
    """
    name = layer.strip().lower()
    if name not in (*LAYERS, "all"):
        raise ValueError(f"unknown layer {layer!r}; expected one of {', '.join((*LAYERS, 'all'))}")
    layout = Layout(root, landing)
    result: dict = {}
    if name in ("env_setup", "all"):
        result["env_setup"] = setup_environment(spark, layout)
    if name in ("cleaning", "all"):
        result["cleaning"] = run_cleaning(spark, layout, load_date, max_growth_pct)
    if name in ("dq_checks", "all"):
        run_dq_checks(spark, layout, max_growth_pct)
        result["dq_checks"] = "passed"
    if name in ("transform", "all"):
        run_transform(spark, layout, load_date, incremental=incremental_gold)
        result["transform"] = GOLD_TABLE
    return result


def _days(df: DataFrame | None, days) -> DataFrame | None:
    """The rows of ``days``; None without any."""
    return df.where(F.col(LOAD).isin(*sorted(days))) if df is not None and days else None


def catch_up(
    spark: SparkSession,
    root: str,
    through=None,
    max_growth_pct: float = quality.DEFAULT_MAX_GROWTH_PCT,
    landing: str | None = None,
) -> DataFrame:
    """Loads every landed drop not on record yet (up to ``through``), one pass per dataset.

    Drops are read from under ``landing``, if given, else from under ``root``.

    Late drops count too. The tables end as if ``daily_load`` had run for all drops in date order, with a
    scheduler that moves on to the next day after a rejected flights load:

    - planes and carriers get every pending day's partition in one write;
    - airport and cancellation end as their latest drop that has rows;
    - flights of pending days are counted in one aggregation, and judged together with the days after them;
      only the latest accepted day is written and published;
    - the city history is built from all loads in one shuffle, and airlines from all pages;
    - gold is rebuilt once, if flights, carriers or planes changed.

    A dataset's days are put on record after its table is published, so a run that stops anywhere is
    completed by the next. Drops without rows are not put on record. A run without new drops changes nothing.
    Returns the load-audit table.
    """
    layout = Layout(root, landing)
    setup_environment(spark, layout)
    until = dt.date.max if through is None else _day(through)

    def pending(dataset: str) -> set[dt.date]:
        """Landed days with rows that are not on record."""
        days = {d for d in landed_days(spark, layout, dataset) - loaded_days(spark, layout, dataset) if d <= until}
        rows = _days(read_bronze_all(spark, layout, dataset), days)
        return set() if rows is None else {r[0] for r in rows.select(LOAD).distinct().collect()}

    for dataset, transform in (("planes", cleaning.clean_planes), ("carriers", cleaning.clean_codes)):
        days = pending(dataset)
        if days:
            append_days(transform(_days(read_bronze_all(spark, layout, dataset), days)), layout, dataset)
            _record(spark, layout, dataset, days)

    for dataset, table, transform in (
        ("airports", "airport", cleaning.clean_airports),
        ("cancellations", "cancellation", cleaning.clean_codes),
    ):
        days = pending(dataset)
        if days:
            load_snapshot(spark, layout, max(days), dataset, table, transform)
            _record(spark, layout, dataset, days)

    for dataset, rebuild in (("airline_feed", rebuild_airlines), ("cities", rebuild_city)):
        days = pending(dataset)
        if days:
            rebuild(spark, layout, loaded_days(spark, layout, dataset) | days)
            _record(spark, layout, dataset, days)

    days = {d for d in landed_days(spark, layout, "flights") - flight_loads(spark, layout).keys() if d <= until}
    flights = _days(read_bronze_all(spark, layout, "flights"), days)
    if flights is not None:
        counts = flights.groupBy(LOAD).count().collect()  # one row per day
        new = {r[LOAD]: FlightLoad(r["count"], layout.fresh("flights", r[LOAD])) for r in counts}
        if new:
            settle_flights(spark, layout, new, max_growth_pct)

    if all(spark.catalog.tableExists(SILVER_TABLES[table]) for table in ("flights", "carriers", "planes")):
        gold = current_path(spark, layout, GOLD)
        if gold is None or not gold.startswith(f"{layout.gold}/{_gold_inputs(spark, layout)}-"):
            run_transform(spark, layout)
    return read_audit(spark, layout.audit)


# The silver table that each dataset's drops go to.
TABLE_OF = {"airports": "airport", "cancellations": "cancellation", "cities": "city", "airline_feed": "airlines"}


def drop_report(spark: SparkSession, root: str) -> DataFrame:
    """What became of every drop on record: ``dataset``, ``dw_load_date``, ``status`` and ``rows_kept``.

    ``status`` is the final verdict (only flights can be ``REJECTED``); ``rows_kept`` counts the rows that the published
    silver table still holds of the day, 0 where a later drop replaced them.
    """
    layout = Layout(root)
    drops = [(d, day, quality.ACCEPTED) for d in BRONZE for day in loaded_days(spark, layout, d)]
    drops += [
        ("flights", day, quality.ACCEPTED if load.accepted else quality.REJECTED) for day, load in flight_loads(spark, layout).items()
    ]
    report = spark.createDataFrame(drops, f"{DROPS_DDL}, status string")
    tables = published_tables(spark, root)
    kept = spark.createDataFrame([], f"{DROPS_DDL}, rows_kept long")
    for dataset in BRONZE:
        table = tables.get(SILVER_TABLES[TABLE_OF.get(dataset, dataset)])
        if table is not None:
            counts = table.groupBy(LOAD).agg(F.count(F.lit(1)).alias("rows_kept"))
            kept = kept.unionByName(counts.withColumn("dataset", F.lit(dataset)))
    return report.join(kept, ["dataset", LOAD], "left").withColumn("rows_kept", F.coalesce("rows_kept", F.lit(0).cast("long")))
