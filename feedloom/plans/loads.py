"""Loading the five football tables: daily append, full refresh, staged upsert, snapshots and JDBC.

Every load builds the tables for all of its runs in one distributed job per
table (rows carry ``run_id``) instead of looping over runs on the driver, and
appends, replaces or publishes them through :class:`~feedloom.sources.warehouse.Warehouse`.
Sink jobs return what they read back from storage, never the frames they
meant to write.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.contract import assert_clean, audit
from feedloom.operators.keys import sequential_ids
from feedloom.operators.latest import earliest_by
from feedloom.operators.upsert import delete_insert, delete_insert_runs
from feedloom.plans import tables as T
from feedloom.plans.feeds import declared_counts
from feedloom.plans.quarantine import envelope_quarantine
from feedloom.plans.requests import DEFAULT_COUNTRY, answers, latest_run_id, league_envelopes, requests_of
from feedloom.session import fresh_subdir, materialize
from feedloom.sources.jdbc import JDBC_DRIVER_DERBY, jdbc_append
from feedloom.sources.landing import REQUEST_FEEDS, read_table
from feedloom.sources.warehouse import (CONTRACTS, COUNTRYS, LEAGUES, RUN_ID, STANDINGS, TEAMS, VENUES, Col,
                                        TableContract, Warehouse)

TABLE_ORDER = ["leagues", "teams", "venues", "countrys", "standings"]
DIMENSIONS = {"leagues": ("idLeague",), "teams": ("idTeam",), "venues": ("idVenue",)}
QUARANTINE = TableContract("quarantine", (
    Col("source", "STRING"), Col("fetch_id", "BIGINT"), Col("entry_pos", "INT"), Col("reason", "STRING"),
    Col("entry", "STRING")))  # as JSON, where only an entry was set aside from a table
LOAD_REPORT = TableContract("load_report", (
    Col("run_id", "BIGINT"), Col("declared_teams", "BIGINT"), Col("team_rows", "BIGINT")))
RUN_FETCHED_AT = Col("run_fetched_at", "TIMESTAMP_NTZ")
CONTRACT_REPORT = TableContract("contract_report", (
    Col("table", "STRING"), Col("column", "STRING"), Col("check", "STRING"), Col("violations", "BIGINT")))


def new_warehouse(spark: SparkSession, kind: str) -> Warehouse:
    """A fresh namespace in the shared folder (``spark.checkpoint.dir``) for one load."""
    name = f"{kind}_{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, name, fresh_subdir(spark, name))


def run_bodies(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY, envelopes: DataFrame | None = None,
               run_id: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Listings, answered team requests and answered standings requests of every run, or of one: all that its tables need."""
    env = envelopes if envelopes is not None else league_envelopes(spark, base, run_id)
    req = requests_of(env, country)
    return env, *[answers(spark, base, feed, req, run_id) for feed in REQUEST_FEEDS]


def stored_bodies(*args, **kwargs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """:func:`run_bodies`, written once to the shared folder: a load of several tables then decodes each body once."""
    env, teams, stands = run_bodies(*args, **kwargs)
    return materialize(env, "listings"), materialize(teams, "team-bodies"), materialize(stands, "standing-bodies")


def tables_from(listings: DataFrame, teams: DataFrame, standings: DataFrame) -> dict[str, DataFrame]:
    """The five tables of :func:`run_bodies`, each with ``run_id``."""
    entries = T.team_entries(teams)
    return {
        "leagues": T.leagues_from(listings),
        "teams": T.teams_from(entries),
        "venues": T.venues_from(entries),
        "countrys": T.countries_from(listings),
        "standings": T.standings_from(standings),
    }


def run_tables(*args, **kwargs) -> dict[str, DataFrame]:
    """The five tables of the runs that :func:`run_bodies` is asked for."""
    return tables_from(*run_bodies(*args, **kwargs))


def _counts_per_run(wh: Warehouse, runs: DataFrame) -> DataFrame:
    """run_id, table, rows_appended: rows read back per run for each table (zero included)."""
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(t) for t in TABLE_ORDER])).alias("table"))
    counts = None
    for t in TABLE_ORDER:
        c = wh.table(t).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_appended")).withColumn("table", F.lit(t))
        counts = c if counts is None else counts.unionByName(c)
    return grid.join(counts, ["run_id", "table"], "left").select(
        "run_id", "table", F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended"))


# ---------------------------------------------------------------- daily append

def append_runs(spark: SparkSession, base: str, wh: Warehouse, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Create the typed tables if missing, set bad bodies aside, report declared counts, append five tables.

    Returns the runs loaded (run_id).
    """
    contracts = [CONTRACTS[t].with_lineage(RUN_ID) for t in TABLE_ORDER]
    wh.create_tables(contracts)
    wh.append(QUARANTINE, envelope_quarantine(spark, base).withColumn("entry", F.lit(None)))
    listings, teams, standings = stored_bodies(spark, base, country)
    wh.append(LOAD_REPORT, declared_counts(listings, teams))
    built = tables_from(listings, teams, standings)
    for c in contracts:
        wh.append(c, built[c.name])
    return listings.select("run_id")


def daily_append_load(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Append each run's five tables (by column name, never deduplicated); rows appended per run and table."""
    wh = warehouse or new_warehouse(spark, "daily")
    runs = append_runs(spark, base, wh, country)
    return _counts_per_run(wh, runs)


# ---------------------------------------------------------------- full refresh

def full_refresh_load(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Replace all five tables (rows, types, contract and layout) with the latest run's tables.

    Scans are filtered by the latest run's id, so no other run is read.
    """
    wh = warehouse or new_warehouse(spark, "refresh")
    built = tables_from(*stored_bodies(spark, base, country, run_id=latest_run_id(spark, base)))
    for t in TABLE_ORDER:
        wh.replace(CONTRACTS[t], built[t])
    report = None
    for t in TABLE_ORDER:
        a = audit(t, wh.table(t), CONTRACTS[t])
        report = a if report is None else report.unionByName(a)
    wh.replace(CONTRACT_REPORT, report)  # the key and length contract, checked again on the new tables
    return _table_counts(wh, TABLE_ORDER, "rows")


def _table_counts(wh: Warehouse, names: list[str], col: str) -> DataFrame:
    out = None
    for t in names:
        c = wh.table(t).agg(F.count(F.lit(1)).cast("bigint").alias(col)).select(F.lit(t).alias("table"), col)
        out = c if out is None else out.unionByName(c)
    return out


# ---------------------------------------------------------------- upserts

def upsert_keep_ids(target: DataFrame, staging: DataFrame, run_order: list[str] | None = None) -> DataFrame:
    """Countries upserted by exact name: known names keep their (smallest) id and take staged attributes;
    new names get ids after the current maximum, in run order then code-point order of name (nulls last).

    ``target`` and ``staging`` carry name, codeCountry, flag (target also idCountry). The maximum id is one
    scalar read on the driver.
    """
    if not run_order:
        staging, run_order = staging.withColumn("_run", F.lit(0)), ["_run"]
    order = F.struct(*run_order)
    named = staging.where(F.col("name").isNotNull())
    per_name = named.groupBy("name").agg(
        F.max_by(F.struct("codeCountry", "flag"), order).alias("a"), F.min(order).alias("first"))
    found = target.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("idCountry").alias("idCountry"))
    matched = per_name.join(found, "name", "left")
    old = matched.where(F.col("idCountry").isNotNull()).select("idCountry", "name", "a.codeCountry", "a.flag")
    new = matched.where(F.col("idCountry").isNull()).select("first", "name", "a.codeCountry", "a.flag").unionByName(
        staging.where(F.col("name").isNull()).select(order.alias("first"), "name", "codeCountry", "flag"))
    top = target.agg(F.max("idCountry")).first()[0] or 0
    numbered = sequential_ids(new, [F.col("first").asc(), F.col("name").asc_nulls_last()], "idCountry", top + 1)
    kept = target.join(named.select("name").distinct(), "name", "left_anti")
    cols = ["idCountry", "name", "codeCountry", "flag"]
    return kept.select(*cols).unionByName(old.select(*cols)).unionByName(numbered.select(*cols))


def _latest_run_tables(spark: SparkSession, base: str, country: str | None) -> dict[str, DataFrame]:
    return tables_from(*run_bodies(spark, base, country, run_id=latest_run_id(spark, base)))


def _target(spark: SparkSession, base: str, name: str) -> DataFrame:
    contract = CONTRACTS[name]
    return read_table(spark, base, f"final_{name}").select(*contract.names)


def team_key_upsert(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the latest run's teams into final_teams by idTeam, published as one new version."""
    wh = warehouse or new_warehouse(spark, "teams_upsert")
    if not wh.exists("final_teams"):
        wh.publish("final_teams", _target(spark, base, "teams"), TEAMS)
    staging = _latest_run_tables(spark, base, country)["teams"].select(*TEAMS.names)
    wh.publish("final_teams", delete_insert(wh.table("final_teams"), staging, ["idTeam"], flag="from_staging"))
    return wh.table("final_teams")


def _without_key(venues: DataFrame) -> DataFrame:
    """Quarantine rows for venues without an id: where they were delivered, and what they say."""
    return venues.where(F.col("idVenue").isNull()).select(
        F.lit("venues").alias("source"), "fetch_id", "entry_pos", F.lit("null_key").alias("reason"),
        F.to_json(F.struct(*VENUES.names)).alias("entry"))


def venue_upsert_atomic(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the latest run's venues by idVenue as one all-or-nothing change; null ids are quarantined."""
    wh = warehouse or new_warehouse(spark, "venues_upsert")
    if not wh.exists("final_venues"):
        wh.publish("final_venues", _target(spark, base, "venues"), VENUES)
    staging = _latest_run_tables(spark, base, country)["venues"]
    wh.append(QUARANTINE, _without_key(staging))
    keyed = staging.where(F.col("idVenue").isNotNull()).select(*VENUES.names)
    wh.publish("final_venues", delete_insert(wh.table("final_venues"), keyed, ["idVenue"], flag="from_staging"))
    return wh.table("final_venues")


def country_upsert_keep_ids(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the latest run's countries into final_countrys by name, keeping existing ids."""
    wh = warehouse or new_warehouse(spark, "countries_upsert")
    if not wh.exists("final_countrys"):
        wh.publish("final_countrys", _target(spark, base, "countrys"), COUNTRYS)
    staging = _latest_run_tables(spark, base, country)["countrys"]
    wh.publish("final_countrys", upsert_keep_ids(wh.table("final_countrys"), staging), COUNTRYS)
    return wh.table("final_countrys")


def staged_upsert_load(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Stage four dimensions from every run, upsert them into the final tables in run order, replace standings.

    Runs are ordered by their listing's fetched_at, then run_id; applying them
    as one set-based step equals applying them one by one. Each final table is
    published as a new version on its own, so a failed upsert leaves that
    table as it was.
    """
    wh = warehouse or new_warehouse(spark, "staged")
    for name in ["leagues", "teams", "venues", "countrys"]:
        if not wh.exists(f"final_{name}"):
            wh.publish(f"final_{name}", _target(spark, base, name), CONTRACTS[name])
    listings, teams, standings = stored_bodies(spark, base, country)
    runs = listings.select("run_id", F.col("env_fetched_at").alias("run_fetched_at"))
    built = tables_from(listings, teams, standings)
    dims = ["leagues", "teams", "venues", "countrys"]
    staging = {d: CONTRACTS[d].with_lineage(RUN_ID, RUN_FETCHED_AT) for d in dims}
    staging["venues"] = VENUES.with_lineage(RUN_ID, RUN_FETCHED_AT, Col("fetch_id", "BIGINT"), Col("entry_pos", "INT"))
    wh.reset(staging.values(), prefix="stg_")
    for d in dims:
        wh.append(staging[d], built[d].join(runs, "run_id"), prefix="stg_")
    order = ["run_fetched_at", "run_id"]
    stg_venues = wh.table("stg_venues")
    wh.append(QUARANTINE, _without_key(stg_venues))
    for d in ["leagues", "teams", "venues"]:
        stg = wh.table(f"stg_{d}")
        if d == "venues":
            stg = stg.where(F.col("idVenue").isNotNull())
        result = delete_insert_runs(wh.table(f"final_{d}"), stg.select(*CONTRACTS[d].names, *order),
                                    list(DIMENSIONS[d]), order)
        wh.publish(f"final_{d}", result, CONTRACTS[d])
    countries = upsert_keep_ids(wh.table("final_countrys"),
                                wh.table("stg_countrys").select("name", "codeCountry", "flag", *order), order)
    wh.publish("final_countrys", countries, COUNTRYS)
    last_standings = built["standings"].where(F.col("run_id") == latest_run_id(spark, base))
    wh.publish("final_standings", last_standings, STANDINGS)
    finals = [f"final_{t}" for t in TABLE_ORDER]
    return _table_counts(wh, finals, "rows_after")


def league_season_accumulation(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Add every run's leagues to final_leagues, one row for each league and season, published as one new version.

    A run sets a row for each season that it lists (the first place in the listing counts) and replaces all rows of that
    league and season; other rows stay. ``source_run_id`` is the run that last set a row, null for rows kept from before.
    """
    wh = warehouse or new_warehouse(spark, "seasons")
    if not wh.exists("final_leagues"):
        wh.publish("final_leagues", _target(spark, base, "leagues").withColumn("source_run_id", F.lit(None).cast("bigint")))
    entries = league_envelopes(spark, base).select("run_id", "env_fetched_at", F.posexplode("entries").alias("pos", "e"))
    seasons = entries.select("run_id", "env_fetched_at", "pos", "e", F.posexplode("e.seasons").alias("season_pos", "s")).select(
        "run_id", "env_fetched_at", "pos", "season_pos", F.col("run_id").alias("source_run_id"), F.col("e.league.id").alias("idLeague"),
        F.col("e.league.name").alias("name"), F.coalesce("e.country.code", F.lit(T.NULL_COUNTRY_CODE)).alias("codeCountry"),
        F.col("e.league.logo").alias("logo"), F.col("s.year").alias("season"), F.col("e.league.type").alias("type"),
        F.col("s.start").alias("startLeague"), F.col("s.end").alias("endLeague"))
    keys, order = ["idLeague", "season"], ["env_fetched_at", "run_id"]
    columns = [*LEAGUES.names, "source_run_id"]
    staged = earliest_by(seasons.dropna(subset=keys), [*order, *keys], ["pos", "season_pos"], [c for c in columns if c not in keys])
    wh.publish("final_leagues", delete_insert_runs(wh.table("final_leagues"), staged.select(*columns, *order), keys, order).select(*columns))
    return wh.table("final_leagues")


# ---------------------------------------------------------------- standings layouts

ROWS_PER_BUCKET = 1_000_000


def bucketed_standings_write(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                             warehouse: Warehouse | None = None, buckets: int | None = None) -> DataFrame:
    """Write the standings table bucketed by idTeam and sorted by rank within buckets; read it back.

    Joins and aggregations on idTeam against an equally bucketed table then
    need no shuffle. Without ``buckets`` there is one for every million rows.
    """
    wh = warehouse or new_warehouse(spark, "bucketed")
    rows = materialize(T.standings_table(spark, base, country), "standings")
    contract = STANDINGS.with_layout(buckets or -(-rows.count() // ROWS_PER_BUCKET) or 1).with_lineage(RUN_ID)
    wh.replace(contract, rows)
    return wh.table("standings").select("run_id", *STANDINGS.names)


def standings_snapshot_refresh(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                               path: str | None = None, dates: list[str] | None = None) -> DataFrame:
    """Standings of the last daily run of each date, written partitioned by run_date.

    Only the partitions being written are overwritten (dynamic partition
    overwrite), so rerunning a date replaces exactly its own partition.
    ``dates`` limits a rerun to some dates; the latest partition is the
    current table (:func:`current_snapshot`).
    """
    from feedloom.plans.standings import daily_snapshots

    target = path or fresh_subdir(spark, "standings_snapshots")
    rows = daily_snapshots(spark, base, country)
    if dates:
        rows = rows.where(F.col("run_date").cast("string").isin(list(dates)))
    rows.select("run_id", *STANDINGS.names, "run_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(target)
    back = spark.read.parquet(target)
    return back.select("run_date", "run_id", *STANDINGS.names)


def current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest run_date partition of a snapshot folder (partition pruning reads only that folder)."""
    snaps = spark.read.parquet(path)
    latest = snaps.agg(F.max("run_date")).first()[0]
    return snaps.where(F.col("run_date") == F.lit(latest))


# ---------------------------------------------------------------- audits and external warehouses

FINAL_CONTRACTS = {f"final_{n}": CONTRACTS[n] for n in ["leagues", "teams", "venues", "countrys"]}


def contract_audit(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Not-null, maximum-length and duplicate-key counts of the four final tables; rows stay unchanged.

    With ``strict`` any positive count raises :class:`~feedloom.operators.contract.ContractViolation`.
    """
    out = None
    for table, contract in FINAL_CONTRACTS.items():
        a = audit(table, read_table(spark, base, table), contract)
        out = a if out is None else out.unionByName(a)
    if strict:
        assert_clean(out)
    return out


def warehouse_contract_repair(spark: SparkSession, base: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish copies of the final tables with one valid row per key: the newest, kept whole.

    A row is valid if it meets the contract's not-null columns and lengths. All other rows go to
    ``<table>_set_aside`` with a reason. Returns, for each key kept, the kept row's loaded_at and how many
    other rows it had.
    """
    wh = warehouse or new_warehouse(spark, "repaired")
    report = None
    for table, contract in FINAL_CONTRACTS.items():
        given = read_table(spark, base, table)
        columns, key = given.columns, contract.key[0]
        loaded = F.col("loaded_at") if "loaded_at" in columns else F.lit(None).cast("timestamp_ntz")
        null = [F.col(c.name).isNull() for c in contract.columns if c.not_null]
        long = [F.coalesce(F.char_length(c.name) > c.max_length, F.lit(False)) for c in contract.columns if c.max_length]
        fault = F.when(reduce(or_, null), "null").when(reduce(or_, long), "too_long")
        # stored with their numbers, so that equal rows can be told apart
        rows = materialize(given.withColumns({"_row": F.monotonically_increasing_id(), "reason": fault}), table)
        newest = rows.where("reason is null").groupBy(key).agg(F.max_by(
            F.struct("_row", loaded.alias("loaded_at")), F.struct(F.coalesce(loaded, F.lit("1970-01-01").cast("timestamp_ntz")), "_row")).alias("kept"))
        kept = newest.select(F.col("kept._row").alias("_row"))
        wh.publish(table, rows.join(kept, "_row", "left_semi").select(*columns))
        aside = rows.join(kept, "_row", "left_anti").withColumn("reason", F.coalesce("reason", F.lit("superseded")))
        wh.publish(f"{table}_set_aside", aside.select(*columns, "reason"))
        sizes = rows.groupBy(key).agg((F.count("*") - 1).alias("set_aside"))
        part = newest.join(sizes, key).select(F.lit(table).alias("table"), F.col(key).alias("key"),
                                              F.col("kept.loaded_at").alias("loaded_at"), "set_aside")
        report = part if report is None else report.unionByName(part)
    return report


def set_up_warehouse(wh: Warehouse) -> DataFrame:
    """Create missing load tables, reset the staging tables and recreate the final tables empty.

    Load tables keep their rows. The four final dimensions are clones of their staging tables; the final standings
    are stored by team and sorted by rank. Returns every table's columns and row count.
    """
    staged = [CONTRACTS[name] for name in ("leagues", "teams", "venues", "countrys")]
    wh.create_tables([*staged, STANDINGS])
    wh.reset(staged, prefix="stg_")
    for contract in staged:
        wh.clone_empty(f"stg_{contract.name}", f"final_{contract.name}")
    wh.reset([STANDINGS], prefix="final_")
    lengths = {c.name: {col.name: col.max_length for col in c.columns} for c in CONTRACTS.values()}
    rows = []
    for table in [*CONTRACTS, *(f"final_{name}" for name in CONTRACTS), *(f"stg_{c.name}" for c in staged)]:
        stored = wh.table(table)
        count = stored.count()
        rows += [(table, i + 1, name, kind, lengths[table.split("_")[-1]][name], count)
                 for i, (name, kind) in enumerate(stored.dtypes)]
    return wh.spark.createDataFrame(rows, "table string, position int, column string, type string, max_length int, rows bigint")


def jdbc_warehouse_append(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                          url: str | None = None, schema: str = "WAREHOUSE",
                          driver: str = JDBC_DRIVER_DERBY) -> DataFrame:
    """Append every run's five tables to ``schema`` of a JDBC database; row counts read back per table.

    Without ``url`` the tables go to a fresh in-memory embedded database that
    only this process sees (for local runs and tests).
    """
    url = url or f"jdbc:derby:memory:feedloom_{uuid.uuid4().hex[:12]};create=true"
    built = tables_from(*stored_bodies(spark, base, country))
    counts = []
    for t in TABLE_ORDER:
        contract = CONTRACTS[t].with_lineage(RUN_ID)
        jdbc_append(built[t], url, f"{schema}.{t.upper()}", contract, driver)
        n = (spark.read.format("jdbc").option("url", url).option("driver", driver)
             .option("query", f"SELECT COUNT(*) AS N FROM {schema}.{t.upper()}").load().first()[0])
        counts.append((t, int(n)))
    return spark.createDataFrame(counts, "table string, rows bigint")
