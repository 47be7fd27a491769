"""Loads read back what the table builders produce; upserts match their reference SQL and fail safely."""

import pytest
from pyspark.sql import functions as F

from feedloom.operators.upsert import delete_insert
from feedloom.plans import feeds
from feedloom.plans import loads as L
from feedloom.plans import reference_sql as Q
from feedloom.plans.requests import league_envelopes
from feedloom.sources.warehouse import CONTRACTS, VENUES, Warehouse
from tests.conftest import assert_same_rows

CASES = [
    (L.team_key_upsert, Q.TEAM_KEY_UPSERT_SQL),
    (L.venue_upsert_atomic, Q.VENUE_UPSERT_ATOMIC_SQL),
    (L.country_upsert_keep_ids, Q.COUNTRY_UPSERT_KEEP_IDS_SQL),
    (L.contract_audit, Q.CONTRACT_AUDIT_SQL),
    (L.bucketed_standings_write, Q.BUCKETED_STANDINGS_WRITE_SQL),
    (L.standings_snapshot_refresh, Q.STANDINGS_SNAPSHOT_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v) for v in r))


def _summary(spark, base):
    return {r["run_id"]: r for r in feeds.run_summary(spark, base).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_append_counts_equal_built_tables(spark, request, folder):
    base = request.getfixturevalue(folder)
    summary = _summary(spark, base)
    got = {(r["run_id"], r["table"]): r["rows_appended"] for r in L.daily_append_load(spark, base).collect()}
    assert len(got) == 5 * len(summary)
    for run_id, row in summary.items():
        for t in L.TABLE_ORDER:
            assert got[(run_id, t)] == row[t], (run_id, t)


def test_full_refresh_twice_gives_latest_run_tables(spark, odd):
    summary = _summary(spark, odd)
    env = league_envelopes(spark, odd)
    latest = env.orderBy(F.col("env_fetched_at").desc(), F.col("env_fetch_id").desc()).first()["run_id"]
    wh = L.new_warehouse(spark, "refresh_test")
    first = {r["table"]: r["rows"] for r in L.full_refresh_load(spark, odd, warehouse=wh).collect()}
    second = {r["table"]: r["rows"] for r in L.full_refresh_load(spark, odd, warehouse=wh).collect()}
    assert first == second == {t: summary[latest][t] for t in L.TABLE_ORDER}
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {wh.q(wh.stored('standings'))}").collect()}
    assert desc["Num Buckets"] == "8" and "idTeam" in desc["Bucket Columns"] and "rank" in desc["Sort Columns"]


def test_bucketed_write_has_layout(spark, sf001):
    wh = L.new_warehouse(spark, "bucket_test")
    L.bucketed_standings_write(spark, sf001, warehouse=wh, buckets=4)
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {wh.q(wh.stored('standings'))}").collect()}
    assert desc["Num Buckets"] == "4" and "idTeam" in desc["Bucket Columns"] and "rank" in desc["Sort Columns"]


def test_staged_load_equals_runs_applied_one_by_one(spark, odd):
    wh = L.new_warehouse(spark, "staged_test")
    got = {r["table"]: r["rows_after"] for r in L.staged_upsert_load(spark, odd, warehouse=wh).collect()}
    env = league_envelopes(spark, odd)
    runs = [r["run_id"] for r in env.orderBy("env_fetched_at", "run_id").collect()]
    built = L.run_tables(spark, odd, envelopes=env)
    for name, key in [("leagues", "idLeague"), ("teams", "idTeam"), ("venues", "idVenue")]:
        target = L._target(spark, odd, name)
        for run in runs:
            stg = built[name].where(F.col("run_id") == run).select(*CONTRACTS[name].names)
            if name == "venues":
                stg = stg.where(F.col("idVenue").isNotNull())
            target = delete_insert(target, stg, [key]).checkpoint()
        expected = _sorted(tuple(r) for r in target.collect())
        published = _sorted(tuple(r) for r in wh.table(f"final_{name}").select(*CONTRACTS[name].names).collect())
        assert published == expected, name
        assert got[f"final_{name}"] == len(expected)
    countries = L._target(spark, odd, "countrys")
    for run in runs:
        stg = built["countrys"].where(F.col("run_id") == run).select("name", "codeCountry", "flag")
        countries = L.upsert_keep_ids(countries, stg).checkpoint()
    expected = _sorted(tuple(r) for r in countries.collect())
    assert _sorted(tuple(r) for r in wh.table("final_countrys").select(
        "idCountry", "name", "codeCountry", "flag").collect()) == expected
    assert got["final_standings"] == built["standings"].where(F.col("run_id") == runs[-1]).count()


def test_failed_publish_leaves_old_version(spark, sf001, scratch):
    wh = Warehouse(spark, "publish_test", scratch + "/wh")
    wh.publish("final_venues", L._target(spark, sf001, "venues"), VENUES)
    before = _sorted(tuple(r) for r in wh.table("final_venues").collect())
    broken = wh.table("final_venues").withColumn("name", F.raise_error(F.lit("injected failure")).cast("string"))
    with pytest.raises(Exception):
        wh.publish("final_venues", broken, VENUES)
    assert _sorted(tuple(r) for r in wh.table("final_venues").collect()) == before
    assert wh.versions("final_venues") == [1]


def test_upsert_is_idempotent_for_non_null_keys(spark, sf001):
    wh = L.new_warehouse(spark, "idem_test")
    once = L.team_key_upsert(spark, sf001, warehouse=wh).drop("from_staging")
    once_rows = _sorted(tuple(r) for r in once.collect())
    twice = L.team_key_upsert(spark, sf001, warehouse=wh).drop("from_staging")
    twice_rows = _sorted(tuple(r) for r in twice.collect())
    staged_null = L._latest_run_tables(spark, sf001, "Argentina")["teams"].where("idTeam IS NULL").count()
    assert len(twice_rows) == len(once_rows) + staged_null
    assert [r for r in twice_rows if r[0] is not None] == [r for r in once_rows if r[0] is not None]


def test_jdbc_append_counts(spark, sf0001):
    got = {r["table"]: r["rows"] for r in L.jdbc_warehouse_append(spark, sf0001).collect()}
    summary = _summary(spark, sf0001)
    assert got == {t: sum(r[t] for r in summary.values()) for t in L.TABLE_ORDER}


REPORT_CASES = [
    (L.daily_append_load, Q.DAILY_APPEND_LOAD_SQL),
    (L.full_refresh_load, Q.FULL_REFRESH_LOAD_SQL),
    (L.jdbc_warehouse_append, Q.JDBC_WAREHOUSE_APPEND_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
def test_load_reports_match_reference(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_run_summary_matches_reference(spark, odd):
    assert_same_rows(feeds.run_summary(spark, odd), Q.RUN_SUMMARY_SQL, odd)


def test_new_session_finds_the_latest_complete_version(spark, sf001, scratch):
    wh = Warehouse(spark, "attach_src", scratch + "/wh")
    wh.publish("final_venues", L._target(spark, sf001, "venues"), VENUES)
    wh.publish("final_venues", L._target(spark, sf001, "venues").limit(3), VENUES)
    reopened = Warehouse.attach(spark, "attach_dst", scratch + "/wh")
    assert reopened.table("final_venues").count() == 3
    assert reopened.versions("final_venues") == [1, 2]


def test_rerunning_a_date_replaces_only_its_partition(spark, sf001, scratch):
    path = scratch + "/snapshots"
    first = _sorted(tuple(r) for r in L.standings_snapshot_refresh(spark, sf001, path=path).collect())
    some_date = str(first[0][0])
    again = _sorted(tuple(r) for r in L.standings_snapshot_refresh(spark, sf001, path=path, dates=[some_date]).collect())
    assert again == first
    current = L.current_snapshot(spark, path)
    latest = max(r[0] for r in first)
    assert current.count() == sum(1 for r in first if r[0] == latest)


def test_strict_audit_raises_on_violations(spark, sf001):
    from feedloom.operators.contract import ContractViolation, assert_clean
    report = L.contract_audit(spark, sf001)
    positive = report.where("violations > 0").count()
    if positive:
        with pytest.raises(ContractViolation):
            assert_clean(report)
    clean = report.where("violations = 0")
    assert_clean(clean)


def test_a_failed_replacement_leaves_the_old_rows(spark, scratch):
    wh = Warehouse(spark, "replace_safely", scratch + "/wh")
    rows = spark.createDataFrame([(1, 2, "Ground", None, None, 5, None, None)], ", ".join(f"{c.name} {c.type}" for c in VENUES.columns))
    wh.append(VENUES, rows)
    wh.replace(VENUES, rows.union(rows))
    with pytest.raises(Exception):
        wh.replace(VENUES, rows.withColumn("name", F.raise_error(F.lit("no more"))))
    assert wh.table("venues").count() == 2
    wh.append(VENUES, rows)
    assert wh.table("venues").count() == 3


def test_one_valid_row_per_key_is_kept(spark, scratch, odd):
    wh = Warehouse(spark, "repair", scratch + "/wh")
    report = L.warehouse_contract_repair(spark, odd, wh).collect()
    for table, contract in L.FINAL_CONTRACTS.items():
        kept = wh.table(table)
        assert L.audit(table, kept, contract).where("violations > 0").isEmpty()
        given = spark.read.parquet(f"{odd}/{table}.parquet").count()
        assert kept.count() + wh.table(f"{table}_set_aside").count() == given
        assert kept.count() == sum(r["table"] == table for r in report)


def test_quarantined_venues_can_be_traced(spark, odd):
    wh = L.new_warehouse(spark, "traced")
    L.staged_upsert_load(spark, odd, country=None, warehouse=wh)
    aside = wh.table("quarantine").where("reason = 'null_key'")
    assert aside.count() == wh.table("stg_venues").where("idVenue is null").count() > 0
    assert aside.where("fetch_id is null or entry_pos is null or entry is null").isEmpty()


def test_a_failed_switch_keeps_a_plain_table(spark, scratch, monkeypatch):
    wh = Warehouse(spark, "switch_fails", scratch + "/wh")
    rows = spark.createDataFrame([(1, 2, "Ground", None, None, 5, None, None)], ", ".join(f"{c.name} {c.type}" for c in VENUES.columns))
    wh.append(VENUES, rows)

    def fail(*_):
        raise RuntimeError("no view")

    with monkeypatch.context() as patch:
        patch.setattr(wh, "_point", fail)
        with pytest.raises(RuntimeError):
            wh.replace(VENUES, rows.union(rows))
    assert wh.table("venues").count() == 1
    assert Warehouse.attach(spark, "switch_failed", scratch + "/wh").table("venues").count() == 1
    with monkeypatch.context() as patch:  # the session ends during the switch
        patch.setattr(wh, "_point", fail)
        run = spark.sql
        patch.setattr(type(spark), "sql", lambda self, text, *a, **b: fail() if "__v1` RENAME TO" in text else run(text, *a, **b))
        with pytest.raises(RuntimeError):
            wh.replace(VENUES, rows.union(rows))
    reopened = Warehouse.attach(spark, "switch_ended", scratch + "/wh")
    assert reopened.table("venues").count() == 1
    reopened.replace(VENUES, rows.union(rows))
    assert reopened.table("venues").count() == 2
