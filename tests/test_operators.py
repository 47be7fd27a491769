"""Operators on small rows built here, odd cases included, checked against direct Python versions."""

import datetime as dt
import json
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions.envelope import ENTRY_SCHEMAS, decode
from feedloom.operators.components import bipartite_components
from feedloom.operators.keys import sequential_ids
from feedloom.operators.latest import earliest_by, latest_by
from feedloom.operators.sequence import previous_in_order, versions
from feedloom.operators.upsert import delete_insert, delete_insert_runs
from feedloom.plans.tables import standings_from

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2024, 3, 4)


def test_latest_and_earliest_keep_whole_rows_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 7, None), (None, 1, "n1"), (None, 2, "n2"), (2, 3, "x")], "k long, o int, v string")
    latest = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["o"], ["v"]).collect()}
    earliest = {r["k"]: r["v"] for r in earliest_by(df, ["k"], ["o"], ["v"]).collect()}
    assert latest == {1: None, None: "n2", 2: "x"}
    assert earliest == {1: "a", None: "n1", 2: "x"}


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=1, max_size=60, unique=True), st.integers(1, 7))
def test_sequential_ids_are_gap_free_in_order(spark, values, slices):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(3)
    got = sorted((r["id"], r["v"]) for r in sequential_ids(df, [F.col("v")], "id", 10, slices).collect())
    assert got == list(zip(range(10, 10 + len(values)), sorted(values)))


def _events():
    # one hot key with many rows spread over many hours, plus sparse keys
    row = st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 200), st.sampled_from(["a", "b", None]))
    return st.lists(row, min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(_events())
def test_previous_and_versions_match_python(spark, rows):
    df = spark.createDataFrame([(k, T0 + dt.timedelta(minutes=17 * m), m, s) for k, m, s in rows],
                               "k long, t timestamp_ntz, m int, s string")
    bucket = F.date_trunc("hour", "t")
    prev = {(r["k"], r["m"]): r["prev_s"] for r in previous_in_order(df, ["k"], ["t", "m"], ["s"], bucket).collect()}
    vers = {(r["k"], r["m"]): r["version"] for r in versions(df, ["k"], ["t", "m"], ["s"], bucket).collect()}
    by_key = defaultdict(list)
    for k, m, s in rows:
        by_key[k].append((m, s))
    for k, items in by_key.items():
        items.sort()
        version = 0
        for i, (m, s) in enumerate(items):
            expected_prev = items[i - 1][1] if i else None
            assert prev[(k, m)] == expected_prev
            if i == 0 or s != items[i - 1][1]:
                version += 1
            assert vers[(k, m)] == version


def test_delete_insert_null_keys_never_match(spark):
    target = spark.createDataFrame([(1, "old"), (None, "old-null"), (2, "keep")], "id long, v string")
    staging = spark.createDataFrame([(1, "new"), (1, "dup"), (None, "new-null")], "id long, v string")
    got = sorted((r["id"] or 0, r["v"], r["from_staging"]) for r in
                 delete_insert(target, staging, ["id"], flag="from_staging").collect())
    assert got == [(0, "new-null", True), (0, "old-null", False), (1, "dup", True), (1, "new", True),
                   (2, "keep", False)]


def test_runs_applied_at_once_equal_one_by_one(spark):
    target = spark.createDataFrame([(1, "t"), (2, "t"), (None, "t")], "id long, v string")
    staged = [(1, "r1", 1), (3, "r1", 1), (None, "r1", 1), (1, "r2", 2), (1, "r2b", 2), (None, "r2", 2)]
    staging = spark.createDataFrame(staged, "id long, v string, run int")
    at_once = sorted(tuple(r) for r in delete_insert_runs(target, staging, ["id"], ["run"]).fillna(0).collect())
    step = target
    for run in (1, 2):
        step = delete_insert(step, staging.where(F.col("run") == run).drop("run"), ["id"])
    assert at_once == sorted(tuple(r) for r in step.fillna(0).collect())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(100, 112)), min_size=1, max_size=40))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "l long, r long")
    got = {r["l"]: r["component"] for r in bipartite_components(df, "l", "r").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(("L", a))] = find(("R", b))
    groups = defaultdict(list)
    for a, _ in edges:
        groups[find(("L", a))].append(a)
    assert got == {a: min(groups[find(("L", a))]) for a, _ in edges}


def _standings_body(groups):
    # made up for the test: a standings body with the given groups of team ids
    rows = [[{"rank": i + 1, "team": {"id": t}, "points": 3, "goalsDiff": 0, "group": "G"} for i, t in enumerate(g)]
            if g is not None else None for g in groups]
    return json.dumps({"results": 1, "errors": [], "response": [{"league": {"id": 7, "standings": rows}}]})


def test_standings_ids_skip_empty_and_null_groups(spark):
    bodies = [(1, 0, 7, 2024, _standings_body([[11, 12], [], None, [13]])),
              (1, 1, 8, 2024, _standings_body([[21]])),
              (2, 0, 7, 2024, _standings_body([[], [31, 32]]))]
    feed = spark.createDataFrame(
        [(100 + i, run, 7 if lg == 7 else 8, 2024, 200, T0, body) for i, (run, _, lg, _, body) in enumerate(bodies)],
        "fetch_id long, run_id long, league_id long, season int, status int, fetched_at timestamp_ntz, body string")
    chosen = decode(feed, ENTRY_SCHEMAS["standing_feed"]).select(
        "run_id", "league_id", "season", "fetch_id", "fetched_at", F.col("env.results").alias("results"),
        F.col("env.response").alias("entries"))
    requests = spark.createDataFrame([(1, 0, 7, 2024), (1, 1, 8, 2024), (2, 0, 7, 2024)],
                                     "run_id long, request_seq int, league_id long, season int")
    got = sorted((r["run_id"], r["idStanding"], r["idTeam"]) for r in standings_from(requests.join(chosen, ["run_id", "league_id", "season"])).collect())
    assert got == [(1, 1, 11), (1, 2, 12), (1, 3, 13), (1, 4, 21), (2, 1, 31), (2, 2, 32)]


def test_decode_marks_unusable_bodies_and_nulls_wrong_types(spark):
    # made up for the test: a good body, a cut-off body, an error body, an HTML body and a wrong-typed leaf
    good = '{"results": 1, "errors": [], "response": [{"team": {"id": 5, "founded": "1905"}, "venue": null}]}'
    rows = [(1, 200, good), (2, 200, good[:40]), (3, 200, '{"errors": {"requests": "limit"}, "response": []}'),
            (4, 502, "<html>bad gateway</html>"), (5, 429, None), (6, 200, '{"errors": [], "results": 0}')]
    df = decode(spark.createDataFrame(rows, "fetch_id long, status int, body string"), ENTRY_SCHEMAS["team_feed"])
    usable = {r["fetch_id"]: r["usable"] for r in df.collect()}
    assert usable == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    entry = df.where("fetch_id = 1").select(F.col("env.response")[0].alias("e")).first()["e"]
    assert entry["team"]["id"] == 5 and entry["team"]["founded"] is None and entry["venue"] is None


def test_clone_empty_keeps_columns_and_layout(spark, tmp_path):
    from feedloom.sources.warehouse import STANDINGS, Warehouse
    wh = Warehouse(spark, "clone_test", str(tmp_path / "wh"))
    wh.create_tables([STANDINGS], prefix="stg_")
    wh.clone_empty("stg_standings", "final_standings")
    assert wh.table("final_standings").columns == wh.table("stg_standings").columns
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {wh.q('final_standings')}").collect()}
    assert "idTeam" in desc["Bucket Columns"] and wh.table("final_standings").count() == 0


@SETTINGS
@given(_events())
def test_next_in_order_matches_python(spark, rows):
    from feedloom.operators.sequence import next_in_order
    df = spark.createDataFrame([(k, T0 + dt.timedelta(minutes=17 * m), m, s) for k, m, s in rows],
                               "k long, t timestamp_ntz, m int, s string")
    got = {(r["k"], r["m"]): r["next_s"] for r in next_in_order(df, ["k"], ["t", "m"], ["s"], "t").collect()}
    by_key = defaultdict(list)
    for k, m, s in rows:
        by_key[k].append((m, s))
    for k, items in by_key.items():
        items.sort()
        for i, (m, _) in enumerate(items):
            assert got[(k, m)] == (items[i + 1][1] if i + 1 < len(items) else None)


def test_standings_ids_do_not_depend_on_partitioning(spark, sf001):
    from feedloom.plans.tables import standings_table
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in standings_table(spark, sf001).fillna(-1).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
