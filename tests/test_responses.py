"""Odd response bodies, and reports over them, against Python's own JSON parser. All bodies written here are made up."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedloom.functions.envelope import TEAM_ENTRY, decode, with_usable
from feedloom.plans import  inventory, standings
from feedloom.session import materialize

GOOD = '{"response": [{"team": {"id": 1, "name": "A"}, "venue": {"id": 2}}], "errors": []}'
BODIES = {  # body: usable, names
    GOOD: (True, ["A"]),
    f"\n\t{GOOD}\n ": (True, ["A"]),
    f"{GOOD} more": (False, None),
    f"{GOOD}{GOOD}": (False, None),
    f"[{GOOD}]": (False, None),
    GOOD[:-9]: (False, None),
    '{"response": [7, {"team": {"name": "B"}}]}': (True, [None, "B"]),
    '{"response": [{"team": {"name": 123}}, {"team": {"name": {"x": 1}}}, {"team": {"name": "\\"name\\": 5"}}]}': (True, [None, None, '"name": 5']),
    '{"response": [{"team": {"name": {"a": "x}y"}}}, {"team": {"name": "B"}}]}': (True, [None, "B"]),
    '{"response": [{"team": {"name": ["]", {"a": {"b": "\\"}"}}]}}, {"team": {"name": "{}"}}]}': (True, [None, "{}"]),
    '{"response": [{"team": {"name": {"a": {"b": {"c": 1}}}}}, {"team": {"name": true}}, {"team": {"name": ""}}]}': (True, [None, None, ""]),
    '{"response": [{"team": {"name": {"a": 1, "a": 2}}}, {"team": {"name": "B"}}]}': (True, [None, "B"]),
    '{"response": [], "errors": "[text"}': (True, []),
    '{"response": [], "errors": {"limit": "reached"}}': (False, []),
    '{"response": {}}': (False, None),
    "<html>": (False, None),
}


def test_usable_bodies_and_text_members(spark):
    rows = spark.createDataFrame([(200, b) for b in BODIES] + [(200, None), (500, GOOD)], "status int, body string")
    found = decode(rows, TEAM_ENTRY).select("status", "body", "usable", F.transform("env.response", lambda e: e["team"]["name"])).collect()
    assert {r[1]: (r[2], r[3]) for r in found if r[1] and r[0] == 200} == BODIES
    assert not any(r[2] for r in found if r[0] == 500 or r[1] is None)


def _calls(folder, table):
    seen = {}
    for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        try:
            body = json.loads(row["body"] or "")
        except ValueError:
            continue
        row["parsed"] = body
        usable = row["status"] == 200 and isinstance(body, dict) and isinstance(body.get("response"), list)
        row["usable"] = usable and not (isinstance(body.get("errors"), (list, dict)) and body["errors"])
        seen[row["fetch_id"]] = row
    return sorted(seen.values(), key=lambda r: (r["fetched_at"], r["fetch_id"]))


def test_season_statistics(spark, sf0001):
    country, season = "Argentina", 2023
    listing = [c for c in _calls(sf0001, "league_feed") if c["usable"]][-1]["parsed"]["response"]
    leagues = {}
    for e in listing:
        if e["country"]["name"] == country and any(s["year"] == season and (s["coverage"] or {}).get("standings") for s in e["seasons"]):
            leagues.setdefault(e["league"]["id"], e["league"]["name"])
    latest = {(t, c["league_id"]): c["parsed"]["response"] for t in ("team_feed", "standing_feed")
              for c in _calls(sf0001, t) if c["usable"] and c["season"] == season}
    want = set()
    for league, name in leagues.items():
        teams = {}
        for e in latest.get(("team_feed", league), []):
            teams.setdefault(e["team"]["id"], (e["team"]["name"], (e["venue"] or {}).get("name")))
        for g, group in enumerate((latest.get(("standing_feed", league)) or [{"league": {"standings": []}}])[0]["league"]["standings"]):
            for i, r in enumerate(group):
                want.add((league, name, g, i, r["team"]["id"], *teams.get(r["team"]["id"], (None, None)), r["points"]))
    found = standings.season_team_statistics(spark, sf0001).select(
        "idLeague", "league_name", "group_pos", "row_pos", "idTeam", "team_name", "venue_name", "points").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_value_types():
    found = inventory.value_types('{"a": [1, 2.5, {"b": null}], "a": "x", "c": {}, "d": true}')
    assert found == {("$", "object"): 1, ("$.a", "array"): 1, ("$.a", "string"): 1, ("$.a[]", "number"): 2, ("$.a[]", "object"): 1,
                     ("$.a[].b", "null"): 1, ("$.c", "object"): 1, ("$.d", "boolean"): 1}
    assert inventory.value_types("1 2") is inventory.value_types(None) is inventory.value_types("[NaN]") is None


def test_few_bodies_are_objects_at_a_time():
    n = 3 * inventory.SLICE_ROWS + 1
    batch = pa.RecordBatch.from_pydict({"source": ["f"] * n, "fetch_id": list(range(n)), "run_date": [None] * n, "body": ["{}"] * n})
    found = list(inventory._inventory(iter([batch])))
    assert max(b.num_rows for b in found) == inventory.SLICE_ROWS
    assert [i for b in found for i in b.column("fetch_id").to_pylist()] == list(range(n))


def test_choosing_calls_parses_each_body_once(spark):
    feed = spark.createDataFrame([(1, 200, '{"response": []}'), (2, 200, "[]"), (3, 500, '{"response": []}')], "fetch_id long, status int, body string")
    usable = with_usable(feed).where("usable").select("fetch_id")
    assert [r[0] for r in usable.collect()] == [1]
    assert usable._jdf.queryExecution().optimizedPlan().toString().count('{"body":') == 1
