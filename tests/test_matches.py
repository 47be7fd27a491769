"""Match results, grounds and accumulated seasons against plain Python over the same bodies."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedloom.plans.loads import league_season_accumulation, new_warehouse
from feedloom.plans.matches import HOME_ROWS, TOTALS, ground_home_statistics, match_results_from_standings
from tests.test_responses import _calls


def _whole(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def _at(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _groups(call):
    entries = call["parsed"]["response"]
    return _at(entries[0], "league.standings") or [] if entries else []


@pytest.fixture(params=["odd", "sf0001"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_match_results(spark, folder):
    last, expected = {}, Counter()
    for call in _calls(folder, "standing_feed"):
        for pos, group in enumerate(_groups(call) if call["usable"] else []):
            seen = set()
            for row in group or []:
                team, totals = _whole(_at(row, "team.id")), [_whole(_at(row, path)) for path in TOTALS.values()]
                if team is None or team in seen:
                    continue
                seen.add(team)
                if None in totals:
                    continue
                key = (call["league_id"], call["season"], pos, team)
                before = last.get(key)
                last[key] = totals
                if before and totals[0] + totals[1] > before[0] + before[1]:
                    expected[(*key, call["fetch_id"], call["fetched_at"], *(a - b for a, b in zip(totals, before)))] += 1
    assert Counter(map(tuple, match_results_from_standings(spark, folder).collect())) == expected != Counter()


def test_grounds_are_joined_without_a_shuffle(spark, folder):
    latest = {t: {(c["league_id"], c["season"]): c for c in _calls(folder, t) if c["usable"]} for t in ("standing_feed", "team_feed")}
    found = defaultdict(lambda: [set(), None, None, None, None])
    for key, call in latest["standing_feed"].items():
        grounds = {}
        for entry in latest["team_feed"].get(key, {"parsed": {"response": []}})["parsed"]["response"]:
            grounds.setdefault(_at(entry, "team.id"), _whole(_at(entry, "venue.id")))
        for row in (r for g in _groups(call) for r in g or []):
            team = _at(row, "team.id")
            ground = grounds.get(team)
            if team is None or ground is None:
                continue
            record = found[ground, key[1]]
            record[0].add(team)
            for i, path in enumerate(["played", "win", "goals.for", "goals.against"], 1):
                value = _whole(_at(row, f"home.{path}"))
                record[i] = record[i] if value is None else (record[i] or 0) + value
    expected = {(*key, len(r[0]), *r[1:]) for key, r in found.items()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = new_warehouse(spark, "grounds_test")
        rows = ground_home_statistics(spark, folder, wh, buckets=4)
        below = rows._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[1]
        assert "Exchange" not in below and below.count("Bucketed: true") == 2
        assert {tuple(r) for r in rows.collect()} == expected
        assert wh.table(HOME_ROWS.name).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_leagues_accumulate_their_seasons(spark, folder):
    columns = ["idLeague", "name", "codeCountry", "logo", "season", "type", "startLeague", "endLeague"]
    table = [(*(r[c] for c in columns), None) for r in pq.read_table(f"{folder}/final_leagues.parquet").to_pylist()]
    runs = {c["run_id"]: c for c in _calls(folder, "league_feed") if c["usable"]}
    for run_id, call in sorted(runs.items(), key=lambda x: (x[1]["fetched_at"], x[0])):
        rows = {}
        for entry in call["parsed"]["response"]:
            for season in _at(entry, "seasons") or []:
                key = (_at(entry, "league.id"), _whole(_at(season, "year")))
                if None not in key:
                    code = _at(entry, "country.code")
                    rows.setdefault(key, (key[0], _at(entry, "league.name"), "WO" if code is None else code, _at(entry, "league.logo"), key[1],
                                          _at(entry, "league.type"), season.get("start"), season.get("end"), run_id))
        table = [r for r in table if (r[0], r[4]) not in rows] + list(rows.values())
    assert Counter(map(tuple, league_season_accumulation(spark, folder).collect())) == Counter(table)
