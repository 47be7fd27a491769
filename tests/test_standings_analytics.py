"""Standings analytics agree with their reference SQL; body versions match a direct Python walk."""

import json
from collections import defaultdict

import duckdb
import pytest

from feedloom.plans import reference_sql as Q
from feedloom.plans import standings as S
from tests.conftest import assert_same_rows

CASES = [
    (S.latest_standings_per_league, Q.LATEST_STANDINGS_PER_LEAGUE_SQL),
    (S.standings_as_of, Q.STANDINGS_AS_OF_SQL),
    (S.top_scoring_teams, Q.TOP_SCORING_TEAMS_SQL),
    (S.home_away_split, Q.HOME_AWAY_SPLIT_SQL),
    (S.standings_rank_changes, Q.STANDINGS_RANK_CHANGES_SQL),
    (S.group_leaders_daily, Q.GROUP_LEADERS_DAILY_SQL),
    (S.standings_consistency_check, Q.STANDINGS_CONSISTENCY_CHECK_SQL),
    (S.orphan_standing_teams, Q.ORPHAN_STANDING_TEAMS_SQL),
    (S.team_points_progression, Q.TEAM_POINTS_PROGRESSION_SQL),
    (S.league_table_completeness, Q.LEAGUE_TABLE_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


def _usable(status, body):
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("response"), list):
        return None
    if doc.get("errors"):
        return None
    return doc


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_body_versions_match_python_walk(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT fetch_id, league_id, season, fetched_at, status, body FROM '{base}/standing_feed.parquet'"
    ).fetchall()
    by_key = defaultdict(list)
    for fetch_id, league, season, at, status, body in rows:
        doc = _usable(status, body)
        if doc is not None:
            by_key[(league, season)].append((at, fetch_id, json.dumps(doc["response"], sort_keys=True)))
    expected = []
    for (league, season), calls in by_key.items():
        calls.sort()
        start = None
        for i, (at, _, canon) in enumerate(calls):
            if i == 0 or canon != calls[i - 1][2]:
                if start is not None:
                    expected.append((league, season, start, last, polls))
                start, polls = at, 0
            last = at
            polls += 1
        expected.append((league, season, start, last, polls))
    got = [(r["league_id"], r["season"], r["first_fetched_at"], r["last_fetched_at"], r["polls"])
           for r in S.standings_body_versions(spark, base).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_row_changes_match_python_walk(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT fetch_id, league_id, season, fetched_at, status, body FROM '{base}/standing_feed.parquet'"
    ).fetchall()
    by_key = defaultdict(list)
    for fetch_id, league, season, at, status, body in rows:
        doc = _usable(status, body)
        if doc is not None:
            by_key[(league, season)].append((at, fetch_id, doc["response"]))

    def int_or_none(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    def table_of(response):
        out = {}
        groups = response[0].get("league", {}).get("standings") if response and isinstance(response[0], dict) else None
        for g in groups if isinstance(groups, list) else []:
            for r in g if isinstance(g, list) else []:
                r = r if isinstance(r, dict) else {}
                team = int_or_none((r.get("team") or {}).get("id"))
                group = r.get("group") if isinstance(r.get("group"), str) else None
                if team is not None and (group, team) not in out:
                    out[(group, team)] = (int_or_none(r.get("rank")), int_or_none(r.get("points")),
                                          int_or_none((r.get("all") or {}).get("played")))
        return out

    expected = []
    for (league, season), calls in by_key.items():
        calls.sort(key=lambda c: (c[0], c[1]))
        firsts = [c for i, c in enumerate(calls)
                  if i == 0 or json.dumps(c[2], sort_keys=True) != json.dumps(calls[i - 1][2], sort_keys=True)]
        for prev, cur in zip(firsts, firsts[1:]):
            a, b = table_of(prev[2]), table_of(cur[2])
            for key in set(a) | set(b):
                if a.get(key) != b.get(key):
                    pa, cb = a.get(key, (None, None, None)), b.get(key, (None, None, None))
                    expected.append((league, season, cur[0], prev[0], key[0], key[1], pa[0], cb[0], pa[1], cb[1]))
    got = [tuple(r) for r in S.standings_row_changes(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
