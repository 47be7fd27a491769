"""Planned calls, and the API read as a table, against Python's own JSON parser."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feedloom.operators.calendar import call_calendar
from feedloom.plans.calls import country_grounds, history_backfill_calendar
from feedloom.sources.api import api_source, query_api
from tests.test_responses import _calls


def test_calendar_fills_days_and_minutes(spark):
    rows = call_calendar(spark.range(500), [F.col("id").desc()], per_day=30, per_minute=7, used=12).collect()
    for r in rows:
        place = 499 - r["id"] + 12
        assert (r["call_no"], r["day"], r["minute"]) == (500 - r["id"], place // 30 + 1, place % 30 // 7 + 1)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_backfill_calendar(spark, request, folder):
    folder = request.getfixturevalue(folder)
    listing = [c for c in _calls(folder, "league_feed") if c["usable"]][-1]["parsed"]["response"]
    landed = {e: {(c["league_id"], c["season"]) for f in feeds for c in _calls(folder, f) if c["usable"]}
              for e, feeds in {"teams": ["team_feed", "team_archive"], "standings": ["standing_feed"]}.items()}
    wanted = []
    for entry in listing:
        league = (entry.get("league") or {}).get("id")
        for season in entry.get("seasons") or []:
            covered = ((season or {}).get("coverage") or {}).get("standings")
            if covered is True and isinstance(league, int) and isinstance(season.get("year"), int):
                wanted.append((league, season["year"]))
    expected = [(e, *pair) for e in ("teams", "standings") for pair in dict.fromkeys(wanted) if pair not in landed[e]]
    found = history_backfill_calendar(spark, folder).orderBy("call_no").collect()
    assert [tuple(r) for r in found] == [(*call, i + 1, i // 100 + 1, i % 100 // 10 + 1) for i, call in enumerate(expected)]
    assert found


class FileTransport:
    """Answers with one made-up team and leaves a line for every call."""

    def __init__(self, log):
        self.log = log

    def get(self, endpoint, params, request_id):
        with open(self.log, "a") as f:
            f.write(f"{params['league']} {params['season']}\n")
        return 200, json.dumps({"response": [{"team": {"id": params["league"] * 10, "name": "T"}, "venue": None}] * 2})


def test_filters_become_calls(spark, tmp_path):
    log = tmp_path / "calls"
    found = query_api(spark, FileTransport(str(log)), "teams", [5, 3, 8], 2023, calls_per_minute=0).where("league_id in (3, 8, 9) and status = 200")
    assert sorted(r["league_id"] for r in found.collect()) == [3, 8]
    assert sorted(log.read_text().split("\n")) == ["", "3 2023", "8 2023"]
    spark.dataSource.register(api_source(FileTransport(str(log))))
    with pytest.raises(Exception, match="filter by season"):
        spark.read.format("football_api").load().where("league_id = 3").collect()


def test_grounds_of_a_country(spark, sf0001, tmp_path):
    log = tmp_path / "calls"
    rows = country_grounds(spark, sf0001, FileTransport(str(log)), season=2022, calls_per_minute=0).collect()
    sent = log.read_text().split("\n")[:-1]
    assert len(sent) == len(set(sent)) == len(rows) / 2 > 0
    assert all(r["idTeam"] == 10 * r["league_id"] and r["idVenue"] is None and f"{r['league_id']} 2022" in sent for r in rows)
    assert country_grounds(spark, sf0001, FileTransport(str(log)), country="Nowhere").count() == 0
