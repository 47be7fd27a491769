"""Physical plans: the table builders stay in the JVM and never gather a table into one partition."""

import contextlib
import io
import re

import pytest

from feedloom.plans import dimensions, feeds, requests, standings, tables
from feedloom.sources.landing import FEEDS


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [tables.standings_table, tables.teams_table, tables.leagues_table, tables.countries_table,
        standings.latest_standings_per_league, standings.top_scoring_teams, feeds.fetch_status_daily,
        dimensions.venue_dimension_dedup, dimensions.team_league_membership]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "EvalPython" not in text and "MapInPandas" not in text
    assert "SinglePartition" not in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(feeds.replayed_landing_rows(spark, sf0001))
    assert "ReadSchema: struct<fetch_id:bigint>" in text


def test_top_n_is_limited_before_the_shuffle(spark, sf0001):
    text = plan_text(standings.top_scoring_teams(spark, sf0001))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [requests.league_envelopes, tables.teams_table, standings.latest_standings_per_league],
                         ids=["listings", "teams", "standings"])
def test_bodies_are_decoded_after_the_choice_between_calls(spark, sf0001, job):
    steps = re.findall(r"^\(\d+\) (?:Sort|\w*Aggregate|Window)\b.*\nInput.*: (.*)$", plan_text(job(spark, sf0001)), re.M)
    assert steps and not [s for s in steps if re.search(r"\b(body|env|entries)#", s)]


def test_calls_handed_in_give_the_same_answers(spark, odd):
    """Tables that are handed in as frames have no files to find a row by, and copies of calls in them count once."""
    given = {feed: spark.read.parquet(f"{odd}/{feed}.parquet") for feed in FEEDS}
    req = requests.requests_of(requests.league_envelopes(spark, odd))
    stored = requests.answers(spark, odd, "team_feed", req)
    handed = requests.answers(spark, given, "team_feed", req)
    assert stored.count() == handed.count() > 0 and stored.exceptAll(handed).isEmpty()
