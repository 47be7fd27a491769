"""Jobs around calls that are still to be made: querying the API directly, and planning a backfill."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.envelope import TEAM_ENTRY, decode
from feedloom.operators.calendar import PER_MINUTE, call_calendar
from feedloom.operators.latest import earliest_by
from feedloom.plans.dimensions import latest_listing
from feedloom.plans.requests import DEFAULT_COUNTRY
from feedloom.session import materialize
from feedloom.sources.api import query_api
from feedloom.sources.landing import read_feed
from feedloom.sources.rest import Transport

log = logging.getLogger(__name__)


def country_grounds(spark: SparkSession, base: str, transport: Transport, country: str = DEFAULT_COUNTRY, season: int = 2023,
                    calls_per_minute: float = PER_MINUTE) -> DataFrame:
    """Teams and grounds of one country's leagues in one season, asked from the API: one call for each league.

    The leagues are those of the latest listing in ``base``. The answers are stored, and the number of calls is logged.
    """
    listed = latest_listing(spark, base).where(F.col("e.country.name") == country).select(F.col("e.league.id").alias("id"))
    leagues = [r["id"] for r in listed.where("id is not null").distinct().collect()]  # as many as there are calls to pay for
    answers = materialize(query_api(spark, transport, "teams", leagues, season, calls_per_minute), "api-answers")
    log.info("%d calls sent for %s in %d", answers.count(), country, season)
    return decode(answers, TEAM_ENTRY).where("usable").select("league_id", "season", F.posexplode("env.response").alias("entry_pos", "e")).select(
        "league_id", "season", "entry_pos", F.col("e.team.id").alias("idTeam"), F.col("e.team.name").alias("name"),
        F.col("e.venue.id").alias("idVenue"), F.col("e.venue.name").alias("venue_name"))


def history_backfill_calendar(spark: SparkSession, base: str) -> DataFrame:
    """The calls that fetch every covered league season not landed yet, each with a day and minute within the API's limits.

    Wanted are all covered seasons of the latest listing. All teams calls come first, then all standings calls, each in the
    order of the listing.
    """
    seasons = latest_listing(spark, base).select("pos", F.col("e.league.id").alias("league_id"), F.posexplode("e.seasons").alias("season_pos", "s"))
    wanted = seasons.where("s.coverage.standings and league_id is not null and s.year is not null")
    wanted = earliest_by(wanted.withColumn("season", F.col("s.year")), ["league_id", "season"], ["pos", "season_pos"], ["pos", "season_pos"])
    missing = None
    for turn, (endpoint, feeds) in enumerate({"teams": ["team_feed", "team_archive"], "standings": ["standing_feed"]}.items()):
        calls = wanted
        for feed in feeds:
            landed = read_feed(spark, base, feed).where("usable").select("league_id", "season").distinct()
            calls = calls.join(landed, ["league_id", "season"], "left_anti")
        calls = calls.select(F.lit(turn).alias("turn"), F.lit(endpoint).alias("endpoint"), "league_id", "season", "pos", "season_pos")
        missing = calls if missing is None else missing.unionByName(calls)
    return call_calendar(missing, [F.col("turn"), F.col("pos"), F.col("season_pos")]).select(
        "endpoint", "league_id", "season", "call_no", "day", "minute")
