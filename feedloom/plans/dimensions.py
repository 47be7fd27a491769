"""Team, venue, league and country dimensions from every delivery, with their quality reports.

Unlike the per-run tables, these jobs look across all usable deliveries: which
team played where and when, which grounds are shared, what the latest known
attributes of a ground are, which names arrive in several spellings, and how
coverage is spread over countries. Choices of "latest" are aggregates
(``max_by``), so a team or ground delivered thousands of times is reduced map
side before any shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedloom.functions.envelope import first_season
from feedloom.operators.latest import earliest_by, latest_by
from feedloom.plans import tables as T
from feedloom.plans.requests import DEFAULT_COUNTRY
from feedloom.sources.landing import ORDER, latest_calls, read_feed, with_entries

DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000  # percentile_approx accuracy: rank error at most n / 10000


@F.pandas_udf(StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """NFC, lower case, surrounding white space removed: the form under which spellings count as one."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower().strip())


def team_entries_all(spark: SparkSession, base: str) -> DataFrame:
    """Every entry of every usable team body: fetch facts, array position ``pos`` and entry ``e``."""
    feed = read_feed(spark, base, "team_feed").where("usable")
    return feed.select("fetch_id", "run_id", "run_date", "fetched_at", "league_id", "season",
                       F.posexplode("env.response").alias("pos", "e"))


def league_entries_all(spark: SparkSession, base: str) -> DataFrame:
    """Every entry of every usable league listing, with fetch facts and array position ``pos``."""
    feed = read_feed(spark, base, "league_feed").where("usable")
    return feed.select("fetch_id", "run_id", "fetched_at", F.posexplode("env.response").alias("pos", "e"))


def latest_listing(spark: SparkSession, base: str) -> DataFrame:
    """Entries of the single latest usable league listing (greatest fetched_at, then fetch_id)."""
    latest = latest_calls(spark, base, "league_feed", ["run_id"])
    latest = latest.select(F.max_by("place", F.struct(*ORDER)).alias("place"))
    return with_entries(spark, base, "league_feed", latest).select(F.posexplode("entries").alias("pos", "e"))


# ---------------------------------------------------------------- teams and leagues

def team_league_membership(spark: SparkSession, base: str) -> DataFrame:
    """Which team played in which league and season, first and last run date seen."""
    pairs = team_entries_all(spark, base).select(
        F.col("e.team.id").alias("idTeam"), F.col("league_id").alias("idLeague"), "season", "run_date"
    ).where(F.col("idTeam").isNotNull())
    return pairs.groupBy("idTeam", "idLeague", "season").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"))


def multi_league_teams(spark: SparkSession, base: str) -> DataFrame:
    """Teams registered in two or more leagues in one season."""
    pairs = team_league_membership(spark, base)
    return pairs.groupBy("idTeam", "season").agg(F.count(F.lit(1)).alias("leagues")).where(
        F.col("leagues") >= 2)


def team_dimension_dedup(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Per run and team id, the teams-table row that comes first (request, then position), kept whole."""
    rows = T.teams_table(spark, base, country)
    return earliest_by(rows, ["run_id", "idTeam"], ["request_seq", "entry_pos"],
                       ["name", "teamCode", "Country", "founded", "logo", "request_seq", "entry_pos"])


def team_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Team ids delivered under two or more exact names, and whether they agree once normalized."""
    names = team_entries_all(spark, base).select(
        F.col("e.team.id").alias("idTeam"), F.col("e.team.name").alias("name")
    ).where(F.col("idTeam").isNotNull() & F.col("name").isNotNull()).distinct()
    per_id = names.withColumn("norm", normal_form("name")).groupBy("idTeam").agg(
        F.count(F.lit(1)).alias("spellings"), F.count_distinct("norm").alias("forms"))
    return per_id.where(F.col("spellings") >= 2).select(
        "idTeam", "spellings", (F.col("forms") == 1).alias("same_after_normalizing"))


def approx_distinct_teams_per_country(spark: SparkSession, base: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct team ids per delivered country string (HyperLogLog++, mergeable per task)."""
    entries = team_entries_all(spark, base).select(F.col("e.team.country").alias("country"),
                                                   F.col("e.team.id").alias("idTeam"))
    return entries.groupBy("country").agg(
        F.approx_count_distinct("idTeam", rsd).cast("double").alias("distinct_teams"))


# ---------------------------------------------------------------- venues

def shared_venues(spark: SparkSession, base: str) -> DataFrame:
    """Grounds used by two or more distinct teams."""
    pairs = team_entries_all(spark, base).select(
        F.col("e.venue.id").alias("idVenue"), F.col("e.team.id").alias("idTeam")
    ).where(F.col("idVenue").isNotNull() & F.col("idTeam").isNotNull()).distinct()
    return pairs.groupBy("idVenue").agg(F.count(F.lit(1)).alias("teams")).where(F.col("teams") >= 2)


def _latest_entry_order() -> list[Column]:
    """Latest fetch first, then the smallest array position."""
    return [F.col("fetched_at"), F.col("fetch_id"), -F.col("pos")]


def teams_without_venue(spark: SparkSession, base: str) -> DataFrame:
    """Teams whose latest delivered entry has a null venue object or a venue with a null id."""
    entries = team_entries_all(spark, base).withColumn("idTeam", F.col("e.team.id")).where(
        F.col("idTeam").isNotNull())
    state = F.when(F.col("e.venue").isNull(), "null_object").when(F.col("e.venue.id").isNull(), "null_id")
    latest = latest_by(entries, ["idTeam"], _latest_entry_order(), [state.alias("venue_state"), "fetched_at"])
    return latest.where(F.col("venue_state").isNotNull())


def venue_dimension_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per ground with the attributes of its latest delivery."""
    entries = team_entries_all(spark, base).withColumn("idVenue", F.col("e.venue.id")).where(
        F.col("idVenue").isNotNull())
    cols = [F.col(f"e.venue.{c}").alias(c) for c in ["name", "address", "city", "capacity", "surface", "image"]]
    return latest_by(entries, ["idVenue"], _latest_entry_order(), [*cols, "fetched_at"])


def approx_capacity_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th-percentile ground capacity per country, from each ground's latest delivery."""
    entries = team_entries_all(spark, base).select(
        F.col("e.team.country").alias("country"), F.col("e.venue.id").alias("idVenue"),
        F.col("e.venue.capacity").alias("capacity"), "fetched_at", "fetch_id", "pos",
    ).where(F.col("country").isNotNull() & F.col("idVenue").isNotNull())
    latest = latest_by(entries, ["country", "idVenue"], _latest_entry_order(), ["capacity"]).where(
        F.col("capacity").isNotNull())
    return latest.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("capacity", 0.5, QUANTILE_ACCURACY).cast("int").alias("p50"),
        F.percentile_approx("capacity", 0.9, QUANTILE_ACCURACY).cast("int").alias("p90"),
    )


# ---------------------------------------------------------------- leagues and countries

def country_league_counts(spark: SparkSession, base: str) -> DataFrame:
    """Leagues, cups and covered leagues per country in the latest league listing."""
    entries = latest_listing(spark, base)
    league = F.col("e.league.id")
    covered = F.coalesce(first_season(F.col("e"))["coverage"]["standings"], F.lit(False))
    return entries.groupBy(F.col("e.country.name").alias("name")).agg(
        F.count_distinct(league).alias("leagues"),
        F.count_distinct(F.when(F.col("e.league.type") == "Cup", league)).alias("cups"),
        F.count_distinct(F.when(covered, league)).alias("covered"),
    )


def season_coverage_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Every listed season of every league in the latest listing (first entry of a league listed twice)."""
    entries = latest_listing(spark, base).withColumn("idLeague", F.col("e.league.id"))
    first = earliest_by(entries, ["idLeague"], ["pos"], [F.col("e.seasons").alias("seasons")])
    seasons = first.select("idLeague", F.posexplode("seasons").alias("position", "s"))
    return seasons.select(
        "idLeague", F.col("position").cast("int").alias("position"), F.col("s.year").alias("season"),
        F.col("s.coverage.standings").alias("standings_covered"), F.col("s.current").alias("is_current"),
        F.col("s.start").alias("start"), F.col("s.end").alias("end"))


def country_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Country names that differ only by case, spacing or Unicode form, with how many entries carry them."""
    entries = league_entries_all(spark, base).select(
        "fetch_id", "pos", F.col("e.country.name").alias("name")).where(F.col("name").isNotNull()).distinct()
    per_name = entries.groupBy("name").agg(F.count(F.lit(1)).alias("entries"))
    grouped = per_name.withColumn("normal_name", normal_form("name")).groupBy("normal_name").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("entries").cast("bigint").alias("entries"))
    return grouped.where(F.col("variants") >= 2)
