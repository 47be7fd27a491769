"""Runs, their league listings, the requests they fan out to and the bodies chosen for them.

A collector run calls ``/leagues`` once, keeps the leagues whose first listed
season has standings coverage in one country, and calls ``/teams`` and
``/standings`` once per kept league. The landing tables may hold several
calls per request (retries, replays, late copies); the chosen call is the
latest usable one. Calls are chosen by their ids; bodies are decoded after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.envelope import is_covered_request, requested_season
from feedloom.sources.landing import FEEDS, ORDER, latest_calls, read_calls, with_entries

DEFAULT_COUNTRY = "Argentina"
REQUEST_KEYS = ["run_id", "league_id", "season"]


def league_envelopes(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """One row per run with a usable listing: the run's latest usable ``/leagues`` body. ``run_id`` reads one run only.

    Columns: run_id, env_fetch_id, env_fetched_at, run_date, entries.
    """
    where = None if run_id is None else F.col("run_id") == run_id
    listings = with_entries(spark, base, "league_feed", latest_calls(spark, base, "league_feed", ["run_id"], where), where)
    return listings.select("run_id", F.col("fetch_id").alias("env_fetch_id"), F.col("fetched_at").alias("env_fetched_at"),
                           "run_date", "entries")


NO_RUN = -1  # the id of a run that doesn't exist


def latest_run_id(spark: SparkSession, base: str) -> int:
    """The run whose usable listing came last (fetched_at, then fetch_id), or :data:`NO_RUN` if there is none.

    A single number that scans can be filtered by, so that other runs are never read.
    """
    last = latest_calls(spark, base, "league_feed", ["run_id"]).agg(F.max_by("run_id", F.struct(*ORDER))).first()[0]
    return NO_RUN if last is None else last


def requests_of(envelopes: DataFrame, country: str | None = DEFAULT_COUNTRY, season: int | None = None) -> DataFrame:
    """The requests of each run, in listing order.

    The listing is filtered inside each row (no shuffle), so ``request_seq`` is
    simply the position in the filtered array. A league listed twice gives two
    requests; nothing is deduplicated. ``country=None`` keeps every country. Leagues
    are asked for their first listed season, or for the given one if they list it.
    """
    kept = F.filter(F.col("entries"), lambda e: is_covered_request(e, country, season))
    return envelopes.select(
        "run_id", "run_date", "env_fetched_at", "env_fetch_id",
        F.posexplode(kept).alias("request_seq", "entry"),
    ).select(
        "run_id", "run_date", "env_fetched_at", "env_fetch_id",
        F.col("request_seq").cast("int").alias("request_seq"),
        F.col("entry.league.id").alias("league_id"),
        requested_season(F.col("entry"), season)["year"].alias("season"),
    )


def chosen_calls(spark: SparkSession, base: str, feed: str, requests: DataFrame, how: str = "inner",
                 run_id: int | None = None) -> DataFrame:
    """Each request with the latest usable call of its run, league and season: fetch_id, fetched_at and ``place``."""
    where = None if run_id is None else F.col("run_id") == run_id
    return requests.join(latest_calls(spark, base, feed, REQUEST_KEYS, where).drop("run_date"), REQUEST_KEYS, how)


def answers(spark: SparkSession, base: str, feed: str, requests: DataFrame, run_id: int | None = None) -> DataFrame:
    """Each answered request with its chosen call: the request's columns, fetch_id, fetched_at, results and entries.

    Only bodies that a request asks for are decoded. ``run_id`` says that all requests are of that run.
    """
    where = None if run_id is None else F.col("run_id") == run_id
    return with_entries(spark, base, feed, chosen_calls(spark, base, feed, requests, run_id=run_id), where)


def covered_league_requests(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Requests of every run: run_id, request_seq, league, season."""
    return requests_of(league_envelopes(spark, base), country).select(
        "run_id", "request_seq", F.col("league_id").alias("league"), "season")


def covered_league_fanout(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Each request with the fetch ids of its chosen team and standings calls (null when none)."""
    req = requests_of(league_envelopes(spark, base), country)
    teams = chosen_calls(spark, base, "team_feed", req, "left").select(
        "run_id", "request_seq", "league_id", "season", F.col("fetch_id").alias("team_fetch_id"))
    out = chosen_calls(spark, base, "standing_feed", teams, "left").withColumnRenamed("fetch_id", "standing_fetch_id")
    return out.select("run_id", "request_seq", "league_id", "season", "team_fetch_id", "standing_fetch_id")


FAILED_KEYS = ["source", "run_id", "league_id", "season"]


def request_calls(spark: SparkSession, base: str) -> DataFrame:
    """Every landed call with its request: source, run_id, league_id, season (both null for listings), fetched_at, fetch_id,
    status and ``usable``. Finding out what is usable reads every body, so store these rows to use them more than once."""
    calls = None
    for feed in FEEDS:
        part = read_calls(spark, base, feed)
        asked = [F.col(c) if c in part.columns else F.lit(None).cast(t).alias(c) for c, t in (("league_id", "bigint"), ("season", "int"))]
        part = part.select(F.lit(feed).alias("source"), "run_id", *asked, *ORDER, "status", "usable")
        calls = part if calls is None else calls.unionByName(part)
    return calls


def failed_requests(spark: SparkSession, base: str, calls: DataFrame | None = None) -> DataFrame:
    """Requests of the three feeds, live polls included, that no landed call answers usably.

    Columns: source, run_id, league_id, season (both null for listings), attempts (distinct calls), and the last call's
    last_status, last_fetched_at and last_fetch_id. ``calls`` are stored rows of :func:`request_calls`.
    """
    calls = request_calls(spark, base) if calls is None else calls
    last = F.max_by(F.struct("status", *ORDER), F.struct(*ORDER))
    requests = calls.groupBy(*FAILED_KEYS).agg(
        F.max("usable").alias("answered"), F.size(F.collect_set("fetch_id")).cast("bigint").alias("attempts"), last.alias("last"))
    return requests.where("not answered").select(
        *FAILED_KEYS, "attempts", F.col("last.status").alias("last_status"), F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.fetch_id").alias("last_fetch_id"))
