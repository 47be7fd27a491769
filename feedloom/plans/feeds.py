"""Reports on the landing tables themselves: replays, call outcomes, lateness, sizes and per-run call plans.

These jobs read the landing tables the collector writes (one row per HTTP
call) and answer operational questions before or beside a load: which calls
were replayed, how many failed per day, which landed late, which bodies
misstate their size, which requests have nothing usable, and whether a run's
call plan fits the API quota. Replayed rows are full copies of one call, so
every count is over distinct ``fetch_id`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.plans import tables as T
from feedloom.plans.requests import (DEFAULT_COUNTRY, REQUEST_KEYS, answers, chosen_calls, covered_league_fanout,
                                     league_envelopes, requests_of)
from feedloom.sources.landing import FEEDS, REQUEST_FEEDS, distinct_calls, feeds_with_source, read_calls, read_feed

DAILY_CALL_QUOTA = 100  # calls the API allows per day
LATE_AFTER_HOURS = 24.0  # a row landing later than this after its call is late
QUANTILE_ACCURACY = 10_000  # percentile_approx accuracy: rank error at most n / 10000


def replayed_landing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per table, the fetch ids written more than once and how many copies each has."""
    rows = feeds_with_source(spark, base, FEEDS, ["fetch_id"])
    return (rows.groupBy("source", "fetch_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _calls(spark: SparkSession, base: str, feeds=FEEDS) -> DataFrame:
    """One row per (source, fetch_id) with the narrow facts the reports need."""
    rows = feeds_with_source(spark, base, feeds, [
        "fetch_id", "run_id", "run_date", "fetched_at", "landed_at", "status", "usable"], read_calls)
    return distinct_calls(rows, ["run_id", "run_date", "fetched_at", "landed_at", "status", "usable"],
                          key=("source", "fetch_id"))


def fetch_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per table and run date: calls, usable ones, rate-limited, upstream errors, unusable 200s and the error rate."""
    calls = _calls(spark, base)
    out = calls.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("usable")).alias("ok"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if(F.col("status").between(500, 599)).alias("upstream_error"),
        F.count_if((F.col("status") == 200) & ~F.col("usable")).alias("unusable_200"),
    )
    return out.withColumn("error_rate", ((F.col("calls") - F.col("ok")) / F.col("calls")).cast("double"))


def late_landing_report(spark: SparkSession, base: str) -> DataFrame:
    """Per table and run date, the calls that landed more than a day after they returned."""
    calls = _calls(spark, base)
    delay = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at")) / F.lit(3_600_000_000.0)
    late = calls.select("source", "run_date", delay.alias("delay_hours")).where(
        F.col("delay_hours") > LATE_AFTER_HOURS)
    return late.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("late"), F.max("delay_hours").cast("double").alias("max_delay_hours"))


def results_count_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Usable team and standings bodies whose declared ``results`` is missing or differs from the entry count."""
    rows = feeds_with_source(spark, base, REQUEST_FEEDS, [
        "fetch_id", "league_id", "usable", F.col("env.results").alias("declared"),
        F.size("env.response").cast("bigint").alias("actual")], read_feed)
    calls = distinct_calls(rows.where("usable"), ["league_id", "declared", "actual"], key=("source", "fetch_id"))
    return calls.where(F.col("declared").isNull() | (F.col("declared") != F.col("actual"))).select(
        "source", "fetch_id", "league_id", "declared", "actual")


def approx_body_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Body length quantiles per feed, to size partitions for parsing.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    the estimate costs one pass and no sort of the lengths.
    """
    rows = feeds_with_source(spark, base, FEEDS, [
        "fetch_id", F.char_length("body").cast("bigint").alias("chars")])
    calls = distinct_calls(rows.where(F.col("chars").isNotNull()), ["chars"], key=("source", "fetch_id"))
    return calls.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("chars", 0.5, QUANTILE_ACCURACY).cast("bigint").alias("p50"),
        F.percentile_approx("chars", 0.99, QUANTILE_ACCURACY).cast("bigint").alias("p99"),
        F.max("chars").alias("max_chars"),
    )


def latest_fetch_per_request(spark: SparkSession, base: str) -> DataFrame:
    """For each request of the team and standings feeds, its latest usable call and how many calls it took."""
    rows = feeds_with_source(spark, base, REQUEST_FEEDS, [
        "fetch_id", "run_id", "league_id", "season", "fetched_at", "usable"], read_calls)
    calls = distinct_calls(rows, ["run_id", "league_id", "season", "fetched_at", "usable"],
                           key=("source", "fetch_id"))
    usable_order = F.when(F.col("usable"), F.struct("fetched_at", "fetch_id"))
    picked = calls.groupBy("source", *REQUEST_KEYS).agg(
        F.max_by(F.struct("fetch_id", "fetched_at"), usable_order).alias("pick"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return picked.where(F.col("pick").isNotNull()).select(
        "source", *REQUEST_KEYS, "pick.fetch_id", "pick.fetched_at", "attempts")


def unfetched_requests(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Covered requests of each run lacking a usable team body, standings body or both."""
    fan = covered_league_fanout(spark, base, country)
    no_team, no_stand = F.col("team_fetch_id").isNull(), F.col("standing_fetch_id").isNull()
    missing = (F.when(no_team & no_stand, "both").when(no_team, "teams").when(no_stand, "standings"))
    return fan.select("run_id", "request_seq", "league_id", "season", missing.alias("missing")).where(
        F.col("missing").isNotNull())


def declared_counts(envelopes: DataFrame, answered_teams: DataFrame) -> DataFrame:
    """Per run, the sum of the declared ``results`` of its chosen team bodies beside the entries they hold."""
    per_run = answered_teams.groupBy("run_id").agg(
        F.sum("results").alias("declared_teams"), F.sum(F.size("entries")).alias("team_rows"))
    return envelopes.select("run_id").join(per_run, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("declared_teams", "team_rows")])


def declared_team_count(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """The declared and actual counts of every run's team bodies (see :func:`declared_counts`)."""
    env = league_envelopes(spark, base)
    return declared_counts(env, answers(spark, base, "team_feed", requests_of(env, country)))


def request_quota_plan(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY,
                       daily_quota: int = DAILY_CALL_QUOTA) -> DataFrame:
    """Per run: its requests, its calls (one listing plus a team and a standings call per request) and
    whether all runs of that day together stay within the daily quota."""
    env = league_envelopes(spark, base)
    n = requests_of(env, country).groupBy("run_id").agg(F.count(F.lit(1)).alias("requests"))
    per_run = env.select("run_id", "run_date").join(n, "run_id", "left").select(
        "run_id", "run_date", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"))
    per_run = per_run.withColumn("calls", (F.lit(1) + 2 * F.col("requests")).cast("bigint"))
    # one row per run: the window sorts runs of a day, never data rows
    day = Window.partitionBy("run_date")
    return per_run.withColumn("within_quota", F.sum("calls").over(day) <= F.lit(daily_quota))


def run_summary(spark: SparkSession, base: str, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Per run: requests, usable bodies found for them and the rows each of the five tables gets."""
    env = league_envelopes(spark, base)
    req = requests_of(env, country)
    teams, stands = [answers(spark, base, feed, req) for feed in REQUEST_FEEDS]
    entries = T.team_entries(teams)

    def per_run(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    counts = [
        per_run(req, "requests"),
        per_run(chosen_calls(spark, base, "team_feed", req), "team_bodies"),
        per_run(chosen_calls(spark, base, "standing_feed", req), "standing_bodies"),
        per_run(T.leagues_from(env), "leagues"),
        per_run(T.teams_from(entries), "teams"),
        per_run(T.venues_from(entries), "venues"),
        per_run(T.countries_from(env), "countrys"),
        per_run(T.standings_from(stands), "standings"),
    ]
    out = env.select("run_id", "run_date")
    for c in counts:
        out = out.join(c, "run_id", "left")
    names = ["requests", "team_bodies", "standing_bodies", "leagues", "teams", "venues", "countrys", "standings"]
    return out.select("run_id", "run_date", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])



PER_MINUTE_LIMIT = 10  # calls the API allows per minute


def call_rate_per_minute(spark: SparkSession, base: str, limit: int = PER_MINUTE_LIMIT) -> DataFrame:
    """Calls per run and minute of fetched_at across the three endpoints, flagging minutes over the API's
    per-minute limit (the collector should throttle below it)."""
    calls = _calls(spark, base)
    per_minute = calls.groupBy("run_id", F.date_trunc("minute", "fetched_at").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("calls"))
    return per_minute.withColumn("over_limit", F.col("calls") > limit)


def run_latency_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run (collector runs and live polls): calls made, first and last call, last landing and late landings."""
    calls = _calls(spark, base)
    delay = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at")) / F.lit(3_600_000_000.0)
    return calls.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"), F.min("fetched_at").alias("first_call_at"),
        F.max("fetched_at").alias("last_call_at"), F.max("landed_at").alias("last_landed_at"),
        F.count_if(delay > LATE_AFTER_HOURS).alias("late_calls"))
