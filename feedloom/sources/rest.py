"""REST collector: call the leagues, teams and standings endpoints from executors and land every response.

A run makes one ``/leagues`` call, keeps the covered leagues of one country
as requests, then makes one ``/teams`` and one ``/standings`` call per
request. Calls are rows of a DataFrame; ``mapInPandas`` sends each partition's
calls through a :class:`Transport` and returns one landing row per call with
its HTTP status and raw body, which is appended to the landing folder.
The responses are written once, as they come, and everything else reads that
copy, so lazy evaluation never repeats a call.

The API quota is global, so the run's call count is checked against the
remaining budget before any fan-out, and the per-minute rate is divided
among the partitions that call concurrently. API keys are passed to the
transport by the caller and never land in rows or logs.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Protocol

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.envelope import ENTRY_SCHEMAS, decode
from feedloom.operators.calendar import PER_DAY, PER_MINUTE, call_calendar
from feedloom.operators.latest import latest_by
from feedloom.plans.requests import DEFAULT_COUNTRY, requests_of
from feedloom.session import materialize, path_exists

DAILY_QUOTA = PER_DAY
ENDPOINT_FEEDS = {"leagues": "league_feed", "teams": "team_feed", "standings": "standing_feed"}

CALL_SCHEMA = "endpoint string, run_id bigint, request_seq int, league_id bigint, season int, attempt int"
LANDED_SCHEMA = ("endpoint string, fetch_id bigint, run_id bigint, request_seq int, league_id bigint, season int, "
                 "run_date date, fetched_at timestamp_ntz, landed_at timestamp_ntz, status int, body string, attempt int")


class Transport(Protocol):
    def get(self, endpoint: str, params: dict, request_id: str) -> tuple[int, str | None]:
        """Perform one GET; return (HTTP status, body text or None). ``request_id`` tells calls apart in logs."""


class HttpTransport:
    """GET over HTTPS with the API key in a header, a timeout and no retries (retries are the caller's)."""

    def __init__(self, base_url: str, key_header: str, key: str, timeout: float = 30.0):
        self.base_url, self.key_header, self.key, self.timeout = base_url.rstrip("/"), key_header, key, timeout

    def get(self, endpoint: str, params: dict, request_id: str) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        url = f"{self.base_url}/{endpoint}" + (f"?{query}" if query else "")
        req = urllib.request.Request(url, headers={self.key_header: self.key, "X-Request-Id": request_id})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None


class QuotaExceeded(Exception):
    pass


def fetch_id_of(request_id: str) -> int:
    """A stable 63-bit id for one call attempt; a task retry repeats its calls under the same ids."""
    return xxhash.xxh64_intdigest(request_id.encode()) & 0x7FFF_FFFF_FFFF_FFFF


def _caller(transport: Transport, calls_per_minute: float):
    pause = 60.0 / calls_per_minute if calls_per_minute > 0 else 0.0  # 0: unthrottled (replays)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                wait = last + pause - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                params = {} if row.endpoint == "leagues" else {"league": int(row.league_id), "season": int(row.season)}
                whole = [None if pd.isna(v) else int(v) for v in (row.run_id, row.request_seq, row.league_id, row.season, row.attempt)]
                request_id = "/".join([row.endpoint, *map(str, whole)])
                try:
                    status, body = transport.get(row.endpoint, params, request_id)
                except OSError:
                    status, body = 599, None  # no response: network failure or timeout
                fetched = datetime.now(timezone.utc).replace(tzinfo=None)
                run_id, seq, league_id, season, attempt = whole
                out.append({
                    "endpoint": row.endpoint, "fetch_id": fetch_id_of(request_id), "run_id": run_id, "request_seq": seq,
                    "league_id": league_id, "season": season, "attempt": attempt,
                    "run_date": fetched.date(), "fetched_at": fetched,
                    "landed_at": datetime.now(timezone.utc).replace(tzinfo=None), "status": int(status),
                    "body": body,
                })
            yield pd.DataFrame(out, columns=[c.split()[0] for c in LANDED_SCHEMA.split(", ")])
    return call


def fetch(calls: DataFrame, transport: Transport, partitions: int = 4,
          calls_per_minute: float = PER_MINUTE) -> DataFrame:
    """One landing row per call. ``partitions`` tasks call concurrently, each at its share of the rate."""
    n = max(1, partitions)
    spread = calls.repartition(n)
    return spread.mapInPandas(_caller(transport, calls_per_minute / n), LANDED_SCHEMA)


def land(responses: DataFrame, root: str) -> None:
    """Append responses to ``<root>/<feed>/``, the folders the batch and streaming jobs read.

    They are stored before they are split by endpoint: each write from the lazy frame would send the calls again.
    """
    landed = materialize(responses, "responses")
    for endpoint, feed in ENDPOINT_FEEDS.items():
        rows = landed.where(F.col("endpoint") == endpoint).drop("endpoint")
        if feed == "league_feed":
            rows = rows.drop("request_seq", "league_id", "season")
        rows.write.mode("append").parquet(f"{root.rstrip('/')}/{feed}")


def calls_landed_on(spark: SparkSession, root: str, day) -> int:
    """Distinct calls already landed under ``root`` for ``day`` (all three endpoints); 0 for a new folder."""
    total = 0
    for feed in ENDPOINT_FEEDS.values():
        path = f"{root.rstrip('/')}/{feed}"
        if path_exists(spark, path):
            landed = spark.read.schema("fetch_id bigint, run_date date").parquet(path)
            total += landed.where(F.col("run_date") == F.lit(day)).select("fetch_id").distinct().count()
    return total


def collect_run(spark: SparkSession, transport: Transport, root: str, run_id: int,
                country: str | None = DEFAULT_COUNTRY, budget: int = DAILY_QUOTA, partitions: int = 4,
                calls_per_minute: float = PER_MINUTE, season: int | None = None) -> DataFrame:
    """One collector run: list leagues, fan out to the covered requests within the day's quota, land all.

    ``budget`` is the API's daily quota; calls already landed today count
    against it, so several runs on one day share it. The listing call needs
    one call left; the fan-out (two calls per request) is checked before any
    of it is made. Returns the landed rows of this run (read back).
    """
    today = datetime.now(timezone.utc).date()
    if calls_landed_on(spark, root, today) + 1 > budget:
        raise QuotaExceeded(f"run {run_id}: the daily quota of {budget} calls is used up")
    listing_call = spark.createDataFrame([("leagues", run_id, None, None, None, 0)], CALL_SCHEMA)
    land(fetch(listing_call, transport, 1, calls_per_minute), root)
    league = decode(spark.read.parquet(f"{root.rstrip('/')}/league_feed").where(F.col("run_id") == run_id),
                    ENTRY_SCHEMAS["league_feed"]).where("usable")
    env = latest_by(league, ["run_id"], ["fetched_at", "fetch_id"],
                    ["fetch_id", "fetched_at", "run_date", F.col("env.response").alias("entries")])
    env = env.withColumnRenamed("fetch_id", "env_fetch_id").withColumnRenamed("fetched_at", "env_fetched_at")
    requests = requests_of(env, country, season)
    calls = requests.select(F.explode(F.array(F.lit("teams"), F.lit("standings"))).alias("endpoint"),
                            "run_id", "request_seq", "league_id", "season", F.lit(0).alias("attempt"))
    needed = calls.count()
    used = calls_landed_on(spark, root, today)
    if used + needed > budget:
        raise QuotaExceeded(f"run {run_id} needs {needed} more calls; {used} of the {budget} daily calls are used")
    fanned = fetch(calls, transport, partitions, calls_per_minute)
    land(fanned, root)
    out = None
    for endpoint, feed in ENDPOINT_FEEDS.items():
        back = spark.read.parquet(f"{root.rstrip('/')}/{feed}").where(F.col("run_id") == run_id).withColumn(
            "endpoint", F.lit(endpoint))
        out = back if out is None else out.unionByName(back, allowMissingColumns=True)
    return out


def plan_retries(spark: SparkSession, failed: DataFrame, root: str, budget: int = DAILY_QUOTA) -> DataFrame:
    """A call for each failed request (see :func:`feedloom.plans.requests.failed_requests`), the oldest first, with the
    day and minute in which its turn comes. Calls landed today count for the first day."""
    endpoints = F.create_map(*[F.lit(x) for endpoint, feed in ENDPOINT_FEEDS.items() for x in (feed, endpoint)])
    calls = failed.select(endpoints[F.col("source")].alias("endpoint"), "run_id", F.lit(None).cast("int").alias("request_seq"),
                          "league_id", "season", F.col("attempts").cast("int").alias("attempt"), "last_fetched_at")
    used = calls_landed_on(spark, root, datetime.now(timezone.utc).date())
    order = [F.col(c) for c in ("last_fetched_at", "endpoint", "run_id", "league_id", "season")]
    return call_calendar(calls, order, budget, used=min(used, budget)).drop("last_fetched_at", "call_no")


def send_planned(planned: DataFrame, transport: Transport, root: str, days: int | None = 1, partitions: int = 4,
                 calls_per_minute: float = PER_MINUTE) -> DataFrame:
    """Send the calls planned for the first ``days`` (None: all of them, for a stand-in without limits), once, and land the answers.

    What is planned for later stays failed, for the next day's retry. Returns the landed rows with the number of the attempt.
    """
    due = planned if days is None else planned.where(F.col("day") <= days)
    answers = materialize(fetch(due.drop("day", "minute"), transport, partitions, calls_per_minute), "retried")
    land(answers, root)
    return answers
