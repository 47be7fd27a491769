"""Readers for landing and warehouse tables stored as Parquet under one folder."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.envelope import ENTRY_SCHEMAS, decode, with_usable
from feedloom.operators.latest import latest_by

FEEDS = ("league_feed", "team_feed", "standing_feed")
REQUEST_FEEDS = ("team_feed", "standing_feed")
ORDER = ["fetched_at", "fetch_id"]  # of two calls, the later one counts


def read_table(spark: SparkSession, base: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan.

    ``base`` may also map table names to DataFrames (a micro-batch, rows
    landed so far), so every job runs unchanged on data that is not a folder.
    """
    if isinstance(base, Mapping):
        return base[name]
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    """A landing table with its body decoded (see :func:`feedloom.functions.envelope.decode`)."""
    raw = read_table(spark, base, feed)
    if "env" in raw.columns:  # handed in already decoded (a micro-batch decodes once for all tables)
        return raw
    return decode(raw, ENTRY_SCHEMAS[feed])


def _placed_rows(spark: SparkSession, base: str | Mapping[str, DataFrame], feed: str) -> DataFrame:
    """Landing rows with ``place``, which finds one of them again: copies of a call share their ``fetch_id``.

    For stored tables it is the file and the row in it. Frames that are handed in (a micro-batch) have no files; they are
    small, so their copies are dropped instead.
    """
    rows = read_table(spark, base, feed)
    if "place" in rows.columns:  # handed in with their places
        return rows
    if isinstance(base, Mapping):
        return rows.dropDuplicates(["fetch_id"]).withColumn("place", F.col("fetch_id"))
    return rows.withColumn("place", F.struct("_metadata.file_path", "_metadata.row_index"))


def latest_calls(spark: SparkSession, base: str | Mapping[str, DataFrame], feed: str, keys: Sequence[str],
                 where: Column | None = None) -> DataFrame:
    """Per group of ``keys``, its latest usable call: fetch_id, fetched_at, run_date and the ``place`` of its row.

    No body is decoded whole or shuffled here: callers narrow the choice down first, then call :func:`with_entries`.
    ``where`` limits the calls that are read, by columns of the landing table.
    """
    rows = _placed_rows(spark, base, feed)
    if where is not None:
        rows = rows.where(where)
    picked = [c for c in ("fetch_id", "fetched_at", "run_date", "place") if c not in keys]
    return latest_by(with_usable(rows).where("usable"), keys, ORDER, picked)


def with_entries(spark: SparkSession, base: str | Mapping[str, DataFrame], feed: str, calls: DataFrame,
                 where: Column | None = None) -> DataFrame:
    """Chosen calls with ``results`` and ``entries`` of their bodies in the place of ``place``.

    Bodies are decoded after the join, so only chosen ones are. ``where`` is that of :func:`latest_calls`.
    """
    rows = _placed_rows(spark, base, feed)
    if where is not None:
        rows = rows.where(where)
    stored = [c for c in ("status", "body", "env") if c in rows.columns]
    found = calls.join(rows.select("place", *stored), "place")
    if "env" not in stored:
        found = decode(found, ENTRY_SCHEMAS[feed])
    return found.select(*[c for c in calls.columns if c != "place"], F.col("env.results").alias("results"),
                        F.col("env.response").alias("entries"))


def distinct_calls(feed: DataFrame, columns: Sequence[str | Column], key: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """One row per call: rows sharing a ``fetch_id`` are replayed copies of one call.

    Callers project the narrow columns they need first (a flag, a length), so
    the shuffle carries those rather than whole bodies. Deduplication is an
    aggregate, so each map task drops its own copies before the shuffle and a
    heavily replayed call cannot pile up in one reducer.
    """
    projected = feed.select(*key, *columns)
    keep = [c for c in projected.columns if c not in key]
    return projected.groupBy(*key).agg(*[F.first(c).alias(c) for c in keep])


def read_calls(spark: SparkSession, base: str | Mapping[str, DataFrame], feed: str) -> DataFrame:
    """A landing table that says of each call whether it is ``usable``; no entry is decoded."""
    return with_usable(read_table(spark, base, feed))


def feeds_with_source(spark: SparkSession, base: str, feeds: Sequence[str], columns: Sequence[str | Column],
                      read: Callable[..., DataFrame] = read_table) -> DataFrame:
    """The named feeds stacked, each row tagged with ``source`` (its table name).

    ``columns`` are evaluated per feed, on the rows that ``read`` gives, then the
    stacks are one union: no shuffle, one scan per table.
    """
    parts = [read(spark, base, feed).select(F.lit(feed).alias("source"), *columns) for feed in feeds]
    return reduce(DataFrame.unionByName, parts)
