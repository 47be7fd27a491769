"""Every JSON path of the landed responses with its types and dates, to notice when the API's format changes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sources.landing import FEEDS, read_table

SLICE_ROWS = 128  # bodies held as Python objects at a time
PATHS = "array<struct<path:string,type:string,n:bigint>>"


class _Members(list):
    """The members of an object as (key, value) pairs; a key can repeat."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def value_types(body: str | None) -> Counter | None:
    """How often each (path, type) occurs in a JSON text; None if it isn't valid JSON."""
    try:
        whole = json.loads(body or "", object_pairs_hook=_Members, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    found, open_values = Counter(), [("$", whole)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, _Members):
            kind = "object"
            open_values += [(f"{path}.{key}", member) for key, member in value]
        elif isinstance(value, list):
            kind = "array"
            open_values += [(f"{path}[]", item) for item in value]
        else:
            kind = {str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        found[path, kind] += 1
    return found


def _inventory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string()), ("n", pa.int64())]))
    for batch in (whole.slice(start, SLICE_ROWS) for whole in batches for start in range(0, whole.num_rows, SLICE_ROWS)):
        types = [value_types(body) for body in batch.column("body").to_pylist()]
        paths = [t and [{"path": p, "type": k, "n": n} for (p, k), n in t.items()] for t in types]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("source", "fetch_id", "run_date")] + [pa.array(paths, kind)],
                                         ["source", "fetch_id", "run_date", "paths"])


def response_schema_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per feed, JSON path and type: the calls that have such values, the values, and the first and last run date.

    All calls with a valid JSON body count, whatever their status, and copies of a call count once.
    """
    calls = None
    for feed in FEEDS:
        part = read_table(spark, base, feed).select(F.lit(feed).alias("source"), "fetch_id", "run_date", "body")
        calls = part if calls is None else calls.union(part)
    types = calls.mapInArrow(_inventory, f"source string, fetch_id bigint, run_date date, paths {PATHS}")
    once = types.where("paths is not null").groupBy("source", "fetch_id").agg(
        F.first("run_date").alias("run_date"), F.first("paths").alias("paths"))
    return once.select("source", "run_date", F.inline("paths")).groupBy("source", "path", "type").agg(
        F.count("*").alias("bodies"), F.sum("n").alias("occurrences"), F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"))
