"""Rows of documents by what they hold, for ids that may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """A 64-bit hash of ``doc_id`` and ``text``: rows share it if both are equal, null ids included."""
    return F.xxhash64("doc_id", "text")


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` isn't in the column ``key`` of ``keys``."""
    # the row travels as a struct, so that none of its columns can clash with the key
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    return rows.join(keys, "key", "left_anti").select("row.*")
