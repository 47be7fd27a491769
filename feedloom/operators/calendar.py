"""Spread calls over days and minutes, so that an API's limits hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.keys import sequential_ids

PER_DAY = 100  # calls the API allows
PER_MINUTE = 10


def call_calendar(calls: DataFrame, order: Sequence[Column], per_day: int = PER_DAY, per_minute: int = PER_MINUTE,
                  used: int = 0) -> DataFrame:
    """Add ``call_no`` (from 1, in ``order``), ``day`` and ``minute`` (from 1 each day) to each row.

    No day has more than ``per_day`` rows and no minute more than ``per_minute``; ``used`` calls of the first day are
    taken already. Rows are numbered in slices, so no task sorts all of them.
    """
    numbered = sequential_ids(calls, order, "call_no")
    place = F.col("call_no") - 1 + used
    return numbered.withColumns({"day": (F.floor(place / per_day) + 1).cast("int"),
                                 "minute": (F.floor(place % per_day / per_minute) + 1).cast("int")})
