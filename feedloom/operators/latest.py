"""Pick one row per group by an ordering, as an aggregate rather than a window.

``groupBy(keys).agg(max_by(row, order))`` combines partially in every map
task, so a group holding a large share of the rows (a league polled live, a
replayed call) is reduced to one candidate per task before the shuffle, and no
task ever has to sort a whole hot group. Ties cannot occur when the ordering
ends with a unique column such as ``fetch_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              values: Sequence[str | Column]) -> DataFrame:
    """Per group of ``keys``, the ``values`` of the row with the greatest ``order`` tuple."""
    picked = F.max_by(F.struct(*_cols(values)), F.struct(*_cols(order))).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, "_pick.*")


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                values: Sequence[str | Column]) -> DataFrame:
    """Per group of ``keys``, the ``values`` of the row with the smallest ``order`` tuple.

    Null keys form one group, as in SQL ``GROUP BY``.
    """
    picked = F.min_by(F.struct(*_cols(values)), F.struct(*_cols(order))).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, "_pick.*")
