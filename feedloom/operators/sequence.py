"""Order-dependent steps (previous row, versions of consecutive equal values) without one task per key.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. When one league or team holds a large share of the rows (a league
polled live every few minutes), that task sorts the whole share. These
operators add a time bucket that is monotone in the ordering (the hour of
``fetched_at``, the run date): rows are windowed per (key, bucket), and what
crosses a bucket border (the last row of the previous non-empty bucket, a
running count) is computed on a frame with one row per (key, bucket) and
joined back. Only that small frame is windowed per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                      bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the values of the preceding row of the same ``keys`` in
    ``order`` (null for a key's first row).

    ``bucket`` must never decrease along ``order`` within a key, and ``order``
    must be unique within a key so "preceding" is well defined.
    """
    keys, order, values = list(keys), list(order), list(values)
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.withColumn("_in_prev", F.lag(F.struct(*values)).over(w)).withColumn("_rn", F.row_number().over(w))
    last = d.groupBy(*keys, _B).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag("_last").over(per_key).alias("_carry"))
    d = d.join(carry, [*keys, _B], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_in_prev"))
    d = d.withColumn("_prev", prev)
    return d.select(*[c for c in df.columns], *[F.col(f"_prev.{v}").alias(prefix + v) for v in values])


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str, bucket: Column,
                  out: str) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true among this row and all earlier rows of its key.

    Used to number versions: a row that starts a version has the flag set, and
    every row gets the number of versions started so far.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn(_B, bucket).withColumn("_f", F.col(flag).cast("int"))
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in_run", F.sum("_f").over(w))
    totals = d.groupBy(*keys, _B).agg(F.sum("_f").alias("_tot"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, _B, F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_carry"))
    d = d.join(carry, [*keys, _B], "left")
    return d.select(*df.columns, (F.col("_carry") + F.col("_in_run")).cast("bigint").alias(out))


def versions(df: DataFrame, keys: Sequence[str], order: Sequence[str], state: Sequence[str], bucket: Column,
             out: str = "version") -> DataFrame:
    """Number runs of consecutive rows whose ``state`` columns are equal (null-safe) per key in ``order``.

    Adds ``out`` (1, 2, ... per key) and ``starts`` (true on the first row of
    each version).
    """
    state = list(state)
    prev = previous_in_order(df, keys, order, [*state, order[0]], bucket, prefix="_p_")
    changed = F.lit(False)
    for s in state:
        changed = changed | ~F.col(s).eqNullSafe(F.col(f"_p_{s}"))
    is_first = F.col(f"_p_{order[0]}").isNull()
    marked = prev.withColumn("starts", is_first | changed).drop(*[f"_p_{c}" for c in [*state, order[0]]])
    return running_count(marked, keys, order, "starts", bucket, out)


def next_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  hour_of: str, prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v``: the values of the following row of the same ``keys`` (null for the last row).

    ``order`` columns must be numeric or timestamps, the first being the
    timestamp ``hour_of``. The ordering is reversed by negating it, and the
    reversed hour is the bucket, so the same bucketed scheme as
    :func:`previous_in_order` applies.
    """
    keys, order, values = list(keys), list(order), list(values)
    neg = [f"_neg{i}" for i in range(len(order))]
    d = df
    for n, c in zip(neg, order):
        as_number = F.unix_micros(F.col(c).cast("timestamp")) if c == hour_of else F.col(c)
        d = d.withColumn(n, -as_number)
    bucket = -F.floor(F.unix_micros(F.col(hour_of).cast("timestamp")) / F.lit(3_600_000_000))
    out = previous_in_order(d, keys, neg, values, bucket, prefix=prefix)
    return out.drop(*neg)
