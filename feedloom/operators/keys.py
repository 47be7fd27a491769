"""Gap-free surrogate keys without gathering a whole table into one partition.

A global ``row_number()`` moves every row to a single task and
``monotonically_increasing_id`` leaves gaps. Instead, ids are built from
counts: each unit of work (a request body, a listing) knows how many rows it
will produce, a running sum over those small per-unit counts gives each unit
its offset, and rows get ``offset + position + 1`` where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import materialize


def offsets_by_group(counts: DataFrame, group: str, order: Sequence[str], count_col: str,
                     out: str = "offset") -> DataFrame:
    """Exclusive running sum of ``count_col`` per ``group`` in ``order``.

    ``counts`` has one row per unit (not per output row), so the window sorts
    units, never output rows.
    """
    w = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        group, *order, F.coalesce(F.sum(count_col).over(w), F.lit(0)).cast("bigint").alias(out))


def dense_ids_in_order(df: DataFrame, group: str, order: Sequence[Column], out: str) -> DataFrame:
    """Number the rows of each ``group`` 1..n in ``order``.

    Meant for groups of bounded size (the distinct countries of one listing);
    the rows of one group are sorted in one task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("bigint"))


def sequential_ids(df: DataFrame, order: Sequence[Column], out: str, start: int | Column = 1,
                   slices: int | None = None) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` in ``order`` (unique ordering expected), gap-free.

    Rows are range-partitioned on the ordering (Spark samples the boundaries,
    so slices are balanced) and numbered inside their slice; each slice's
    offset is an exclusive running sum over per-slice counts, one row per
    slice. No task ever holds more than its slice.
    """
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id())
    # numbered once and written, so the counts and the rows they offset come from the same slicing
    # even if a lost executor forces a recompute
    local = materialize(sliced.withColumn("_n", F.row_number().over(Window.partitionBy("_slice").orderBy(*order))),
                        "numbered")
    counts = local.groupBy("_slice").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = local.join(F.broadcast(offsets), "_slice")  # one row per slice: a bounded broadcast
    return numbered.withColumn(out, (start_col + F.col("_off") + F.col("_n") - 1).cast("bigint")).drop(
        "_slice", "_n", "_off")
