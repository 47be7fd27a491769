"""Set-based upserts: delete target rows whose key is staged, then insert every staged row.

This is the warehouse's ``DELETE ... USING staging`` followed by
``INSERT ... SELECT``, expressed as an anti-join and a union so Spark plans it
as one job. Keys compare by plain equality, so a null key never matches: a
target row with a null key survives, and a staged row with a null key is
inserted every time. Staging duplicates all survive. When several runs are
applied in order, the result equals applying them one by one: every key ends
with the rows of the last run that staged it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _non_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def delete_insert(target: DataFrame, staging: DataFrame, keys: Sequence[str],
                  flag: str | None = None) -> DataFrame:
    """Target rows whose key no staging row has, plus all staging rows (``flag`` marks which side)."""
    staged_keys = staging.where(_non_null(keys)).select(*keys).distinct()
    kept = target.join(staged_keys, list(keys), "left_anti")
    if flag:
        kept = kept.withColumn(flag, F.lit(False))
        staging = staging.withColumn(flag, F.lit(True))
    return kept.unionByName(staging.select(*kept.columns))


def delete_insert_runs(target: DataFrame, staging: DataFrame, keys: Sequence[str], run_order: Sequence[str],
                       flag: str | None = None) -> DataFrame:
    """Apply the staging rows of many runs, in ``run_order``, as one set-based step.

    For each non-null key the rows of the latest run that staged it win; rows
    with a null key are inserted from every run; target rows with an unstaged
    or null key stay. ``run_order`` columns are dropped from the result.
    """
    order = F.struct(*run_order)
    keyed = staging.where(_non_null(keys))
    last = keyed.groupBy(*keys).agg(F.max(order).alias("_last"))
    winners = keyed.join(last, list(keys)).where(order == F.col("_last")).drop("_last")
    nulls = staging.where(~_non_null(keys))
    inserted = winners.unionByName(nulls).drop(*run_order)
    return delete_insert(target, inserted, keys, flag)
