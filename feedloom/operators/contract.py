"""Table contract audit: not-null columns, maximum lengths and duplicate keys, counted without changing rows.

One aggregate per table counts nulls and over-long values for every audited
column at once; duplicate keys are a ``groupBy(key)`` whose partial counts
combine map side. Strict mode raises when any count is positive; the audit
itself is a handful of rows, so checking it on the driver moves no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sources.warehouse import TableContract

AUDIT_COLUMNS = ["table", "column", "check", "violations"]


class ContractViolation(Exception):
    """Raised by strict audits."""


def audit(table: str, df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows (table, column, check, violations) for every check the contract states, zeros included."""
    checks: list[tuple[str, str, F.Column]] = []
    for c in contract.columns:
        if c.not_null or c.name in contract.key:
            checks.append((c.name, "not_null", F.count_if(F.col(c.name).isNull())))
        if c.max_length is not None:
            checks.append((c.name, "max_length", F.count_if(F.char_length(F.col(c.name)) > c.max_length)))
    counts = df.agg(*[expr.cast("bigint").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column"), F.lit(check).alias("check"), F.col(f"c{i}").alias("violations"))
        for i, (col, check, _) in enumerate(checks)])).alias("r")).select(F.lit(table).alias("table"), "r.*")
    for k in contract.key:
        dup = (df.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).agg(F.count(F.lit(1)).cast("bigint").alias("violations")))
        rows = rows.unionByName(dup.select(F.lit(table).alias("table"), F.lit(k).alias("column"),
                                           F.lit("unique").alias("check"), "violations"))
    return rows


def assert_clean(report: DataFrame) -> None:
    """Strict mode: raise :class:`ContractViolation` naming every positive count."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        raise ContractViolation("; ".join(f"{r['table']}.{r['column']} {r['check']}: {r['violations']}" for r in bad))
