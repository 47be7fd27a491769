"""Shard assignment on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Every shard owns virtual nodes scattered over the cells, a key
belongs to the cell its hash falls into, and goes to the first shard clockwise that still has room.
Only the number of keys per cell decides who overflows, so the walk around the ring runs on one
small histogram; the rows themselves are ranked inside their cell and pick up their shard and slot
from the resulting plan.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_BITS = 12  # 4,096 cells: the size of the histogram and about that of the plan


def _clockwise_shards(shards: int, virtual_nodes: int) -> list[list[int]]:
    """For each cell, all shards in the order in which a key of that cell meets them."""
    cells = 1 << CELL_BITS
    nodes = []
    for shard in range(shards):
        for v in range(virtual_nodes):
            digest = hashlib.sha256(f"{shard}/{v}".encode()).digest()
            nodes.append((int.from_bytes(digest[:8], "big") % cells, digest, shard))
    nodes.sort()
    places = [n[0] for n in nodes]
    order = []
    for cell in range(cells):
        first = bisect_left(places, cell)
        order.append(list(dict.fromkeys(n[2] for n in nodes[first:] + nodes[:first])))
    return order


def plan_cells(counts: dict[int, int], shards: int, virtual_nodes: int = 64,
               slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Place the keys of each cell: rows (cell, first rank, end rank, shard, slot of the first rank).

    ``slack`` is the share by which a shard may exceed the mean. At 0 the shards' counts differ by
    one at most; a larger value keeps more keys on the shard they hash to when shards come and go.
    """
    total = sum(counts.values())
    if slack > 0:
        room = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    plan = []
    order = _clockwise_shards(shards, virtual_nodes)
    for cell in sorted(counts):
        rank, left = 0, counts[cell]
        for shard in order[cell]:
            n = min(left, room[shard] - used[shard])
            if n:
                plan.append((cell, rank, rank + n, shard, used[shard]))
                used[shard] += n
                rank, left = rank + n, left - n
            if not left:
                break
    return plan


def assign_shards(rows: DataFrame, key: str | Column, shards: int, virtual_nodes: int = 64,
                  slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 inside the shard) to every row.

    Keys should be distinct, such as ids: the rows of a cell, about 1 in 4,096, are ranked together.
    Null keys count as one key value; rows that repeat a key are placed one by one, so they can end
    up in neighbouring shards. An empty table gives an empty result. Columns that ``rows`` already has
    under the two added names are replaced.
    """
    spark: SparkSession = rows.sparkSession
    key = F.col(key) if isinstance(key, str) else key
    place = F.xxhash64(key.cast("string"))
    kept = F.struct(*[rows[c] for c in rows.columns if c not in ("shard", "slot")])
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")
    counts = {r["cell"]: r["count"] for r in rows.select(cell.alias("cell")).groupBy("cell").count().collect()}
    plan = spark.createDataFrame(plan_cells(counts, shards, virtual_nodes, slack),
                                 "cell int, from_rank long, to_rank long, shard int, first_slot long")
    # the caller's columns travel as one struct, so that none of them can clash with the names used here
    ranked = rows.select(kept.alias("row"), place.alias("place"), cell.alias("cell"))
    in_cell = Window.partitionBy("cell").orderBy("place")
    ranked = ranked.withColumn("rank", F.row_number().over(in_cell).cast("long") - 1)
    # the plan has a row for each cell and each overflow out of it: bounded by the ring, not by the data
    placed = ranked.join(F.broadcast(plan), "cell").where("rank >= from_rank and rank < to_rank")
    return placed.select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Spread the documents over 16 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"))
    return assign_shards(documents, "doc_id", shards=16).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
