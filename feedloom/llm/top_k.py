"""Exact top-k search by inner product: a Voronoi join of queries and data.

Pivots cut the space into cells. Small summaries of the cells bound how far a cell's queries have to look, and
triangle inequalities then tell which vectors can be among their best. Only those are sent to the queries, and
every group of queries is solved by matrix products.

Bounds need distances, so every data vector gets one more component that gives all of them the same length: the
nearest vector is then the one with the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import materialize

PIVOTS = 32
QUERY_BLOCK = 500  # queries that a task holds at a time
DATA_BLOCK = 50_000  # vectors that a task gets
STEP = 8192  # vectors in one matrix product
EXACT = 2**53  # up to here, whole numbers add up exactly as floating-point ones


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of floats; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, vector in zip(out, column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column):
        row[:len(vector)] = vector
    return out


def _with_cells(vectors: DataFrame, pivots: np.ndarray, length2: float, as_query: bool) -> DataFrame:
    """Add the nearest pivot's number and the distance to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                v = _matrix(part.column("v"), pivots.shape[1])
                own2 = (v**2).sum(axis=1)
                if not as_query:
                    v[:, -1] = np.sqrt(np.maximum(0, length2 - own2))
                    own2 = np.full(len(v), length2)
                apart2 = np.maximum(0, own2[:, None] + (pivots**2).sum(axis=1) - 2 * v @ pivots.T)
                cell = apart2.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("v"), pa.array(cell, pa.int32()),
                    pa.array(np.sqrt(apart2[np.arange(len(v)), cell]))], ["id", "v", "cell", "far"])

    return vectors.mapInArrow(assign, "id long, v array<long>, cell int, far double")


def reach(pivots: np.ndarray, nearest: dict[int, list[float]], widest: dict[int, float], k: int) -> list[tuple]:
    """Rows (query cell, data cell, least, most): how far from its pivot a vector must be to matter to the queries.

    ``nearest`` has the smallest distances to the pivot in each data cell, ``widest`` the largest one of each query cell.
    """
    between = np.sqrt(((pivots[:, None] - pivots[None]) ** 2).sum(axis=2))
    slack = 1e-6 * (1 + float(between.max()))
    rows = []
    for cell, radius in widest.items():
        upper = sorted(radius + between[cell, other] + d for other, ds in nearest.items() for d in ds)
        bound = float(upper[k - 1]) if len(upper) >= k else math.inf
        for other in nearest:
            gap = float(between[cell, other])
            rows.append((cell, other, gap - radius - bound - slack, gap + radius + bound + slack))
    return rows


def _best(k: int, width: int):
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        """The k best vectors of the block for each of its queries."""
        asks, data = rows[rows["asks"]], rows[~rows["asks"]].sort_values("id")
        ids = data["id"].to_numpy()
        queries = _matrix(asks["v"], width)
        out = []
        for start in range(0, len(data), STEP):
            part, names = _matrix(data["v"].iloc[start:start + STEP], width), ids[start:start + STEP]
            if np.abs(queries).max(initial=0) * np.abs(part).max(initial=0) * width < EXACT:
                scores = (queries @ part.T).astype(np.int64)
            else:
                scores = queries.astype(np.int64) @ part.astype(np.int64).T
            for query, row in zip(asks["id"], scores):
                others = np.flatnonzero(names != query)
                row = row[others]
                if len(row) > k:
                    last = np.partition(row, -k)[-k]
                    above, level = np.flatnonzero(row > last), np.flatnonzero(row == last)
                    chosen = np.concatenate([above, level[:k - len(above)]])  # ids ascend: the smaller ones of a tie
                else:
                    chosen = np.arange(len(row))
                out += [(query, names[others[i]], row[i]) for i in chosen]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")
    return solve


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: rows (query_id, rank, vec_id, score).

    Both tables have the columns ``id`` and ``v`` (whole numbers); others are ignored. A vector never answers the
    query of its own id. Ties go to the smaller id, and a query gets all vectors if there are fewer than ``k``.
    Null ids and null or empty vectors take no part; shorter vectors count as filled up with zeros. Without
    vectors or queries the result is empty. Products must fit into 64 bits.
    """
    spark = vectors.sparkSession
    usable = lambda rows: rows.select(F.col("id").cast("long").alias("id"), F.col("v").cast("array<long>").alias("v")).where(
        "id is not null and size(v) > 0")
    vectors, queries = usable(vectors), usable(queries)
    length2 = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = vectors.agg(F.max(length2).alias("length2"), F.max(F.size("v")).alias("width")).first()
    widest_query = queries.agg(F.max(F.size("v"))).first()[0]
    if size["width"] is None or widest_query is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(size["width"], widest_query)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = _matrix(pd.Series([r["v"] for r in chosen]), width + 1)
    pivots[:, -1] = np.sqrt(np.maximum(0, size["length2"] - (pivots**2).sum(axis=1)))

    data = materialize(_with_cells(vectors, pivots, size["length2"], as_query=False), "vector-cells")
    asked = materialize(_with_cells(queries, pivots, size["length2"], as_query=True), "query-cells")
    by_distance = Window.partitionBy("cell").orderBy("far")
    nearest: dict[int, list[float]] = {}
    # one more than k, because a query's own vector may be among them
    for row in data.select("cell", "far", F.row_number().over(by_distance).alias("n")).where(F.col("n") <= k + 1).collect():
        nearest.setdefault(row["cell"], []).append(row["far"])
    cells = asked.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).orderBy("cell").collect()
    bounds = reach(pivots, nearest, {r["cell"]: r["far"] for r in cells}, k + 1)

    # neighbouring cells share a group as long as their queries fit into a block; large cells have several blocks
    groups, filled, group = {}, 0, 0
    for row in cells:
        if filled and filled + row["n"] > QUERY_BLOCK:
            group, filled = group + 1, 0
        groups[row["cell"]] = group
        filled += row["n"]
    blocks = {g: math.ceil(sum(r["n"] for r in cells if groups[r["cell"]] == g) / QUERY_BLOCK) for g in set(groups.values())}
    parts = math.ceil(data.count() / DATA_BLOCK)
    limits = spark.createDataFrame([(groups[cell], blocks[groups[cell]], other, least, most) for cell, other, least, most in bounds],
                                   "group int, blocks int, cell int, least double, most double")
    limits = limits.groupBy("group", "blocks", "cell").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    # at most a row for each pair of cells: bounded by the number of pivots
    needed = data.join(F.broadcast(limits), "cell").where("far between least and most").select(
        "group", every(F.col("blocks")).alias("block"), own(F.lit(parts)).alias("part"), "id", "v", F.lit(False).alias("asks"))
    of_cell = spark.createDataFrame([(cell, g, blocks[g]) for cell, g in groups.items()], "cell int, group int, blocks int")
    asking = asked.join(F.broadcast(of_cell), "cell").select(
        "group", own(F.col("blocks")).alias("block"), every(F.lit(parts)).alias("part"), "id", "v", F.lit(True).alias("asks"))
    found = needed.union(asking).groupBy("group", "block", "part").applyInPandas(
        _best(k, width), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all, by the inner product of whole-number components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = spark.read.parquet(f"{base}/embeddings.parquet").where(F.forall("embedding", finite))
    vectors = rows.select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("v"))
    return top_k(vectors, vectors.where("id % 100 = 0"), 10)
