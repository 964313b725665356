"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, several
times with other projections and shifts. Spark sorts each order by range; a query's
candidates are the vectors within a window around it in any of the orders, reranked
by exact distance. The window's width is measured, not guessed: a sample of queries
is searched by brute force, and the window is what finds the stated share of their
true neighbours. Equal vectors are searched as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktally.functions.frames import number_rows
from stocktally.session import materialize

PROJECTED, BITS = 8, 7  # dimensions and bits of each: a key of 56 bits
BLOCK_ROWS, MOST_BLOCK_ROWS = 4096, 1 << 16
QUERIES_IN_TASK = 20_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (whole numbers below 2**bits)."""
    x = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0]) ^ swap
            x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where((x[-1] >> level) & 1 == 1, turn ^ ((1 << level) - 1), turn)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            key = (key << 1) | (((column ^ turn) >> level) & 1)
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL or zero, all components finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """(point, ids, vector): each distinct vector with the smallest ``copies`` ids that hold it."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    # Spark applies the limit before the exchange, so a vector with very many copies sends few rows.
    return (vectors.withColumn("rank", rank).filter(F.col("rank") <= copies)
            .groupBy("vector").agg(F.min("id").alias("point"), F.array_sort(F.collect_list("id")).alias("ids")))


def _closest(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query (position, indexes of its k nearest points, exact distances), ties to smaller ids."""
    lengths = (queries ** 2).sum(1)[:, None] + (points ** 2).sum(1)[None]
    rough = np.where(allowed, lengths - 2 * queries @ points.T, np.inf)
    kth = np.partition(rough, min(k, len(points)) - 1, axis=1)[:, min(k, len(points)) - 1]
    # Every point that rounding could place among the k nearest, however many are equally near.
    close = np.isfinite(rough) & (rough <= kth[:, None] + 1e-12 * lengths)
    for i, row in enumerate(close):
        found = np.flatnonzero(row)
        exact = np.sqrt(((points[found] - queries[i]) ** 2).sum(1))
        order = np.lexsort((ids[found], exact))[:k]
        yield i, found[order], exact[order]


def _curve_positions(points: DataFrame, curves: int) -> DataFrame:
    """(curve, point, position): each point's place in each order; an order's places follow the one's before."""
    n_dims = F.size(F.first("vector"))
    stats = points.agg(n_dims.alias("n"), F.avg(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("norm2"))
    size, norm2 = stats.first()
    spread = 3 * float(np.sqrt(norm2 / size))  # of a projected component; beyond it cells are clipped
    random = np.random.default_rng(11)
    turns = [np.linalg.qr(random.normal(size=(size, size)))[0][:, :PROJECTED] for _ in range(curves)]
    shifts = random.random((curves, min(PROJECTED, size))) / 2

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            for curve in range(curves):
                place = np.clip(vectors @ turns[curve] / spread, -1, 1) / 4 + 0.25 + shifts[curve]
                cells = np.minimum((place * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), curve, np.int32)), batch.column(0), pa.array(hilbert_keys(cells, BITS))],
                    ["curve", "point", "key"])

    keyed = points.select("point", "vector").mapInArrow(keys, "curve int, point long, key long")
    return number_rows(materialize(keyed, "curve-keys"), [F.col("curve"), F.col("key"), F.col("point")], "position")


def _window(points: DataFrame, asked: DataFrame, positions: DataFrame, k: int, recall: float, sample: int) -> int:
    """The distance along the curves within which ``recall`` of the sampled queries' true neighbours lie."""
    chosen = asked.orderBy(F.xxhash64("point")).limit(sample).join(points, "point").select("point", "vector").toPandas()
    names, vectors = chosen["point"].to_numpy(), np.stack(chosen["vector"]).astype(np.float64)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            rows = [(int(names[i]), int(ids[j]), float(d)) for i, found, exact in _closest(
                vectors, _matrix(batch.column(1)), ids, names[:, None] != ids[None], k) for j, d in zip(found, exact)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else
                                             [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())],
                                             ["query", "point", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "point"))
    true = materialize(points.select("point", "vector").mapInArrow(brute_force, "query long, point long, score double")
                       .withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "point"), "true-neighbours")
    here = positions.select("curve", F.col("point").alias("query"), F.col("position").alias("at"))
    apart = (true.join(F.broadcast(true.select("query").distinct()), "query")
             .join(positions, "point").join(here, ["curve", "query"])
             .groupBy("query", "point").agg(F.min(F.abs(F.col("position") - F.col("at"))).alias("apart")))
    return int(apart.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0) + 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = 8, recall: float = 0.96,
                       sample: int = 200, vector: str = "embedding", identity: str = "vec_id") -> DataFrame:
    """(query_id, rank, identity, score): the ``k`` nearest other rows found for each row where ``is_query`` holds.

    Nearness is Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are NULL, zero, or hold a NULL or non-finite component take no part,
    nor do those without an id or of another length than most. Rows that repeat an id
    and its vector count once. With fewer candidates than ``k``, all are returned; an
    empty table gives an empty result.
    """
    valid = materialize(vectors.filter(F.col(identity).isNotNull() & usable(F.col(vector)))
                        .select(F.col(identity).cast("long").alias("id"), F.col(vector).alias("vector"),
                                is_query.alias("asks")).dropDuplicates(["id", "vector"]), "vectors")
    lengths = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return valid.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(identity),
                            F.lit(0.0).alias("score"))
    valid = valid.filter(F.size("vector") == lengths[0]["n"])
    points = materialize(_distinct_vectors(valid.select("id", "vector"), k + 1), "distinct-vectors")
    queries = materialize(valid.filter("asks").join(points.select("vector", "point"), "vector").select("id", "point"),
                          "queries")
    asked = queries.select("point").distinct()
    n_points, n_asked = points.count(), asked.count()
    if not n_asked:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(identity),
                              F.lit(0.0).alias("score"))
    positions = _curve_positions(points, curves)
    window = _window(points, asked, positions, k, recall, sample)
    found = _search(points, asked, positions, window, k, n_points, n_asked)
    # A point stands for all ids with its vector; a query leaves itself out.
    itself = asked.select(F.col("point").alias("query"), "point", F.lit(0.0).alias("score"))
    best = Window.partitionBy("query").orderBy("score", "id")
    expanded = (found.union(itself).join(points.select("point", "ids"), "point")
                .select("query", "score", F.explode("ids").alias("id"))
                .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1).drop("place"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (queries.select(F.col("id").alias("query_id"), F.col("point").alias("query")).join(expanded, "query")
            .filter(F.col("id") != F.col("query_id")).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(identity), "score"))


def _search(points: DataFrame, asked: DataFrame, positions: DataFrame, window: int, k: int, n_points: int,
            n_asked: int) -> DataFrame:
    """(query, point, score): the k nearest distinct vectors found in the windows of all orders."""
    # Wide windows get larger blocks, so that a query reaches few of them, up to what a task can hold.
    block_rows = min(max(BLOCK_ROWS, window // 2), MOST_BLOCK_ROWS)
    # So many queries reach a block that they are dealt to several tasks, each with the block's points.
    parts = -(-n_asked * (2 * window + block_rows) // (n_points * QUERIES_IN_TASK))
    placed = positions.select("curve", "point", F.col("position").cast("long").alias("position")).join(
        points.select("point", "vector"), "point")
    block = F.floor(F.col("position") / block_rows)
    held = placed.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                         F.lit(False).alias("asks"), "curve", "point", "position", "vector")
    reached = F.sequence(F.floor((F.col("position") - window) / block_rows), F.floor((F.col("position") + window) / block_rows))
    asking = placed.join(asked, "point", "left_semi").select(
        F.explode(reached).alias("block"), F.pmod(F.xxhash64("point"), F.lit(parts)).cast("int").alias("part"),
        F.lit(True).alias("asks"), "curve", "point", "position", "vector")

    def rerank(rows: pd.DataFrame) -> pd.DataFrame:
        queries, near = rows[rows["asks"]], rows[~rows["asks"]]
        found = []
        if len(queries) and len(near):
            vectors, ids = np.stack(near["vector"]).astype(np.float64), near["point"].to_numpy()
            for at in range(0, len(queries), 500):
                some = queries.iloc[at:at + 500]
                allowed = ((np.abs(some["position"].to_numpy()[:, None] - near["position"].to_numpy()[None]) <= window)
                           & (some["curve"].to_numpy()[:, None] == near["curve"].to_numpy()[None])
                           & (some["point"].to_numpy()[:, None] != ids[None]))
                names = some["point"].to_numpy()
                for i, nearest, exact in _closest(np.stack(some["vector"]).astype(np.float64), vectors, ids, allowed, k):
                    found.append(pd.DataFrame({"query": names[i], "point": ids[nearest], "score": exact}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "point": [], "score": []})

    merged = held.union(asking).groupBy("block", "part").applyInPandas(rerank, "query long, point long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "point"))
    return (merged.groupBy("query", "point").agg(F.min("score").alias("score"))
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "point", "score"))
