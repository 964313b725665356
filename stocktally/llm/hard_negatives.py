"""Hard negatives: for an anchor and a similar row, rows of other labels that score almost as high.

All vectors are packed into an R-tree by sort-tile-recursive packing: Spark sorts them
into slabs along one coordinate, each slab is tiled along two more into leaves, and
every slab, branch and leaf keeps its bounding box. A box's smallest and largest value
on each coordinate give the interval that an anchor's inner products with its rows
lie in. The search takes boxes best first and leaves out those whose interval misses
every score window still open, or lies strictly below the k-th score found so far.
Components are whole numbers, so scores and bounds are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktally.session import materialize

SLAB_ROWS, LEAF_ROWS, BRANCH_LEAVES = 16_384, 256, 8
ANCHORS_IN_TASK = 4_096
ANY_SCORE = 1 << 62
LEAF_SCHEMA = "slab int, ids binary, labels binary, vectors binary, low array<double>, high array<double>"
FOUND_SCHEMA = "anchor long, goal long, id long, score long"


def whole_vectors(vectors: DataFrame, scale: int, vector: str, label: str, identity: str) -> DataFrame:
    """(id, label, vector): the rows that take part, each component x as floor(scale * x)."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.filter(F.col(identity).isNotNull() & F.col(label).isNotNull() & finite)
            .select(F.col(identity).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def tile(vectors: np.ndarray, coordinates: list[int]) -> list[np.ndarray]:
    """Row numbers of each leaf: slices of equal size along one coordinate, cut into leaves along the next."""
    leaves = -(-len(vectors) // LEAF_ROWS)
    slice_rows = -(-leaves // int(np.ceil(np.sqrt(leaves)))) * LEAF_ROWS
    order = np.argsort(vectors[:, coordinates[0]], kind="stable")
    slices = [order[at:at + slice_rows] for at in range(0, len(order), slice_rows)]
    inner = [part[np.argsort(vectors[part, coordinates[1]], kind="stable")] for part in slices]
    return [part[at:at + LEAF_ROWS] for part in inner for at in range(0, len(part), LEAF_ROWS)]


def pack_tree(points: DataFrame, size: int) -> DataFrame:
    """The leaves of the tree over ``points`` (id, label, vector of ``size`` components), in LEAF_SCHEMA, stored."""
    spread = points.agg(F.count(F.lit(1)), *[F.var_pop(F.col("vector")[i]) for i in range(size)]).first()
    widest = [int(i) for i in np.argsort(-np.array(spread[1:], float), kind="stable")]
    first, *others = (widest * 3)[:3]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)  # one slab
        rows = pa.Table.from_batches(held) if held else None
        if rows is None or not len(rows):
            return
        ids, labels = (rows.column(name).to_numpy() for name in ("id", "label"))
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        slab = TaskContext.get().partitionId()
        leaves = [(slab, ids[leaf].tobytes(), labels[leaf].tobytes(), vectors[leaf].tobytes(),
                   vectors[leaf].min(0), vectors[leaf].max(0)) for leaf in tile(vectors, others)]
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        names = ["slab", "ids", "labels", "vectors", "low", "high"]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*leaves), kinds)], names)

    # The id in the order cuts a group of equal vectors, however large.
    slabs = points.repartitionByRange(-(-spread[0] // SLAB_ROWS), F.col("vector")[first], "id")
    return materialize(slabs.mapInArrow(pack, LEAF_SCHEMA), "box-tree")


def intervals(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest inner product that each anchor can have with a row of each box."""
    plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T


class Slab:
    """One slab's leaves and branches, searched for one anchor at a time."""

    def __init__(self, leaves: pd.DataFrame):
        self.ids = [np.frombuffer(b, np.int64) for b in leaves["ids"]]
        self.labels = [np.frombuffer(b, np.int64) for b in leaves["labels"]]
        self.vectors = [np.frombuffer(b, np.float64).reshape(len(i), -1) for b, i in zip(leaves["vectors"], self.ids)]
        low, high = np.stack(leaves["low"]), np.stack(leaves["high"])
        starts = np.arange(0, len(low), BRANCH_LEAVES)
        # Boxes of the branches first, then of the leaves.
        self.branches = len(starts)
        self.low = np.concatenate([np.minimum.reduceat(low, starts), low])
        self.high = np.concatenate([np.maximum.reduceat(high, starts), high])

    def search(self, anchor: int, label: int, vector: np.ndarray, low: np.ndarray, high: np.ndarray,
               goals: list[tuple[int, int, int]], k: int, same_label: bool) -> Iterator[tuple]:
        """For each goal (name, lowest, highest score): the k best rows (anchor, name, id, score), ties to smaller ids.

        ``low`` and ``high`` are the anchor's intervals for all boxes.
        """
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in goals]
        least = [lowest for _, lowest, _ in goals]  # a lower score is of no use to the goal
        queue = [(-high[box], box) for box in range(self.branches)]
        heapq.heapify(queue)
        while queue:
            top, box = heapq.heappop(queue)
            if -top < min(least):
                break
            open_goals = [g for g, (_, _, highest) in enumerate(goals) if -top >= least[g] and low[box] <= highest]
            if not open_goals:
                continue
            if box < self.branches:
                first = self.branches + box * BRANCH_LEAVES
                for leaf in range(first, min(first + BRANCH_LEAVES, len(high))):
                    heapq.heappush(queue, (-high[leaf], leaf))
                continue
            leaf = box - self.branches
            allowed = (self.labels[leaf] == label) == same_label
            allowed &= self.ids[leaf] != anchor
            scores = (self.vectors[leaf] @ vector).astype(np.int64)
            for g in open_goals:
                good = np.flatnonzero(allowed & (scores >= least[g]) & (scores <= goals[g][2]))
                if len(good):
                    ids, values = np.append(best[g][0], self.ids[leaf][good]), np.append(best[g][1], scores[good])
                    order = np.lexsort((ids, -values))[:k]
                    best[g] = ids[order], values[order]
                    if len(order) == k:
                        least[g] = max(least[g], int(values[order[-1]]))
        for (name, _, _), (ids, values) in zip(goals, best):
            yield from ((anchor, name, i, value) for i, value in zip(ids.tolist(), values.tolist()))


def search_tree(leaves: DataFrame, slab_boxes: list, anchors: DataFrame, n_anchors: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, goal, id, score, rank): the ``k`` best rows for every goal of every anchor.

    ``anchors`` has columns id, label, vector and goals, an array of (name, lowest, highest).
    An anchor goes to the slabs whose box its goals can be met in.
    """
    numbers = np.array([row["slab"] for row in slab_boxes])
    low, high = np.array([row["low"] for row in slab_boxes]), np.array([row["high"] for row in slab_boxes])

    @F.pandas_udf("array<int>")
    def reached(vector: pd.Series, lowest: pd.Series, highest: pd.Series) -> pd.Series:
        smallest, largest = intervals(np.stack(vector), low, high)
        met = (largest >= lowest.to_numpy()[:, None]) & (smallest <= highest.to_numpy()[:, None])
        return pd.Series([numbers[row] for row in met])

    parts = -(-n_anchors // ANCHORS_IN_TASK)
    sent = anchors.withColumn("slab", F.explode(reached(
        "vector", F.array_min("goals.lowest"), F.array_max("goals.highest")))).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    held = leaves.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(boxes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple] = []
        if len(boxes) and len(asked):
            slab = Slab(boxes)
            for at in range(0, len(asked), 256):
                some = asked.iloc[at:at + 256]
                vectors = np.stack(some["vector"])
                lows, highs = intervals(vectors, slab.low, slab.high)
                for i, (name, label, goals) in enumerate(zip(some["id"], some["label"], some["goals"])):
                    wanted = [(goal["name"], goal["lowest"], goal["highest"]) for goal in goals]
                    rows += slab.search(name, label, vectors[i], lows[i], highs[i], wanted, k, same_label)
        return pd.DataFrame(rows, columns=["anchor", "goal", "id", "score"]).astype("int64")

    found = held.groupBy("slab", "part").cogroup(sent.groupBy("slab", "part")).applyInPandas(search, FOUND_SCHEMA)
    best = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256, vector: str = "embedding",
                        label: str = "label", identity: str = "vec_id") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner product. For each,
    the negatives are the ``negatives`` highest-scoring rows of other labels whose score is from
    ``least_percent`` to ``most_percent`` percent of the positive's; ties go to the smaller id. Rows without an id, label or
    vector, with a NULL or non-finite component, or with another number of components than most take no part;
    rows that repeat an id, label and vector count once. An empty table gives an empty result. Scores are exact
    below 2**53.
    """
    asks = vectors.select("*", F.coalesce(is_anchor, F.lit(False)).alias("__asks"))
    points = whole_vectors(vectors, scale, vector, label, identity)
    points = materialize(points.dropDuplicates(["id", "label", "vector"]), "whole-vectors")
    names = asks.filter("__asks").select(F.col(identity).cast("long").alias("id")).distinct()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    sizes = points.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes or not sizes[0]["n"]:
        return vectors.sparkSession.createDataFrame([], result)
    points = points.filter(F.size("vector") == sizes[0]["n"])
    leaves = pack_tree(points, sizes[0]["n"])
    # One box for every SLAB_ROWS rows: the top of the tree.
    each = range(sizes[0]["n"])
    slab_boxes = leaves.groupBy("slab").agg(F.array(*[F.min(F.col("low")[i]) for i in each]).alias("low"),
                                            F.array(*[F.max(F.col("high")[i]) for i in each]).alias("high")).collect()
    anchors = materialize(points.join(names, "id", "left_semi"), "anchors")
    n_anchors = max(1, anchors.count())

    def goal(name: Column, lowest: Column, highest: Column) -> Column:
        return F.struct(name.cast("long").alias("name"), lowest.cast("long").alias("lowest"), highest.cast("long").alias("highest"))

    anything = anchors.withColumn("goals", F.array(goal(F.lit(0), F.lit(-ANY_SCORE), F.lit(ANY_SCORE))))
    similar = materialize(search_tree(leaves, slab_boxes, anything, n_anchors, positives, True)
                          .select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Below 0 the upper bound lies under the lower one, so nothing can fit.
    lowest = F.ceil(F.col("positive_score") * least_percent / F.lit(100).cast("decimal(3,0)"))
    highest = F.floor(F.col("positive_score") * most_percent / F.lit(100).cast("decimal(3,0)"))
    windows = (similar.filter(F.col("positive_score") >= 0).groupBy(F.col("anchor").alias("id"))
               .agg(F.collect_list(goal(F.col("positive_id"), lowest, highest)).alias("goals")))
    found = search_tree(leaves, slab_boxes, anchors.join(windows, "id"), n_anchors, negatives, False)
    return (found.withColumnRenamed("goal", "positive_id").join(similar, ["anchor", "positive_id"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
