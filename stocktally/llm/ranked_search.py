"""Ranked lexical search: the highest-scoring documents for every query text.

A document is a sparse vector of term impacts, a query one of term weights, and the
score their inner product in whole numbers. Documents are searched longest vector
first, in buckets: once a query's k-th score so far exceeds what the longest vector
of a bucket could reach (Cauchy-Schwarz), the rest is skipped. Within a bucket, the
query's heaviest terms are multiplied out and only their remainder is bounded; the
survivors are rescored exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktally.llm.columns import LOWER, UPPER
from stocktally.session import materialize

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans(UPPER, LOWER)
QUERY_BLOCK = 2_000  # queries searched at once; more are searched block by block
BUCKET_ROWS = 512
FIRST_ROWS = 4_096  # the longest vectors, searched first for a score to beat
FOCUS_TERMS = 8
SLACK = 1 + 1e-9  # bounds are doubles: rounding must not lose a document
VECTOR_SCHEMA = "id long, terms array<int>, impacts array<long>, norm double"
FOUND_SCHEMA = "query int, id long, score long"


def terms(text: str | None) -> list[str]:
    """The terms of a text in order: runs of letters, digits and anything outside ASCII, A-Z in lower case."""
    return TERM.findall((text or "").translate(ASCII_LOWER))


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class Query:
    """One query's terms by their number, heaviest first, and their weights times their repeats."""

    terms: np.ndarray
    weights: np.ndarray


def _count_terms(docs: DataFrame, vocabulary: dict[str, int], text: str, identity: str) -> DataFrame:
    """(id, n, terms, counts): the number of terms of each text, and the repeats of those in the vocabulary."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms(body.as_py())
                held = Counter(filter(None.__ne__, map(vocabulary.get, found)))
                rows.append((name, len(found), list(held), list(held.values())))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
                                             if rows else [pa.array([], f.type) for f in schema], schema=schema)

    return docs.select(F.col(identity).cast("long"), text).mapInArrow(
        count, "id long, n long, terms array<int>, counts array<long>")


def _vectors(counted: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """(id, terms, impacts, norm): every document's impacts and their length, each weighted by its term."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("terms")
            numbers, counts = held.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), held.value_lengths().to_numpy())
            length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * length[row])
            norm = np.sqrt(np.bincount(row, weights[numbers] * impacts.astype(float) ** 2, len(batch)))
            offsets = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), held, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(impacts)),
                 pa.array(norm)], ["id", "terms", "impacts", "norm"])

    return counted.mapInArrow(weigh, VECTOR_SCHEMA)


class BucketSearch:
    """The ``k`` best documents of each query among the vectors given so far."""

    def __init__(self, queries: list[Query], weights: np.ndarray, k: int, to_beat: np.ndarray):
        self.queries, self.k = queries, k
        # With the weight's root on both sides, frequent terms add little to a vector's length.
        self.roots = np.sqrt(weights.astype(float))
        self.scaled = [q.weights / np.maximum(self.roots[q.terms], 1e-300) for q in queries]
        self.lengths = np.array([np.sqrt((s ** 2).sum()) for s in self.scaled])
        self.rests = np.array([np.sqrt((s[FOCUS_TERMS:] ** 2).sum()) for s in self.scaled])
        self.kth = to_beat.astype(np.int64).copy()  # a score below it cannot be among the k best
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]

    def add_bucket(self, ids: np.ndarray, rows: np.ndarray, terms_: np.ndarray, impacts: np.ndarray, norms: np.ndarray) -> None:
        """Search one bucket: ``norms`` of its documents, longest first, and their entries (row, term, impact)."""
        reached = np.flatnonzero(self.lengths * norms[0] * SLACK >= self.kth)
        if not len(reached):
            return
        dense = np.zeros((len(self.roots), len(ids)), np.int64)
        dense[terms_, rows] = impacts
        for i in reached:
            query, scaled = self.queries[i], self.scaled[i]
            within = int(np.searchsorted(-norms, -self.kth[i] / (self.lengths[i] * SLACK), "right"))
            focus = query.terms[:FOCUS_TERMS]
            held = dense[focus, :within] * self.roots[focus][:, None]
            rest = np.sqrt(np.maximum(norms[:within] ** 2 * SLACK - (held ** 2).sum(0), 0))
            bound = (scaled[:FOCUS_TERMS] @ held + self.rests[i] * rest) * SLACK
            left = np.flatnonzero(bound >= self.kth[i])
            scores = query.weights @ dense[np.ix_(query.terms, left)]
            good = np.flatnonzero((scores >= self.kth[i]) & (scores > 0))
            if len(good):
                merged = self.best[i] + list(zip((-scores[good]).tolist(), ids[left[good]].tolist()))
                self.best[i] = sorted(merged)[:self.k]
                if len(self.best[i]) == self.k:
                    self.kth[i] = max(self.kth[i], -self.best[i][-1][0])

    def found(self) -> pa.RecordBatch:
        rows = [(i, name, -score) for i, best in enumerate(self.best) for score, name in best]
        columns = zip(*rows) if rows else [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))],
                                          ["query", "id", "score"])


def _search(vectors: DataFrame, queries: list[Query], weights: np.ndarray, k: int, to_beat: np.ndarray) -> DataFrame:
    """(query, id, score): the ``k`` best of every partition for each query, those below ``to_beat`` left out."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = BucketSearch(queries, weights, k, to_beat)
        for batch in batches:
            for at in range(0, len(batch), BUCKET_ROWS):
                part = batch.slice(at, BUCKET_ROWS)
                held = part.column("terms")
                rows = np.repeat(np.arange(len(part)), held.value_lengths().to_numpy())
                searched.add_bucket(part.column("id").to_numpy(), rows, held.flatten().to_numpy(),
                                    part.column("impacts").flatten().to_numpy(), part.column("norm").to_numpy())
        yield searched.found()

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (vectors.sortWithinPartitions(F.desc("norm")).mapInArrow(search, FOUND_SCHEMA)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", identity: str = "doc_id",
                     query_text: str = "text", query_identity: str = "item_id") -> DataFrame:
    """(query id, rank, document id, score): the ``k`` highest-scoring documents for every query.

    A term that ``h`` of the N documents with terms hold weighs ``term_weight(N, h)``.
    Its impact in a document grows with its repeats there and shrinks with the
    document's length against the mean. Only scores above 0 count; ties go to the
    smaller id. Texts without terms find nothing and are never found, nor are
    documents without an id. Query rows that repeat an id and its text count once; different texts
    under one id are searched each. An empty table gives an empty result.
    """
    asked = queries.select(F.col(query_identity).alias("query_id"), F.col(query_text).alias("text")).distinct()
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        # A block holds about QUERY_BLOCK queries, however many there are.
        rows = asked.filter(block == number).orderBy("query_id", "text").collect()
        part = _search_block(docs, rows, asked.schema["query_id"].dataType.simpleString(), k, text, identity)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("query_id").alias(query_identity), "rank", F.col("id").alias(identity), "score")


def _search_block(docs: DataFrame, asked: list, kind: str, k: int, text: str, identity: str) -> DataFrame:
    spark = docs.sparkSession
    counted_queries = [Counter(terms(row["text"])) for row in asked]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted_queries)))}
    counted = materialize(_count_terms(docs, vocabulary, text, identity), "term-counts")
    n_docs, n_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most one row for each term of this block's queries.
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(n_docs, holders.get(i, 0)) for i in range(len(vocabulary))], np.int64)

    made = []
    for counts in counted_queries:
        numbers = np.array([vocabulary[term] for term in counts], np.int64)
        weighed = weights[numbers] * np.array(list(counts.values()), np.int64)
        order = np.argsort(-weighed, kind="stable")
        made.append(Query(numbers[order], weighed[order]))

    vectors = _vectors(counted.filter(F.col("id").isNotNull() & (F.size("terms") > 0)), weights, n_docs, n_terms)
    longest = vectors.orderBy(F.desc("norm"), "id").limit(FIRST_ROWS)
    to_beat = np.ones(len(asked), np.int64)
    for row in _search(longest, made, weights, k, to_beat).filter(F.col("rank") == k).collect():
        to_beat[row["query"]] = row["score"]
    names = spark.createDataFrame([(i, row["query_id"]) for i, row in enumerate(asked)], f"query int, query_id {kind}")
    return _search(vectors, made, weights, k, to_beat).join(F.broadcast(names), "query").select("query_id", "rank", "id", "score")
