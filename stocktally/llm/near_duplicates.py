"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

One permutation of all shingle hashes fills every bin of a signature; an empty bin
takes the value of a filled one that a fixed random preference of its own picks
(optimal densification). Bands of the signature put documents into buckets.
Documents with equal sets are one from then on. Buckets with the same most typical
document form a region, so that a group of copies is searched once and not once in
each of its buckets. Every two documents of a region meet in a task, as blocks of
documents and never as rows of pairs: first their signatures, then the full sets of
those that may have a partner. A task starts with typical documents, and those that it
has linked are compared with each other no more. Documents that stay apart from the
rest are compared with all of their region.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stocktally.functions.frames import sized_broadcast
from stocktally.llm.columns import row_hash, rows_in
from stocktally.llm.components import connected_components
from stocktally.llm.shingles import mix, shingle_sets
from stocktally.session import materialize

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
BIN_STARTS = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
# Row i: in which order bin i prefers the other bins when it is empty.
PREFERENCE = np.random.Generator(np.random.PCG64(7)).permuted(
    np.tile(np.arange(BINS, dtype=np.uint8), (BINS, 1)), axis=1)
BLOCK_TEXTS = 1024  # signatures compared at a time with as many others
BLOCK_SHINGLES = 1 << 18  # the same for full sets, 2 MB
SMALL_SET = 100  # sets too small for the signature to estimate their similarity


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches: hashing takes many times the memory of the texts."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield batch.slice(at, 500)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each of BINS equal ranges of the hash values; ``shingles`` is sorted and not empty."""
    first = np.searchsorted(shingles, BIN_STARTS)
    filled = np.diff(np.append(first, len(shingles))) > 0
    values = shingles[np.minimum(first, len(shingles) - 1)]
    if not filled.all():
        empty, donors = np.flatnonzero(~filled), np.flatnonzero(filled)
        values[empty] = values[donors[PREFERENCE[np.ix_(empty, donors)].argmin(1)]]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    keys, rows = np.arange(BANDS, dtype=np.uint64), values.reshape(BANDS, ROWS)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(5) + rows[:, i])
    return keys


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, bands, sketch): equal sets have equal set_a and set_b.

    Columns of ``docs`` after the id and the text are passed on.
    """
    kind, others = docs.schema["id"].dataType.simpleString(), docs.columns[2:]
    passed = "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in others)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, sums_a, sums_b, bands, sketches = [], [], [], [], []
            for found in shingle_sets(batch.column(1), width):
                values = signature(found) if len(found) else found
                sizes.append(len(found))
                sums_a.append(found.sum(dtype=np.uint64))
                sums_b.append(mix(found).sum(dtype=np.uint64))
                bands.append(band_keys(values).view(np.int64) if len(found) else None)
                sketches.append(values.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(sums_a, np.uint64).view(np.int64)),
                 pa.array(np.array(sums_b, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary()), *batch.columns[2:]],
                ["id", "n_shingles", "set_a", "set_b", "bands", "sketch", *others])

    return docs.mapInArrow(
        sign, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary{passed}")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, set_a, shingles), with set_a as in ``_signatures``."""
    kind = docs.schema["id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = list(shingle_sets(batch.column(1), width))
            sums = np.array([shingles.sum(dtype=np.uint64) for shingles in found], np.uint64)
            sets = pa.array([shingles.view(np.int64) for shingles in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums.view(np.int64)), sets],
                                             ["id", "set_a", "shingles"])

    return docs.mapInArrow(hashes, f"id {kind}, set_a long, shingles array<long>")


def _regions(reps: DataFrame) -> DataFrame:
    """(centre, id, typical): the members of all buckets whose most typical text is ``centre``."""
    in_buckets = reps.select("id", F.explode("bands").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = materialize(in_buckets.join(materialize(shared, "shared-buckets"), "bucket"), "buckets")
    # Who shares many buckets with many others is likely the text that the others were made from.
    typical = members.groupBy("id").agg(F.sum("size").alias("typical"))
    members = materialize(members.select("id", "bucket").join(typical, "id"), "bucket-members")
    centres = members.groupBy("bucket").agg(F.max(F.struct("typical", "id"))["id"].alias("centre"))
    return materialize(members.join(materialize(centres, "centres"), "bucket").select("centre", "id", "typical").distinct(),
                       "regions")


def _blocks(members: DataFrame, weight: str, most: int) -> GroupedData:
    """Groups in which every two members of a region meet: two blocks each, of about ``most`` by the sum of ``weight``."""
    blocks = members.groupBy("centre").agg(F.ceil(F.sum(F.expr(weight)) / most).alias("blocks"))
    placed = (members.join(blocks, "centre").withColumn("block", F.pmod(F.xxhash64("id", "set_a"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    keys = ["centre", "low", "high"]
    # Otherwise rows stay where the join by centre put them, and one task compares all blocks of a large region. With a
    # number given, Spark does not merge the tasks: their rows are few for the time that they take.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, *keys).groupBy(*keys)


def _with_partners(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Keeps the texts whose size and signature allow a link with another one of the table.

    Signatures rule a pair out if they agree far too rarely for the threshold (over six standard errors).
    """
    least = int(BINS * (percent / 100 - 0.2))

    def partners(table: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
        sizes = table.column("n_shingles").to_numpy()
        found = np.zeros(len(sizes), bool)
        for i in range(len(sizes)):
            if found[i]:
                continue
            smaller = np.minimum(sizes, sizes[i])
            near = 100 * smaller >= percent * np.maximum(sizes, sizes[i])
            near[i] = False
            at = np.flatnonzero(near)
            at = at[(smaller[at] < SMALL_SET) | ((sketches[at] == sketches[i]).sum(1) >= least)]
            found[at] = True
            found[i] = len(at) > 0
        return table.select(["centre", "id", "set_a", "typical"]).filter(pa.array(found))

    return partners


def _links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Finds links (a, b) that join all texts of the table which links join at all, one less than texts at most."""

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("typical", "descending")])
        sets = pa.concat_arrays(table.column("shingles").chunks)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        _, codes, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Shingle c is held by the texts owners[begins[c]:begins[c] + holders[c]].
        owners = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(codes, kind="stable")]
        begins, ends = np.cumsum(holders) - holders, np.cumsum(sizes)
        group, pairs = np.arange(len(sizes)), []
        for i in range(len(sizes)):
            if i and group[i] == group[0]:
                continue  # every text outside this group is compared with all others in its turn
            shared = codes[ends[i] - sizes[i]:ends[i]]
            shared = shared[holders[shared] > 1]
            if 100 * len(shared) < percent * sizes[i]:
                continue  # too many shingles that no other text has
            counts = holders[shared]
            at = np.arange(counts.sum()) + np.repeat(begins[shared] - np.cumsum(counts) + counts, counts)
            common = np.bincount(owners[at], minlength=len(sizes))
            near = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (group != group[i]))
            groups, first = np.unique(group[near], return_index=True)
            pairs += [(i, j) for j in near[first]]
            group[np.isin(group, groups)] = group[i]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        ids = table.column("id")
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    return links


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                          identity: str = "doc_id", complete: bool = False) -> DataFrame:
    """(identity, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked if the intersection of their sets of ``width``-word shingles
    is at least ``percent`` of the union; component_id is the smallest id reachable
    over links, and ``kept`` marks the document with that id. A NULL text or one
    without words has an empty set and is linked with nothing. A row without an id
    belongs to the group of a row with an id whose set equals its own, and is otherwise
    compared with no other text and kept. Rows that repeat an id and its text are
    judged alike. An empty table gives an empty result.

    Every two texts that share a bucket are in one group or were compared, with or without ``complete``.
    """
    docs = docs.select(F.col(identity).alias("id"), F.col(text).alias("text"))
    return _groups(docs, width, percent).withColumnRenamed("id", identity)


def _groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The groups of ``docs`` (id, text, and any columns to pass on)."""
    signed = materialize(_signatures(docs, width), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    reps = materialize(signed.filter("n_shingles > 0").groupBy(*same_set)
                       .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
                       "distinct-sets")
    kind = docs.schema["id"].dataType.simpleString()
    texts = reps.filter("id is not null")
    members = _regions(texts).join(texts.select("id", "set_a", "n_shingles", "sketch"), "id")
    close = materialize(_blocks(members, "1", BLOCK_TEXTS).applyInArrow(
        _with_partners(percent), f"centre {kind}, id {kind}, set_a long, typical long").distinct(), "candidates")
    # Ids only: at most 2 million of them are broadcast, beyond that both sides are shuffled.
    wanted = sized_broadcast(close.select("id").distinct(), 2_000_000)
    sets = materialize(_full_sets(docs.select("id", "text").join(wanted, "id", "left_semi"), width), "shingle-sets")
    members = close.join(sets.dropDuplicates(["id", "set_a"]), ["id", "set_a"])
    links = materialize(_blocks(members, "size(shingles)", BLOCK_SHINGLES).applyInArrow(
        _links(percent), f"a {kind}, b {kind}"), "links")
    whole = (reps.select(*same_set, F.col("id").alias("rep"))
             .join(connected_components(links).withColumnRenamed("id", "rep"), "rep", "left"))
    component = F.coalesce("component", "rep", "id")
    others = docs.columns[2:]
    return (signed.select("id", *same_set, *others).join(whole, same_set, "left")
            .select("id", "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept"), *others))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                         identity: str = "doc_id") -> DataFrame:
    """``docs`` with one document left of each group, the one with the smallest id.

    A row without an id goes if a row with an id has an equal set, and stays otherwise.
    """
    judged = _groups(docs.select(F.col(identity).alias("id"), F.col(text).alias("text"), row_hash(text)), width, percent)
    return rows_in(docs, judged.filter("kept"), text, identity, "id")
