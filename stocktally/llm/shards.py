"""Sharding by a histogram sort: equal bytes in every shard, and one exchange of the texts.

Rows are ordered by a hash of their text, so copies sit side by side. The byte
count below candidate boundaries of that order is taken over all rows and
refined, round by round, only where a boundary still has to be placed, until
every boundary is within the tolerance of its target or falls between two
adjacent keys. Then each row moves once, straight to its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktally.functions.frames import sized_broadcast
from stocktally.llm.columns import hash_order_key
from stocktally.session import materialize

KEY_BITS = 63
ROUND_BITS = 12
ROUND_ROWS = 1 << 20  # what a round may bring to the driver, unless there are more boundaries than that
PREFIX_BITS = 12


def _splitters(keys: DataFrame, targets: list[float], tolerance: float) -> list[int]:
    """For each target (ascending) the key with a byte count below it nearest to the target.

    ``keys`` has columns key and size. A round counts the bytes of up to 2**ROUND_BITS
    equal key ranges inside each range that still holds an unplaced target; of fewer where
    there are many such ranges, so that a round returns at most ROUND_ROWS rows.
    """
    spark = keys.sparkSession
    placed: dict[int, int] = {}
    # Ranges to refine: prefix of the key -> (bytes below the range, targets inside it).
    open_ranges: dict[int, tuple[int, list[int]]] = {0: (0, list(range(len(targets))))}
    bits = KEY_BITS
    while open_ranges:
        width = min(ROUND_BITS, bits, max(1, (ROUND_ROWS // len(open_ranges)).bit_length() - 1))
        wanted = F.broadcast(spark.createDataFrame([(p,) for p in open_ranges], "prefix long"))  # one row a boundary
        counts = (keys.withColumn("prefix", F.shiftright("key", bits) if bits < KEY_BITS else F.lit(0).cast("long"))
                  .join(wanted, "prefix")
                  .groupBy("prefix", F.shiftright("key", bits - width).alias("part")).agg(F.sum("size").alias("size"))
                  .collect())
        inside: dict[int, list[tuple[int, int]]] = {}
        for row in counts:
            inside.setdefault(row["prefix"], []).append((row["part"], int(row["size"])))
        bits -= width
        refined: dict[int, tuple[int, list[int]]] = {}
        for prefix, (below, waiting) in open_ranges.items():
            parts = iter(sorted(inside.get(prefix, [])))
            part, size = next(parts)
            for target in waiting:
                while below + size < targets[target]:
                    below += size
                    part, size = next(parts)
                before, after = targets[target] - below, below + size - targets[target]
                if min(before, after) <= tolerance or bits == 0:
                    placed[target] = (part if before <= after else part + 1) << bits
                else:
                    refined.setdefault(part, (below, []))[1].append(target)
        open_ranges = refined
    return [placed[i] for i in range(len(targets))]


def _block_ranges(splitters: list[int]) -> list[tuple[int, int, int, int]]:
    """(prefix, low, high, block): the key ranges of the blocks, cut where the key's prefix changes."""
    shift = KEY_BITS - PREFIX_BITS
    bounds = [0, *splitters, 1 << KEY_BITS]
    rows = []
    for block, (low, high) in enumerate(zip(bounds, bounds[1:])):
        for prefix in range(low >> shift, ((high - 1) >> shift) + 1) if high > low else ():
            start, end = max(low, prefix << shift), min(high, (prefix + 1) << shift) - 1
            rows.append((prefix, start, end, block))
    return rows


def shard_documents(docs: DataFrame, n_shards: int, content: str = "text", identity: str = "doc_id",
                    row_bytes: int = 8, tolerance: float = 0.002, block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    A row's size is its content in UTF-8 plus ``row_bytes``; NULL content has
    none. Shard sizes differ from the mean by ``tolerance`` of it or one row,
    whichever is more. Equal contents share a shard unless a boundary has to cut
    them. Rows equal in identity and content stay together. An empty table gives
    an empty result; columns named size, shard or slot are replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(content), F.lit(0)).cast("long") + row_bytes
    key = hash_order_key(F.col(content), F.col(identity))
    keys = materialize(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    blocks = max(1, -(-total // (n_shards * block_bytes)))  # blocks in each shard: one task sorts one block
    count = n_shards * blocks
    targets = [total * i / count for i in range(1, count)]
    splitters = _splitters(keys, targets, tolerance * total / n_shards / 2) if total else []
    ranges = spark.createDataFrame(_block_ranges(splitters),
                                   "__range long, __low long, __high long, __block long")
    ranges = sized_broadcast(ranges, (1 << PREFIX_BITS) + 2_000_000)

    def place(rows: DataFrame, by: Column) -> DataFrame:
        return (rows.withColumn("__key", by).withColumn("__prefix", F.shiftright("__key", KEY_BITS - PREFIX_BITS))
                .join(ranges, (F.col("__prefix") == F.col("__range")) & F.col("__key").between(F.col("__low"), F.col("__high")))
                .drop("__prefix", "__range", "__low", "__high"))

    rows_before = (place(keys, F.col("key")).groupBy("__block").agg(F.count("*").alias("rows"))
                   .withColumn("shard", F.floor(F.col("__block") / blocks).cast("int"))
                   .withColumn("before", F.coalesce(F.sum("rows").over(
                       Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)))
                   .select("__block", "shard", F.col("before").alias("__before")))
    moved = place(docs.drop("size", "shard", "slot").withColumn("size", size), key)
    in_block = F.row_number().over(Window.partitionBy("__block").orderBy("__key", identity))
    return (moved.withColumn("__row", in_block).join(sized_broadcast(rows_before, 2_000_000), "__block")
            .withColumn("slot", F.col("__before") + F.col("__row") - 1)
            .drop("__key", "__row", "__before", "__block"))
