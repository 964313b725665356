"""DataFrame helpers: label lookups, checked broadcasts and distributed row numbers."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33
_lookup_tags = itertools.count()


def lookup(df: DataFrame, dim: DataFrame, key: str | Column, dim_key: str,
           columns: Mapping[str, str], how: str = "left") -> DataFrame:
    """Add ``columns`` (new name -> dim column) from ``dim`` where ``key`` equals ``dim_key``.

    Rows without a match keep NULLs. Only the key and the wanted columns of the
    dimension are read. The join is left to the planner: a small dimension is
    broadcast by size, a large one is shuffled, and adaptive execution splits
    skewed keys.
    """
    tag = f"__key_{dim_key}_{next(_lookup_tags)}"
    picked = dim.select(F.col(dim_key).alias(tag), *[F.col(src).alias(dst) for dst, src in columns.items()])
    left_key = F.col(key) if isinstance(key, str) else key
    return df.join(picked, left_key == F.col(tag), how).drop(tag)


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned as is, and the planner shuffles it instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffled_if_large(df: DataFrame, max_rows: int) -> DataFrame:
    """Keep joins from broadcasting ``df``, or rows derived from it, when it holds more than ``max_rows`` rows.

    The planner broadcasts by estimated bytes. For compressed files and for rows that an ``explode`` multiplies
    the estimate is far too low, and the whole table passes through the driver.
    """
    return df.hint("merge") if df.limit(max_rows + 1).count() > max_rows else df


def frequent_keys(df: DataFrame, key: str, most: int = 1_000, min_rows: int = 1_000_000) -> list:
    """The values of ``key`` with at least ``min_rows`` rows, which one task should not hold; at most ``most`` of them.

    Any other value has fewer rows than that, or than one row in ``most``.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
              .where(F.col("__rows") >= min_rows))
    return [row[0] for row in counts.orderBy(F.col("__rows").desc(), key).limit(most).collect()]


def join_apart(df: DataFrame, dim: DataFrame, key: str, keys: list) -> DataFrame:
    """Inner join on ``key`` in which the rows of the listed, very frequent ``keys`` are never shuffled by key.

    ``dim`` has one row per key, so its rows for the list are few and are
    broadcast; all other rows are joined as the planner sees fit. Adaptive
    execution cannot split a hot key when the result is grouped by the same key;
    here the grouping combines the hot key's rows where they are read.
    """
    if not keys:
        return df.join(dim, key)
    listed = F.col(key).isin(keys)
    apart = df.where(listed).join(F.broadcast(dim.where(listed)), key)
    return df.where(~listed).join(dim.where(~listed), key).unionByName(apart)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], totals: Mapping[str, str]) -> DataFrame:
    """Add running sums within the groups of ``keys`` without moving a group into one task.

    For each entry (name -> column) of ``totals``, ``name`` becomes the sum of the column over
    the group's rows up to and including this one in ``order``, and ``name_all`` the
    sum over the whole group. Summed columns may not be NULL. See ``_running`` for the rest.
    """
    return _running(df, keys, order, totals, F.sum, lambda here, before: here + F.coalesce(before, F.lit(0)))


def running_largest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], largest: Mapping[str, str]) -> DataFrame:
    """As ``running_totals``, with the largest value so far instead of the sum; NULLs are skipped."""
    return _running(df, keys, order, largest, F.max, F.greatest)


def _running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: Mapping[str, str],
             aggregate: Callable[[str], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Running aggregates by group for groups of any size.

    Rows are sorted by range, so a very large group spans several partitions; values are aggregated
    within each, and a table with one row per group and partition carries them on. Key columns may be
    NULL. Give an ``order`` that leaves ties only where it does not matter which row comes first.
    """
    from stocktally.session import materialize

    placed = materialize(df.repartitionByRange(*keys, *order).withColumn("__part", F.spark_partition_id()), "ordered")
    here = Window.partitionBy("__part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = placed.select("*", *[aggregate(column).over(here).alias(name) for name, column in columns.items()])
    parts = placed.groupBy("__part", *keys).agg(*[aggregate(column).alias(f"__{name}") for name, column in columns.items()])
    # A group has at most one row per partition here.
    group = Window.partitionBy(*keys)
    before = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(F.col("__part").alias("__p"), *[F.col(key).alias(f"__key_{key}") for key in keys],
                           *[aggregate(f"__{name}").over(before).alias(f"__before_{name}") for name in columns],
                           *[aggregate(f"__{name}").over(group).alias(f"{name}_all") for name in columns])
    same = F.col("__part") == F.col("__p")
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"__key_{key}"))
    return within.join(carried, same).select(
        *df.columns, *[combine(F.col(name), F.col(f"__before_{name}")).alias(name) for name in columns],
        *[f"{name}_all" for name in columns])


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` without moving them into one task.

    The rows are range-partitioned and sorted by ``order``; each partition counts
    its rows, a running sum over those counts (one row per partition) gives every
    partition its offset, and each row adds its position within the partition.
    The tagged frame is written once first, so both passes see the same partitions.
    """
    from stocktally.session import materialize

    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(sorted_df.withColumn("__part", F.spark_partition_id())
                          .withColumn("__pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        "__part",
        (F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    # One row per partition of the sorted frame: a bound set by the partition count.
    offsets = F.broadcast(offsets.fillna(0, subset=["__offset"]))
    within = F.col("__pos") - F.shiftleft(F.col("__part").cast("long"), _PARTITION_SHIFT)
    return (tagged.join(offsets, "__part")
            .withColumn(name, F.col("__offset") + within + F.lit(1))
            .drop("__part", "__pos", "__offset"))
