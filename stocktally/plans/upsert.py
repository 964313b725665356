"""A persistent allocations table kept current by merging extract batches on ``allocation_id``.

See ``keyed_table`` for how it is stored. Driven by a stream with a checkpoint, a restart resumes after
the last merged batch, and a replayed batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktally.functions.keyed_table import SPAN, merge_rows, read_rows
from stocktally.schema import LEDGER_SCHEMAS
from stocktally.sources.ledger import conform

ALLOCATION_COLUMNS = [f.name for f in LEDGER_SCHEMAS["allocations"].fields]


def merge_batch(batch: DataFrame, path: str, batch_id: int, span: int = SPAN) -> list[int]:
    """Merge one extract batch into the table at ``path``: new ids are added, known ids replaced.

    Returns the id ranges (of ``span`` ids each) that were written.
    """
    incoming = conform(batch, "allocations").withColumn("__order", F.monotonically_increasing_id())
    # Combined on each executor first, so an id sent very often does not gather in one task.
    newest = F.max_by(F.struct(*ALLOCATION_COLUMNS), "__order").alias("row")
    return merge_rows(incoming.groupBy("allocation_id").agg(newest).select("row.*"), path, batch_id, "allocation_id", span=span)


def read_allocations_table(spark: SparkSession, path: str) -> DataFrame:
    """The merged allocations table as it stands after the last completed batch."""
    return read_rows(spark, path, LEDGER_SCHEMAS["allocations"])


def start_allocations_upsert(stream: DataFrame, path: str, checkpoint: str, span: int = SPAN,
                             trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of an allocation extract stream into the table at ``path``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, path, batch_id, span)

    writer = (stream.writeStream.queryName("allocations_upsert").outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(merge))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
