"""Line deduplication: drop lines that many documents share, and put the rest back in order.

Lines are exploded, normalised and hashed; the documents of each hash are counted;
documents then lose the lines whose hash is over the threshold, except in the
document with the largest id that holds the line. Only hashes and positions are
shuffled until the last join, which brings each document the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.columns import SPACES, lower_ascii
from stocktally.session import materialize


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20, text: str = "text",
                      identity: str = "doc_id") -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, A-Z in lower case.
    Keys of at least ``min_chars`` characters found in ``min_documents`` documents
    or more lose all their lines, except in the largest id that holds them. A NULL
    or empty text is one empty line and becomes an empty text. Every row counts as
    a document, also one that repeats another. Rows without an id lose every
    shared line that a row with an id holds. n_lines and n_dropped are replaced if
    ``docs`` has them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Two independent hashes tell lines apart; a text's own hash tells rows apart that repeat an id.
    keys = F.transform(F.split(lower_ascii(body), "\n"), lambda line: F.btrim(line, F.lit(SPACES)))
    lines = (docs.select(F.col(identity).alias("id"), F.xxhash64(body).alias("row"), F.posexplode(keys).alias("at", "key"))
             .filter(F.length("key") >= min_chars)
             .select("id", "row", "at", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")))
    lines = materialize(lines, "line-hashes")
    # Repeats of a line within one document count once; documents are told apart by id and text.
    holders = lines.groupBy("h1", "h2", "id", "row").agg(F.min("at").alias("at"))
    shared = (holders.groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
              .filter(F.col("documents") >= min_documents).drop("documents"))
    # Stored, so that both sides of the join have a shuffle of their own and Spark can split a very common line.
    shared = materialize(shared, "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"])
               .filter(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("__id"), F.col("row").alias("__text")).agg(F.collect_set("at").alias("__drop")))
    return _without(docs.drop("n_lines", "n_dropped"), dropped, body, text, identity)


def _without(docs: DataFrame, dropped: DataFrame, body: Column, text: str, identity: str) -> DataFrame:
    # Only the documents that lose lines need the join; it keys on the id and the text's hash.
    joined = (docs.withColumn("__row", F.xxhash64(body))
              .join(dropped, F.col(identity).eqNullSafe(F.col("__id")) & (F.col("__row") == F.col("__text")), "left")
              .drop("__id", "__text", "__row"))
    lines = F.split(body, "\n")
    positions = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__drop"))
    kept = F.array_join(F.transform(positions, lambda at: F.col("__lines")[at]), "\n")
    return (joined.withColumn("__lines", lines)
            .withColumn("n_lines", F.size("__lines").cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("__drop"), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col("__drop").isNull(), body).otherwise(kept))
            .drop("__drop", "__lines"))
