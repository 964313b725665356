"""Column expressions and a join shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as the operators count it: the space and the five control characters 0x09-0x0D.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it.

    Inside a higher-order function Spark evaluates an outer expression anew for
    every element; a lambda variable is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The runs of characters other than white space, in order."""
    return F.filter(F.split(text, SPACE_RUN), lambda word: word != "")


def hash_order_key(content: Column, identity: Column) -> Column:
    """A non-negative BIGINT that sorts equal contents side by side.

    The upper 40 bits come from the content, the lower 23 from the row's
    identity, so a large group of equal contents can still be cut in two.
    """
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(content), 24), 23)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(identity), 41))


def row_hash(text: str = "text") -> Column:
    """``__row``: with the id, it tells rows apart whose id is NULL or repeated."""
    return F.xxhash64(text).alias("__row")


def rows_in(docs: DataFrame, kept: DataFrame, text: str = "text", identity: str = "doc_id",
            kept_identity: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id, which may be NULL, and text are in ``kept`` (an id and ``row_hash``)."""
    kept = kept.select(F.col(kept_identity).alias("__id"), F.col("__row"))
    return docs.join(kept, F.col(identity).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__row")), "left_semi")
