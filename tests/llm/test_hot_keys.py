"""One line or set of URL tokens in a large share of all rows: Spark splits its join, and results stay the same."""

from pyspark.sql import functions as F

from stocktally.llm.line_dedup import drop_shared_lines
from stocktally.llm.shards import _splitters
from stocktally.llm import shards
from stocktally.llm.url_rules import UrlRule, judge_urls

from tests.test_skew import SKEW_SETTINGS, _final_plan


def _with_early_splits(spark, result):
    """The rows and final plan of ``result()`` when nothing is broadcast and partitions are judged skewed early."""
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return _final_plan(result())
    finally:
        for key in SKEW_SETTINGS:
            spark.conf.unset(key)


def test_line_that_most_documents_hold(spark):
    own = F.concat(F.lit("a line of its own, number "), F.col("id"))
    few = F.concat(F.lit("a line that three documents share "), F.floor(F.col("id") / 3))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat_ws(
        "\n", own, few, F.when(F.col("id") % 3 > 0, F.lit("this line is in very many documents"))).alias("text"))
    rows, plan = _with_early_splits(spark, lambda: drop_shared_lines(docs))
    assert "skew=true" in plan
    found = {row.doc_id: (row.n_lines, row.n_dropped) for row in rows}
    # The last document of each three keeps the line they share, and the last of all keeps the common one.
    assert found == {i: (3 if i % 3 else 2, (i % 3 > 0 and i < 29_999) + (i % 3 < 2)) for i in range(30_000)}


def test_token_set_that_most_urls_share(spark):
    # Made-up URLs: most have no token that any rule names.
    pages = spark.range(30_000).select(F.col("id").alias("page_id"), F.when(F.col("id") % 10 == 0, F.concat(
        F.lit("http://bad.example/ads/"), F.col("id"))).when(F.col("id") % 10 == 1, F.concat(
            F.lit("http://other.example/ads/"), F.col("id"))).when(F.col("id") % 10 == 2, F.concat(
                F.lit("http://good.example/news/"), F.col("id"))).otherwise(F.concat(F.lit("http://plain.example/"), F.col("id"))).alias("url"))
    rules = [UrlRule("bad.example", "/", "block"), UrlRule("good.example", "/", "allow")]
    rows, plan = _with_early_splits(spark, lambda: judge_urls(pages, rules))
    assert "skew=true" in plan
    assert {row.page_id: row.verdict for row in rows} == {i: "block" if i % 10 < 2 else "allow" for i in range(30_000)}


def test_rounds_bring_a_bounded_number_of_rows_to_the_driver(spark, monkeypatch):
    keys = spark.range(20_000).select(F.shiftright(F.xxhash64("id"), 1).bitwiseAND(F.lit((1 << 63) - 1)).alias("key"), F.lit(10).alias("size"))
    targets = [200_000 * i / 100 for i in range(1, 100)]
    wide = _splitters(keys, targets, 50)
    monkeypatch.setattr(shards, "ROUND_ROWS", 256)
    narrow = _splitters(keys, targets, 50)
    below = sorted(row.key for row in keys.collect())
    for found in (wide, narrow):
        assert all(abs(10 * sum(key < splitter for key in below) - target) <= 50 for splitter, target in zip(found, targets))
