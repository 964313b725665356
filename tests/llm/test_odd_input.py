"""Input that operators must take as it comes: clashing column names, endless white space, ties, missing ids."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocktally.llm import near_duplicates, queries
from stocktally.llm.curve_search import nearest_neighbours
from stocktally.llm.line_dedup import drop_shared_lines
from stocktally.llm.near_duplicates import near_duplicate_groups
from stocktally.llm.packing import encoder
from stocktally.llm.shards import shard_documents

from tests.llm.texts import corpus

CLASHING = ["id", "row", "low", "high", "prefix", "before", "block", "key", "at"]


@pytest.mark.parametrize("operator", [drop_shared_lines, lambda docs: shard_documents(docs, 4)])
def test_other_columns_pass_whatever_their_names(spark, operator):
    docs = spark.createDataFrame([row[:2] for row in corpus()], "doc_id long, text string")
    named = docs.select("*", *[F.lit(name).alias(name) for name in CLASHING])
    plain, result = operator(docs), operator(named)
    assert sorted(result.columns) == sorted([*plain.columns, *CLASHING])
    assert result.select(*CLASHING).distinct().collect() == [tuple(CLASHING)]
    assert {tuple(row) for row in result.select(*plain.columns).collect()} == {tuple(row) for row in plain.collect()}


def test_endless_white_space_is_encoded():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        described = file.read()
    text = "a" + " \n" * 600_000 + "b"
    expected = Tokenizer.from_str(described).encode(text, add_special_tokens=False).ids
    assert len(encoder(described)(text)) == 4 * len(expected)


def test_equally_near_vectors_go_by_id(spark):
    # Made-up points: 400 at exactly the same distance from the one that asks.
    points = [(i, [1.0 if j == i % 20 else 0.0 for j in range(20)] + [float(i // 20 == j) for j in range(20)]) for i in range(400)]
    asking = (1000, [0.5] * 40)
    frame = spark.createDataFrame([*points, asking], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") == 1000, recall=1.0).orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(10))


def test_pages_without_an_id_have_a_record(spark, tmp_path):
    spark.createDataFrame([(1, "u", "x"), (None, "u", "y")], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    assert {row.page_id for row in queries.archived_pages(spark, str(tmp_path)).collect()} == {1, None}


def test_complete_search_links_chained_copies(spark):
    # Each text shares most of its words with the next one only: 60 copies, drifting a little each time.
    words = [f"w{i}" for i in range(1000)]
    texts = [(i, " ".join(words[4 * i:4 * i + 300])) for i in range(60)] + [(100, " ".join(words[600:900]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for complete in (False, True):
        groups = {row.doc_id: row.component_id for row in near_duplicate_groups(docs, 3, 85, complete=complete).collect()}
        assert all(groups[i] == 0 for i in range(60))


def test_links_behind_unrelated_centres_are_found(spark, monkeypatch):
    # All texts share two buckets, as texts with a long common passage can; the first centres are unrelated to the copies.
    signatures = near_duplicates._signatures
    monkeypatch.setattr(near_duplicates, "_signatures", lambda docs, width: signatures(docs, width).withColumn(
        "bands", F.array(F.lit(1).cast("long"), F.lit(2).cast("long"))))
    texts = [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(12)]
    docs = spark.createDataFrame([*enumerate(texts), (12, texts[10] + " end")], "doc_id long, text string")
    groups = {row.doc_id: row.component_id for row in near_duplicate_groups(docs, 3, 85).collect()}
    assert groups == {i: i for i in range(12)} | {12: 10}
