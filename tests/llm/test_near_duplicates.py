"""Near duplicates in a large group of texts that were made from one text."""

import random
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocktally.llm import near_duplicates
from stocktally.llm.near_duplicates import near_duplicate_groups

COPIES = 300


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: one text of 200 words in which up to 16 words were changed; most pairs are just below the threshold."""
    chance = random.Random(3)
    texts = {}
    for i in range(COPIES):
        words = [f"w{j}" for j in range(200)]
        for at in chance.sample(range(200), chance.randint(1, 16)):
            words[at] = f"x{chance.randrange(10 ** 9)}"
        texts[i] = " ".join(words)
    return texts


def exact_groups(texts):
    sets = {i: set(zip(words, words[1:], words[2:])) for i, words in ((i, text.split()) for i, text in texts.items())}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if of == high else of for i, of in group.items()}
    return group


@pytest.mark.parametrize("block_texts, block_shingles", [(1024, 1 << 18), (70, 15_000)])
def test_rows_grow_with_a_group_and_not_with_its_pairs(spark, monkeypatch, copies, block_texts, block_shingles):
    rows, materialize = {}, near_duplicates.materialize

    def counted(frame, purpose):
        written = materialize(frame, purpose)
        rows[purpose] = max(rows.get(purpose, 0), written.count())
        return written

    monkeypatch.setattr(near_duplicates, "materialize", counted)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts, raising=False)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles, raising=False)
    docs = spark.createDataFrame(list(copies.items()), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_duplicate_groups(docs, 3, 85).collect()}
    expected = exact_groups(copies)
    assert found == expected and 50 < len(set(expected.values())) < 250
    # A text is in 32 buckets at most; there are 44,850 pairs.
    assert max(rows.values()) <= near_duplicates.BANDS * COPIES, rows


def test_blocks_of_a_region_are_spread_over_tasks(spark):
    members = spark.range(1000).selectExpr("0L as centre", "id", "id as set_a")
    grouped = near_duplicates._blocks(members, "1", 50).applyInArrow(lambda table: table.select(["id"]), "id long")
    tasks = grouped.select(F.spark_partition_id()).distinct().count()
    assert tasks > 1 and grouped.distinct().count() == 1000


def test_texts_are_hashed_in_small_batches():
    docs = MagicMock(columns=["id", "text"])
    near_duplicates._signatures(docs, 3)
    sign = docs.mapInArrow.call_args.args[0]
    batch = pa.record_batch({"id": range(1200), "text": [f"made up text {i}" for i in range(1200)]})
    signed = list(sign(iter([batch])))
    assert max(len(part) for part in signed) <= 500
    assert [i for part in signed for i in part.column("id").to_pylist()] == list(range(1200))
