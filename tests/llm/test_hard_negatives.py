import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktally.llm import hard_negatives
from stocktally.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, slab string"


def brute_force(rows: list[tuple], every: int) -> set:
    taking = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label, *_ in rows
              if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all() and len(v) == 6]
    found = set()
    for anchor, vector, label in taking:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ other), i, other_label) for i, other, other_label in taking if i != anchor)
        for positive, positive_id, _ in [row for row in scored if row[2] == label][:5]:
            fitting = [row for row in scored if row[2] != label and 50 * -positive <= 100 * -row[0] <= 95 * -positive][:3]
            found |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fitting, 1)}
    return found


@pytest.mark.parametrize("anchors_in_task", [4096, 7])
def test_negatives_equal_a_brute_force_search(spark, monkeypatch, anchors_in_task):
    for name, value in (("SLAB_ROWS", 150), ("LEAF_ROWS", 8), ("BRANCH_LEAVES", 3), ("ANCHORS_IN_TASK", anchors_in_task)):
        monkeypatch.setattr(hard_negatives, name, value)
    random = np.random.default_rng(4)
    centres = random.normal(size=(5, 6))
    vectors = centres[random.integers(0, 5, 500)] + random.normal(size=(500, 6)) / 3
    vectors[100:260] = vectors[3]  # one vector holds a third of all rows
    rows = [(i, [float(x) for x in v], int(label), "x", "y") for i, (v, label) in enumerate(zip(vectors, random.integers(0, 4, 500)))]
    rows += [(i, v, label, None, None) for i, v, label in (
        (510, None, 1), (520, [0.0] * 6, 1), (530, [float("nan")] * 6, 1), (540, [None] * 6, 1), (550, [1.0], 1),
        (560, [1.0] * 6, None), (570, [float("inf")] * 6, 2), (None, [1.0] * 6, 2), (580, [], 2))]
    frame = spark.createDataFrame([*rows, rows[20]], SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = [tuple(row) for row in found.collect()]
    assert len(result) == len(set(result)) and set(result) == brute_force(rows, 10)
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0
