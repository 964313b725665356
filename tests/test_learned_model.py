"""The learned per-product price model, judged on held-out postings."""

import random

import pytest

from stocktally import jobs

from tests.conftest import data_dir


def made_up_gaps(seed: int, n: int):
    """Made-up relative price gaps: three products with their own usual gap and spread, and planted outliers."""
    rng = random.Random(seed)
    profiles = {1: (0.0, 0.002), 2: (0.05, 0.01), 3: (-0.02, 0.005)}
    rows = []
    for i in range(n):
        product = rng.choice(list(profiles))
        centre, spread = profiles[product]
        planted = rng.random() < 0.03
        gap = centre + rng.choice([-1, 1]) * rng.uniform(0.2, 0.4) if planted else rng.gauss(centre, spread)
        rows.append((i, product, gap, planted))
    return rows


def test_learned_score_on_the_ledger(spark):
    result = jobs.learned_price_outlier_score(spark, data_dir("sf0.01"))
    rows = result.collect()
    assert rows and all(r.score is not None and r.score >= 0 for r in rows)
    assert len({r.allocation_id for r in rows}) == len(rows)
    # Postings far off the lot price under the fixed rule mostly score as outliers too.
    off = [r for r in rows if r.fixed_rule_off and abs(r.rel_gap) > 0.1]
    assert off and sum(r.outlier for r in off) >= 0.9 * len(off)
