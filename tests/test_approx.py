"""Approximate and sampled pricing summaries against exact values, within their stated bounds."""

import math
from collections import defaultdict

import pytest

from stocktally import jobs
from stocktally.operators.reference_sql import render

from tests.conftest import data_dir
from tests.helpers import duck

FOLDERS = ["sf0.01", "odd"]


def _tested(con):
    rows = con.sql(f"SELECT allocation_id, product_id, strftime(allocation_date, '%Y-%m') AS month, off, "
                   f"warehouse_id, unit_price, amount, qty FROM ({render('tested_postings')})").fetchall()
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_products_within_bounds(spark, folder):
    con = duck(data_dir(folder))
    n = con.sql("SELECT count(DISTINCT allocation_id) FROM allocations WHERE kind = 37").fetchall()[0][0]
    exact = dict(con.sql("SELECT product_id, count(DISTINCT allocation_id) FROM allocations "
                         "WHERE kind = 37 AND product_id IS NOT NULL GROUP BY product_id").fetchall())
    result = {r.product_id: r for r in jobs.approx_hot_products(spark, data_dir(folder)).collect()}
    for product, count in exact.items():
        if count >= 0.01 * n:
            assert product in result, f"product {product} with share {count / n:.4f} missing"
        if count < 0.005 * n:
            assert product not in result
    for product, row in result.items():
        assert abs(row.approx_postings - exact[product]) <= 0.005 * n
        assert row.share == pytest.approx(row.approx_postings / n)
    assert result, "the hot product must be found"
