import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktally.llm.curve_search import hilbert_keys, nearest_neighbours
from stocktally.llm.url_rules import UrlRule, judge_urls
from stocktally.llm.warc import read_archives, read_records, record, write_archives


def test_archives_give_every_page_back(spark, tmp_path):
    big = "<p>ä</p>" * 3_000_000  # over 16 MiB, which changes how its record ends
    pages = [(1, "http://a/ b\n", "x" * 1000), (5, None, "x" * 1000), (3, "u", "x" * 1000), (2, "u", "x" * 999),
             (4, "u", "x" * 999), (6, "u", None), (7, "u", ""), (8, "u", big)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    rows = {int(r.record_id.rsplit(":", 1)[1]): r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == len(pages) and all(r.verified for r in rows.values())
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == ("urn:page:5" if page_id in (1, 3) else None)
        assert row.payload is None if page_id in (1, 3) else bytes(row.payload) == payload


def test_damaged_archives_are_noticed():
    packed = record("urn:page:1", "u", b"payload", hashlib.sha1(b"another").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert [row[-1] for row in read_records(packed)] == [False]
    with pytest.raises(ValueError):
        list(read_records(packed[:-9]))


def test_listed_rules_decide_first_and_mined_ones_follow(spark):
    rules = [UrlRule("org", "/", "allow"), UrlRule("bad.org", "/x/", "block")]
    urls = ([f"http://h{i}.org/news/{i}" for i in range(50)] + [f"https://BAD.org/x/casino/{i}?q=1" for i in range(50)]
            + ["http://new.com/casino/1", "http://new.com/news/1", "http://notbad.org/x/", "no scheme", None, "a://?b"])
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls)], "page_id int, url string, rule string")
    rows = [r for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert {r.verdict for r in rows[:50]} == {"allow"} and {(r.host, r.rule) for r in rows[50:100]} == {("bad.org", "bad.org/x/")}
    assert [(r.rule, r.verdict) for r in rows[100:]] == [
        (None, "block"), (None, "allow"), ("org/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_hilbert_neighbours_differ_in_one_step():
    side = np.arange(16)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    order = cells[np.argsort(hilbert_keys(cells, 4))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_nearest_neighbours_reach_the_stated_recall(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 16))
    vectors[100:160] = vectors[7]  # copies of one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    by_query = {}
    for row in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
    hits = 0
    assert set(by_query) == set(range(0, 1500, 20))
    for query, nearest in by_query.items():
        exact = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        exact[query] = np.inf
        true = np.lexsort((np.arange(1500), exact))[:10]
        assert len(nearest) == 10 and np.allclose([s for _, s in nearest], exact[[i for i, _ in nearest]])
        hits += len(set(true) & {i for i, _ in nearest})
    assert hits >= 0.9 * 10 * len(by_query)
    assert [i for i, _ in by_query[100]] == [7, *range(101, 110)]
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0
