import math
import re
from collections import Counter

from stocktally.llm import ranked_search
from stocktally.llm.ranked_search import search_documents

from tests.llm.texts import ASCII_LOWER, corpus

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs: dict, queries: dict, k: int) -> set:
    bags = {name: Counter(TERM.findall((text or "").translate(ASCII_LOWER))) for name, text in docs.items()}
    sizes = {name: sum(bag.values()) for name, bag in bags.items()}
    n, total = sum(size > 0 for size in sizes.values()), sum(sizes.values())
    holders = Counter(term for bag in bags.values() for term in bag)
    rows = set()
    for query, text in queries.items():
        scores = []
        for name, bag in bags.items():
            m = 75 + 25 * sizes[name] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1))) * (10 ** 9 * bag[term] // (1000 * bag[term] + 12 * m))
                        for term in TERM.findall((text or "").translate(ASCII_LOWER)) if term in bag)
            if score > 0:
                scores.append((-score, name))
        rows |= {(query, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_best_documents_equal_a_brute_force_search(spark, monkeypatch):
    docs = {row[0]: row[1] for row in corpus()}
    docs |= {1000 + i: "LOT price w17, w18 öl" for i in range(40)}  # ties beyond the k-th place
    queries = {1: "stock lot PRICE", 2: "w17 w17 w18 unheard-of", 3: None, 4: "...", 5: "öl école", 6: docs[12 * 3],
               7: "the of and in", 8: "changed w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14"}
    rows = [(name, text, "old") for name, text in docs.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    asked = spark.createDataFrame([*queries.items(), (1, queries[1])], "item_id long, text string")
    monkeypatch.setattr(ranked_search, "BUCKET_ROWS", 7)
    for first_rows, block in ((5, 2000), (4096, 3)):
        monkeypatch.setattr(ranked_search, "FIRST_ROWS", first_rows)
        monkeypatch.setattr(ranked_search, "QUERY_BLOCK", block)
        found = search_documents(frame.repartition(3), asked, k=10)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert {tuple(row) for row in found.collect()} == brute_force(docs, queries, 10)
    assert search_documents(frame.limit(0), asked).count() == 0
    assert search_documents(frame, asked.limit(0)).count() == 0
