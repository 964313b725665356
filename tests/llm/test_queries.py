"""The ready-made queries on whole tables: their columns, and their results against plain versions."""

import collections
import re
import zlib

import pytest

from stocktally.llm import queries

from tests.conftest import data_dir

COLUMNS = {
    queries.sharded_documents: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.documents_without_shared_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.document_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                              "n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.judged_urls: "page_id bigint, host string, path string, rule string, verdict string",
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    queries.packed_documents: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    queries.ranked_documents: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score double",
    queries.encoded_documents: "doc_id bigint, chunk int, ids array<int>, restored boolean",
    queries.tokenised_documents: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.benchmark_matches: "item_id bigint, rank int, doc_id bigint, score bigint",
}
# Host, path and verdict of every listed rule.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_queries_return_their_columns(spark, tables, query):
    found = dict(query(spark, tables).dtypes)
    wanted = dict(column.split(" ", 1) for column in COLUMNS[query].split(", "))
    assert {name: found.get(name) for name in wanted} == wanted


def test_every_document_lies_in_one_of_24_even_shards(spark, tables):
    texts = sorted((row.doc_id, row.text or "") for row in spark.read.parquet(f"{tables}/documents.parquet").collect())
    rows = sorted(queries.sharded_documents(spark, tables).collect(), key=lambda row: row.doc_id)
    expected = [(doc_id, len(text.encode()) + 8, zlib.crc32(text.encode())) for doc_id, text in texts]
    assert [(row.doc_id, row.size, row.text_crc32) for row in rows] == expected
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert set(slots) <= set(range(24)) and all(sorted(found) == list(range(len(found))) for found in slots.values())
    mean, largest = sum(sizes.values()) / 24, max(row.size for row in rows)
    assert all(abs(sizes[shard] - mean) <= largest + 0.01 * mean for shard in range(24))


def _judged(url):
    """Host, path, deciding rule and its verdict by trying every rule."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    fitting = [(len(rule_host + rule_path), rule_host + rule_path, verdict) for rule_host, rule_path, verdict in RULES
               if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_listed_url_rules_decide_as_trying_every_rule_does(spark, tables):
    urls = {row.page_id: row.url for row in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    rows = queries.judged_urls(spark, tables).collect()
    assert len(rows) == len(urls) > 0
    for row in rows:
        host, path, rule, verdict = _judged(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
    assert {row.rule for row in rows} > {None, "org/"}
