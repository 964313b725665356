"""The operators applied to whole tables: each function takes (spark, location) and returns its full result.

``location`` is a folder with ``<table>.parquet`` for the tables documents, labels,
embeddings and pages.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm.curve_search import nearest_neighbours
from stocktally.llm.line_dedup import drop_shared_lines
from stocktally.llm.near_duplicates import near_duplicate_groups
from stocktally.llm.packing import pack_documents
from stocktally.llm.pieces import decode_chunks, encode_documents
from stocktally.llm.quality_ranking import rank_quality
from stocktally.llm.quality_rules import judge_quality
from stocktally.llm.ranked_search import search_documents
from stocktally.llm.shards import shard_documents
from stocktally.llm.token_files import document_index, write_token_files
from stocktally.llm.url_rules import UrlRule, judge_urls
from stocktally.llm.warc import read_archives, write_archives
from stocktally.session import run_dir

N_SHARDS = 24
URL_RULES = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"),
             UrlRule("example.org", "/en/1", "block"), UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block")]


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    sharded = shard_documents(docs, N_SHARDS)
    return sharded.select("doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_shared_lines(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its lines, how many of them other documents hold too, and a digest of what stays."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts, distances from the language reference and the verdict for every document."""
    return judge_quality(_table(spark, location, "documents").select("doc_id", "text", "lang")).drop("lang")


def judged_urls(spark: SparkSession, location: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(_table(spark, location, "pages").select("page_id", "url"), URL_RULES).drop("url")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write every page to WARC archives, read those back and list their records by page."""
    path = run_dir(spark, "warc")
    write_archives(_table(spark, location, "pages").select("page_id", "url", "html"), path)

    def page(record_id: str):
        return F.regexp_extract(record_id, "([0-9-]+)$", 1).try_cast("long")  # a page without an id has none

    return read_archives(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", page("refers_to").alias("refers_to"), "verified")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A public tokenizer's file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 1024 tokens."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode()).withColumnRenamed("id", "doc_id")


def held_out(identity: str) -> Column:
    """Whether a document's label is kept for testing: a third of all ids, by a checksum of the id."""
    return F.crc32(F.col(identity).cast("string").cast("binary")) % 3 == 1


def ranked_documents(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    ranked = rank_quality(docs, _table(spark, location, "labels"), ~held_out("doc_id"))
    return ranked.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 percent or more."""
    return near_duplicate_groups(_table(spark, location, "documents"), width=3, percent=85)


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest_neighbours(_table(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding them gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_documents(_table(spark, location, "documents").select("doc_id", "text"), model)
    return decode_chunks(encoded, model).select("doc_id", "chunk", "ids",
                                                (F.col("decoded") == F.col("text")).alias("restored"))


def tokenised_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write the ids of all documents to Arrow files, read those back and list where each document lies."""
    path = run_dir(spark, "tokens")
    write_token_files(_table(spark, location, "documents"), path, tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    return document_index(spark, path).withColumnRenamed("document", "doc_id")


def benchmark_matches(spark: SparkSession, location: str) -> DataFrame:
    """The twenty documents that score highest for every benchmark item."""
    return search_documents(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
