"""Clean a corpus and pack it for training, stage by stage.

Each stage is a function of (spark, docs, location) that works on all documents the
stage before it kept. Documents without an id are judged by their text like all
others. Between stages the documents are written as Parquet, so a stage that fails
starts again from its input. ``run`` applies all of them to the documents table in
``location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktally.llm.columns import row_hash, rows_in
from stocktally.llm.line_dedup import drop_shared_lines
from stocktally.llm.near_duplicates import drop_near_duplicates
from stocktally.llm.packing import pack_documents
from stocktally.llm.quality_ranking import rank_quality
from stocktally.llm.quality_rules import judge_quality
from stocktally.llm.queries import held_out, tokenizer_file
from stocktally.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules, with or without an id."""
    return rows_in(docs, judge_quality(docs.select("doc_id", "text", "lang", row_hash())).filter("kept"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the classifier, learnt from the labels of this stage's input, predicts to be good.

    Documents without an id have no label to learn from, but are judged like all others.
    """
    labels = spark.read.parquet(f"{location}/labels.parquet")
    ranked = rank_quality(docs.select("doc_id", "text", row_hash()), labels, ~held_out("doc_id"))
    return rows_in(docs, ranked.filter("predicted = 1"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, without lines that several of them share."""
    return drop_shared_lines(docs).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates; one without an id goes only if it copies one with an id."""
    return drop_near_duplicates(docs).select(docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents' token spans in sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("line dedup", remove_shared_lines),
    ("near duplicates", remove_near_duplicates),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents in ``location`` and return the packed spans."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
