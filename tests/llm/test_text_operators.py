import collections
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stocktally.llm.line_dedup import drop_shared_lines
from stocktally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stocktally.llm.packing import END_OF_TEXT, pack_documents, pack_histogram
from stocktally.llm.pieces import chunks, decode_chunks, decode_ids, encode_documents
from stocktally.llm.quality_ranking import learn_ranking, rank_quality
from stocktally.llm.quality_rules import COMMON_WORDS, judge_quality
from stocktally.llm.shards import shard_documents
from tests.llm.texts import ASCII_LOWER, SCHEMA, WORD, corpus

ROWS = corpus()
TEXTS = {row[0]: row[1] or "" for row in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_quality_counts_equal_a_plain_count(docs):
    found = {row.doc_id: row for row in judge_quality(docs).collect()}
    assert len(found) == len(ROWS)
    for doc_id, text in TEXTS.items():
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_long_texts_of_any_language_pass_the_quality_rules(spark):
    # Made-up texts: random words, a third of them frequent ones of the language.
    rng = random.Random(3)

    def text(listed, letters):
        return " ".join(rng.choice(listed) if listed and rng.random() < 0.35 else "".join(rng.choices(letters, k=6))
                        for _ in range(300))

    latin, hebrew = "abcdefghijklmnopqrstuvwxyz", "אבגדהוזחטיכלמנסעפצקרשת"
    rows = [(i, text(COMMON_WORDS["en"], latin), "en") for i in range(40)]
    rows += [(i, text(COMMON_WORDS["es"], latin), "es") for i in range(40, 44)]
    rows += [(50, text(COMMON_WORDS["es"], latin), None), (51, text([], latin), "fi"), (52, text([], latin), None),
             (53, text([], hebrew), "he"), (54, text(COMMON_WORDS["es"], latin), "de-AT")]
    bad = [(60, text([], latin), "en"), (61, text([], "#$%&|<>"), None), (62, text([], "#$%&|<>"), "fi")]
    found = {row.doc_id: row for row in judge_quality(
        spark.createDataFrame(rows + bad, "doc_id long, text string, lang string")).collect()}
    assert {doc_id for doc_id, row in found.items() if row.kept} == {row[0] for row in rows}
    assert found[50].vocabulary_distance < 0.2
    # Without any listed language the corpus itself is the reference.
    others = judge_quality(spark.createDataFrame(rows[-2:-1] * 9 + bad[2:], "doc_id long, text string, lang string"))
    assert {(row.doc_id, row.kept) for row in others.collect()} == {(53, True), (62, False)}


def test_shared_lines_stay_only_in_the_largest_document(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    holders = collections.defaultdict(set)
    for doc_id, text in TEXTS.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc_id)
    for row in drop_shared_lines(docs).collect():
        lines = TEXTS[row.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_shards_hold_equal_bytes_and_gapless_slots(docs):
    rows = shard_documents(docs, 4).collect()
    assert len(rows) == len(ROWS) and all(row.size == len(TEXTS[row.doc_id].encode()) + 8 for row in rows)
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    largest = max(row.size for row in rows)
    assert set(sizes) <= set(range(4)) and max(sizes.values()) <= sum(sizes.values()) / 4 + largest
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, width, percent):
    sets = {}
    for doc_id, text in TEXTS.items():
        words = WORD.findall(text.translate(ASCII_LOWER))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    rows = near_duplicate_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        doc_id: (len(sets[doc_id]), group[doc_id], group[doc_id] == doc_id) for doc_id in sets}
    if width == 5:
        assert drop_near_duplicates(docs).count() == len(set(group.values()))


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    described = _tokenizer("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(described)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for row in pack_documents(docs, described, 128).collect():
        by_doc[row.id].append(row)
        by_sequence[row.sequence_id].append(row)
    for doc_id, text in TEXTS.items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_TEXT], 0
        for i, row in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            part = np.array(ids[at:at + row.length], "<u4").tobytes()
            assert (row.piece, row.start, row.ids_crc32) == (i, at, zlib.crc32(part))
            at += row.length
        assert at == len(ids)
    for rows in by_sequence.values():
        end = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 128


def test_packing_uses_the_whole_histogram_and_little_room():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 257, 20_000), minlength=257)
    plan, used = pack_histogram(histogram, 256), np.zeros(257, int)
    for lengths, count in plan:
        assert sum(lengths) <= 256
        np.add.at(used, list(lengths), count)
    assert (used == histogram).all()
    assert sum(count for _, count in plan) <= 1.02 * (histogram * np.arange(257)).sum() / 256


def test_piece_ids_equal_those_of_the_whole_text_and_decode_to_it(docs):
    from sentencepiece import SentencePieceProcessor

    model = _tokenizer("piece_bpe_32k.model")
    processor, found = SentencePieceProcessor(model_proto=model), collections.defaultdict(list)
    for row in decode_chunks(encode_documents(docs, model, chunk_chars=500), model).collect():
        assert row.decoded == row.text
        found[row.doc_id].append((row.chunk, row.ids))
    for doc_id, text in TEXTS.items():
        assert [i for _, ids in sorted(found[doc_id]) for i in ids] == processor.encode(text)
    assert list(chunks("a  b c d", 2)) == [(False, "a  b"), (True, "c d")]


def test_long_texts_without_spaces_are_cut_where_no_piece_joins_two_characters(spark):
    from sentencepiece import SentencePieceProcessor

    # Made-up texts: words of the vocabulary, rare characters, marks that combine, and endless white space.
    model, rng = _tokenizer("piece_bpe_32k.model"), random.Random(4)
    parts = ["数据", "获取", "一个", "漢", "字", "中", "é", "e\u0301", "한", "\u1112\u1161", "stock", "。", "\u2581", "🙂", "\u3000"]
    texts = ["".join(rng.choices(parts, k=4000)), "漢字" * 3000, "x" * 5000, " " * 5000, "数据" * 2000 + " a  b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    processor, found = SentencePieceProcessor(model_proto=model), collections.defaultdict(list)
    for row in decode_chunks(encode_documents(docs, model, chunk_chars=100), model).collect():
        found[row.doc_id].append((row.chunk, row.after_space, row.text, row.ids, row.decoded))
    for doc_id, text in enumerate(texts):
        rows = sorted(found[doc_id])
        assert [i for row in rows for i in row[3]] == processor.encode(text)
        assert "".join(" " * row[1] + row[2] for row in rows) == text
        assert all(row[4] == row[2].replace("\u2581", " ") for row in rows)
    assert len(found[0]) > 50 and len(found[1]) > 50


def test_decoding_a_column_of_ids_costs_little_more_than_the_decoding_itself():
    from sentencepiece import SentencePieceProcessor

    processor, rng = SentencePieceProcessor(model_proto=_tokenizer("piece_bpe_32k.model")), random.Random(5)
    ids = [[], *([rng.randrange(300, 30_000) for _ in range(1000)] for _ in range(300)), [264, 287]]
    column = pa.array([[5], *ids], pa.list_(pa.int32())).slice(1)

    def seconds(work):
        start = time.process_time()
        assert work() == texts
        return time.process_time() - start

    texts = processor.decode(ids, num_threads=1)
    alone = min(seconds(lambda: processor.decode(ids, num_threads=1)) for _ in range(5))
    assert min(seconds(lambda: decode_ids(processor, column)) for _ in range(5)) < 2 * alone


def test_ranking_tells_held_out_documents_apart(spark):
    # Made-up texts: poor ones repeat symbols after each word.
    good = [(i, f"the lot {i} of goods moved to row {i * 7} and the clerk noted it.") for i in range(0, 400, 2)]
    poor = [(i, f"lot$$$ {i}### goods*** moved%%% row&&& {i * 7}$$$") for i in range(1, 200, 2)]
    docs = spark.createDataFrame(good + poor + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in poor] + [(900, None)],
                                   "doc_id long, quality int")
    rows = {r.doc_id: r for r in rank_quality(docs, labels, F.col("doc_id") % 3 != 1).collect()}
    assert len(rows) == 302 and rows[900].score == rows[901].score
    right = sum(rows[i].predicted == 1 - i % 2 for i in rows if i < 900 and i % 3 == 1)
    assert right >= 0.98 * sum(i < 900 and i % 3 == 1 for i in rows)


def test_ranking_learns_from_every_labelled_document(spark):
    rows = 60_000
    labelled = spark.range(rows).select("id", F.array(F.col("id") / rows).alias("features"), (F.col("id") >= rows // 4).cast("int").alias("label"))
    model = learn_ranking(labelled)
    # The threshold is the middle of the quantiles just below and above the share of poor documents, over all of them.
    assert model.threshold == pytest.approx(model.weights[0] * 0.25 * (rows - 1) / rows, rel=1e-9)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    described = _tokenizer("byte_bpe_50k.json").decode()
    for result in (judge_quality(none), drop_shared_lines(none), shard_documents(none, 4), near_duplicate_groups(none),
                   pack_documents(none, described), encode_documents(none, _tokenizer("piece_bpe_32k.model")),
                   rank_quality(none, labels, F.lit(True))):
        assert result.count() == 0


def test_repeated_rows_and_ids_are_all_kept(spark):
    rows = [(1, "a b c", "en", "", ""), (1, "a b c", "en", "", ""), (1, "other words", "en", "", ""), (None, "a b c", None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for result in (judge_quality(docs), drop_shared_lines(docs), shard_documents(docs, 2), near_duplicate_groups(docs)):
        assert result.count() == 4
    digest = hashlib.sha256("a b c".encode()).hexdigest()
    assert drop_shared_lines(docs).filter(F.sha2("text", 256) == digest).count() == 3


def test_pipeline_stages_judge_documents_without_an_id_by_their_text(spark, tmp_path):
    # Made-up texts: poor ones are mostly symbols.
    good = [f"the lot {i} of goods moved to row {i * 7} and the clerk {i * 3} noted it in book {i * 5}." for i in range(60)]
    poor = [f"lot$$$ {i}### goods*** moved%%% row&&& {i * 7}$$$ " + "#$ |& " * 3 for i in range(60)]
    rows = [(2 * i, text, "en") for i, text in enumerate(good)] + [(2 * i + 1, text, "en") for i, text in enumerate(poor)]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    fine, symbols = "a clerk moved the goods of lot 900 to row 8 and noted it in book 77.", "#$%&| " * 60 + "a b c d e f g h i j"
    rows += [(None, fine, "en"), (None, poor[0], "en"), (None, symbols, "en"), (None, good[3], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def without_id(stage):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        return {row.text for row in kept.filter("doc_id is null").collect()}

    found = without_id(corpus_pipeline.apply_quality_rules)
    assert fine in found and symbols not in found
    assert without_id(corpus_pipeline.apply_quality_classifier) == {fine, good[3]}
    assert without_id(corpus_pipeline.remove_near_duplicates) == {fine, symbols}  # the others copy texts with an id
