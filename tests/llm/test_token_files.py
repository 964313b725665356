import glob
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from stocktally.llm.token_files import TokenFile, document_index, read_documents, write_token_files

from tests.llm.texts import corpus

# Made-up texts in which a rule of the tokenizer could reach across the places where texts are cut.
ODD = ["don't  STOP now", "a ́b é", "ΟΔΟΣ ΟΔΟΣ.", "\x1c\x85x y", "<|endoftext|> 1234 !?", "Mixed-Case,4x4;(A) <b>Tag</b> a\tb 'S", "漢字" * 500, "x" * 3000]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("length, file_bytes", [(7, 1000), (2048, 1 << 20)])
def test_documents_come_back_in_order(spark, tmp_path, tokenizer_json, length, file_bytes):
    rows = [(row[0], row[1], "id") for row in corpus()] + [(-5 - i, text, "id") for i, text in enumerate(ODD)]
    docs = spark.createDataFrame([*rows, (None, "no id", "id")], "doc_id long, text string, id string")
    path = str(tmp_path / "tokens")
    write_token_files(docs.repartition(5), path, tokenizer_json, 1, length, file_bytes)

    tokenizer, start, expected = Tokenizer.from_str(tokenizer_json), 0, []
    for name, text in [(None, "no id"), *sorted((row[0], row[1]) for row in rows)]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((name, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    index = {row.document: (row.start, row.n_tokens) for row in document_index(spark, path).collect()}
    assert index == {name: (start, size) for name, start, size, _ in expected}
    stored = {row.document: bytes(row.ids) for row in read_documents(spark, path).collect()}
    assert stored == {name: ids for name, _, _, ids in expected}

    # Any sequence can be read in place.
    files = [TokenFile(file) for file in sorted(glob.glob(f"{path}/part-*"))]
    assert len(files) > 1 or file_bytes > 1000
    sequences = [file[i] for file in files for i in range(len(file))]
    assert all(len(ids) == len(mask) == length for ids, mask in sequences)
    together = np.concatenate([ids[mask] for ids, mask in sequences]).astype("<u4").tobytes()
    assert together == b"".join(ids for *_, ids in expected)


def test_empty_table_gives_no_documents(spark, tmp_path, tokenizer_json):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), tokenizer_json, 1)
    assert document_index(spark, str(tmp_path / "none")).count() == 0
