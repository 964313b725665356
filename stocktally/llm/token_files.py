"""Token ids of a corpus in Arrow files of equal-length sequences, for training to read in place.

The documents' ids, one after another in order of id, are cut into sequences of one
length. A file is an Arrow stream whose record batches hold the ids and their mask (one
bit each, 0 for padding) as fixed-size lists, uncompressed: mapped into memory, any
sequence is a view of the file. Beside each sequence stand the documents that end in it.

Files go through Spark's own writer and reader, so they can lie in any store that Spark
reaches and a lost executor's files are written again. That writer ends each value with
a zero byte; every piece of a file ends in the top byte of a small number, which is one.
"""

from __future__ import annotations

import functools
import io
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocktally.session import materialize

BATCH_SEQUENCES = 256
CACHED_WORDS, LONGEST_CACHED = 700_000, 64
# How word-level BPE files split a text; public, and the same for every file of the kind.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Visible ASCII but the apostrophe, which SPLIT treats apart, and "<", which begins special tokens; and SPLIT for these.
PLAIN, RUNS = re.compile(r"[!-&(-;=-~]+"), re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
NO_ID = -(1 << 63)  # stands for a missing id while documents are put in order


class WordIds(dict):
    """Ids of the parts of a text between spaces, as bytes; each part is encoded when it first comes up.

    Right for tokenizers whose tokens never reach across white space and drop it.
    Where the tokenizer splits text by SPLIT after lower-casing it, a part of plain
    characters is split here and goes straight to the tokenizer's model, which takes a
    quarter of the time.
    """

    def __init__(self, tokenizer_json: str, kind: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer_json), kind
        self.model = self.tokenizer.model
        described = json.loads(tokenizer_json)
        steps = (described["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.splits = ([step["type"] for step in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"] == {"Regex": SPLIT}
                       and {"type": "Lowercase"} in (described["normalizer"] or {}).get("normalizers", []))

    def __missing__(self, part: str) -> bytes:
        if self.splits and PLAIN.fullmatch(part):
            runs = RUNS.findall(part.lower())
            if runs == [part]:
                ids = np.array([token.id for token in self.model.tokenize(part)], self.kind).tobytes()
            else:
                ids = b"".join(map(self.__getitem__, runs))
        else:
            ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, self.kind).tobytes()
        if len(part) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[part] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_json: str, kind: str) -> WordIds:
    """One cache of words for all tasks that a Python worker runs."""
    return WordIds(tokenizer_json, kind)


def id_kind(tokenizer_json: str) -> str:
    """The smallest type that holds every id of the tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


class SequencePacker:
    """Turns documents, given in order, into the pieces of one file."""

    def __init__(self, length: int, kind: str):
        self.length, self.kind = length, kind
        ids = pa.uint16() if kind == "<u2" else pa.uint32()
        # ``position`` comes last: its top byte, which ends a piece, is zero.
        self.schema = pa.schema([("input_ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("documents", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("position", pa.int64())])
        self.sink = io.BytesIO()
        self.writer = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting, self.size, self.ends, self.names, self.position = [], 0, [], [], 0

    def _taken(self) -> bytes:
        data = self.sink.getvalue()
        self.sink.seek(0)
        self.sink.truncate()
        return data

    def add(self, name: int | None, ids: bytes) -> Iterator[bytes]:
        """One more document; yields the pieces that it completes."""
        self.waiting.append(np.frombuffer(ids, self.kind))
        self.size += len(self.waiting[-1])
        self.ends.append(self.size - 1)
        self.names.append(name)
        if self.size >= BATCH_SEQUENCES * self.length:  # only whole batches, so that a sequence's place is known
            yield from self._write(self.size // (BATCH_SEQUENCES * self.length) * BATCH_SEQUENCES)

    def finish(self) -> Iterator[bytes]:
        """The rest, with the last sequence padded, and the end of the file."""
        yield from self._write(-(-self.size // self.length))
        self.writer.close()
        yield self._taken()

    def _write(self, rows: int) -> Iterator[bytes]:
        tokens = np.concatenate(self.waiting) if self.waiting else np.zeros(0, self.kind)
        ends = np.array(self.ends, np.int64)
        whole = int(np.searchsorted(ends, rows * self.length))  # documents that end in these rows
        for first in range(0, rows, BATCH_SEQUENCES):
            count = min(BATCH_SEQUENCES, rows - first)
            low, high = first * self.length, (first + count) * self.length
            ids, held = np.zeros(high - low, self.kind), tokens[low:high]
            ids[:len(held)] = held
            a, b = np.searchsorted(ends, [low, high])
            offsets = pa.array(np.searchsorted(ends[a:b] - low, np.arange(count + 1) * self.length), pa.int32())
            self.writer.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(high - low) < len(held)), self.length),
                pa.ListArray.from_arrays(offsets, pa.array(self.names[a:b], pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array((ends[a:b] - low) % self.length, pa.int32())),
                pa.array(self.position + low + np.arange(count) * self.length)], schema=self.schema))
            yield self._taken()
        used = min(rows * self.length, self.size)
        self.waiting, self.size = [tokens[used:]], self.size - used
        self.ends, self.names = (ends[whole:] - used).tolist(), self.names[whole:]
        self.position += used


def _first_ids(docs: DataFrame, file_bytes: int) -> np.ndarray:
    """The smallest id of each file, ascending: one number for every ``file_bytes`` of text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, last = 0, -1
        for batch in batches:
            below = before + np.concatenate([[0], np.cumsum(batch.column("bytes").to_numpy())])
            file = below[:-1] // file_bytes
            fresh = np.flatnonzero(np.diff(file, prepend=last))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(fresh))], ["id"])
            before, last = below[-1], file[-1] if len(file) else last

    ordered = docs.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    return np.unique([row["id"] for row in ordered.mapInArrow(cut, "id long").collect()]).astype(np.int64)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, length: int = 2048,
                      file_bytes: int = 32 << 20, text: str = "text", identity: str = "doc_id") -> None:
    """Write the ids of every text, each followed by ``end_id``, under ``path``, a new folder.

    Documents are in ascending order of id over the files and within them; each lies
    in one file, and a file holds about ``file_bytes`` of text or one longer document. Only
    a file's last sequence is padded. A NULL or empty text is ``end_id`` alone, rows without an
    id come first, rows that repeat an id stay together, and an empty table gives files without sequences.
    ``tokenizer_json`` is the content of a file of the tokenizers library whose tokens end at white space.
    """
    kind = id_kind(tokenizer_json)
    rows = docs.select(F.coalesce(F.col(identity).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    first_ids = _first_ids(rows, file_bytes)

    @F.pandas_udf("int")
    def file_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(first_ids, ids.to_numpy(), "right") - 1, dtype="int32")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_json, kind), np.array([end_id], kind).tobytes()
        packer = SequencePacker(length, kind)

        def value(piece: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([piece[:-1]], pa.binary())], ["value"])

        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of_text(body.as_py() or "") + end
                yield from map(value, packer.add(None if name == NO_ID else name, ids))
        yield from map(value, packer.finish())

    (rows.repartitionById(max(1, len(first_ids)), file_of("id")).sortWithinPartitions("id", "text")
     .mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").text(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(file, start, document, ids): every document of the files in a folder.

    ``file`` numbers the files in order, ``start`` counts the ids before the document in
    its file, and ``ids`` holds its ids as little-endian unsigned 32-bit numbers.
    """
    schema = pa.schema([("file", pa.int32()), ("start", pa.int64()), ("document", pa.int64()), ("ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                begun, start = [], 0
                for part in pa.ipc.open_stream(content.as_buffer()) if len(content.as_buffer()) else ():
                    ids = part.column("input_ids").flatten().to_numpy()
                    ids = ids[:part.column("mask").flatten().true_count]  # padding comes last
                    places = part.column("ends")
                    row = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
                    ends = row * part.schema.field("input_ids").type.list_size + places.flatten().to_numpy() + 1
                    rows, low = [], 0
                    for name, high in zip(part.column("documents").flatten().to_pylist(), ends.tolist()):
                        whole = np.concatenate([*begun, ids[low:high]]).astype("<u4")
                        rows.append((file, start, name, whole.tobytes()))
                        begun, start, low = [], start + len(whole), high
                    begun.append(ids[low:])
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    number = F.regexp_extract(F.col("path"), r"part-(\d+)[^/]*$", 1).cast("int")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(number.alias("file"), "content").mapInArrow(unpack, "file int, start long, document long, ids binary")


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """(document, start, n_tokens, ids_crc32) of every document, ``start`` counted over all files."""
    index = materialize(read_documents(spark, path).select(
        "file", "document", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
               .select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))  # one row a file
    return index.join(F.broadcast(offsets), "file").select(
        "document", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


class TokenFile:
    """One file mapped into memory: item ``i`` is its i-th sequence, a view of the file, and its mask."""

    def __init__(self, file: str):
        self.batches = list(pa.ipc.open_stream(pa.memory_map(file)))

    def __len__(self) -> int:
        return sum(len(batch) for batch in self.batches)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch, row = self.batches[i // BATCH_SEQUENCES], i % BATCH_SEQUENCES
        ids, mask = batch.column("input_ids")[row].values, batch.column("mask")[row].values
        return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)
