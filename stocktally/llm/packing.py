"""Packing tokenised documents into sequences of fixed capacity.

The lengths' histogram (at most ``capacity`` numbers) decides everything: patterns
of one to three lengths that fill a sequence exactly are enumerated, their repeat
counts are fitted to the histogram by non-negative least squares and rounded, and
what is left over is packed best fit, longest first. The plan then says, for the
n-th document of each length, in which sequence it goes and where, so documents
are placed by their number within their length, in parallel.
"""

from __future__ import annotations

import bisect
import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.functions.frames import number_rows
from stocktally.session import materialize

END_OF_TEXT = 2
# How byte-level BPE splits a text before merging; public, and the same for every file of the kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit numbers.

    Byte-level BPE files are run by tiktoken, which gives the same ids several times
    faster; any other kind by the tokenizers library.
    """
    from tokenizers import Tokenizer

    described, tokenizer = json.loads(tokenizer_json), Tokenizer.from_str(tokenizer_json)

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    if (described["pre_tokenizer"] or {}).get("type") != "ByteLevel" or described["normalizer"]:
        return whole
    import tiktoken

    # The file writes visible bytes as themselves and the others as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    ranks = {bytes(byte_of[char] for char in token): rank
             for token, rank in described["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # its pattern gives up on very long runs of white space
            return whole(text)

    return encode


def cut_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, text: str = "text",
               identity: str = "doc_id") -> DataFrame:
    """Tokenise each text, append END_OF_TEXT and cut what exceeds ``capacity``.

    Returns (id, piece, start, length, ids_crc32). A longer document becomes full
    pieces, except that its first piece may be shorter. NULL text is empty.
    """
    names, kinds = ["id", "piece", "start", "length", "ids_crc32"], [None, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        for batch in batches:
            owners, rows = [], []
            for owner, text_value in enumerate(batch.column(1)):
                ids = encode(text_value.as_py() or "") + end
                count = len(ids) // 4
                cuts = [0, *range(count % capacity or capacity, count + 1, capacity)] if count > capacity else [0, count]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    owners.append(owner)
                    rows.append((piece, start, stop - start, zlib.crc32(memoryview(ids)[4 * start:4 * stop])))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *columns], names)

    kind = docs.schema[identity].dataType.simpleString()
    return docs.select(identity, text).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def exact_patterns(capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` with two or three lengths, descending; 0 stands for no third length."""
    found = []
    for longest in range(-(-capacity // 3), capacity):
        second = np.arange(-(-(capacity - longest) // 2), min(longest, capacity - longest) + 1)
        found.append(np.stack([np.full(len(second), longest), second, capacity - longest - second], 1))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts whose use of each length comes closest to the histogram (least squares).

    Multiplicative updates keep every count non-negative without a step size.
    """
    target = histogram.astype(float)
    target[0] = 0

    def gather(by_length: np.ndarray) -> np.ndarray:
        return by_length[patterns].sum(1)

    wanted, repeats = gather(target), np.full(len(patterns), target.sum() / max(1, 3 * len(patterns)))
    for _ in range(steps):
        used = sum(np.bincount(patterns[:, i], repeats, len(histogram)) for i in range(3))
        used[0] = 0
        repeats *= wanted / np.maximum(gather(used), 1e-12)
    return repeats


def pack_histogram(histogram: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths, how many such sequences), using every document of the histogram once."""
    left = histogram.astype(np.int64).copy()
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = exact_patterns(capacity)
    if left.sum() and len(patterns):
        repeats = fit_repeats(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 0.5:
                break
            lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            count = int(min(round(repeats[i]), (left[lengths] // times).min()))
            if count:
                left[lengths] -= count * times
                plan.append((tuple(int(n) for n in patterns[i] if n), count))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first; sequences with equal contents are handled together."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []  # sorted rooms with sequences

    def put(room: int, lengths: tuple[int, ...], count: int) -> None:
        if not by_room[room]:
            bisect.insort(rooms, room)
        by_room[room].append((lengths, count))

    for length in np.flatnonzero(left)[::-1].tolist():
        waiting = int(left[length])
        while waiting:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                lengths, count = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            else:
                room, lengths, count = capacity, (), waiting
            each = min(room // length, waiting)
            used = min(count, waiting // each)
            put(room - each * length, lengths + (length,) * each, used)
            if used < count and lengths:
                put(room, lengths, count - used)
            waiting -= each * used
    return [entry for entries in by_room.values() for entry in entries]


def placements(plan: list[tuple[tuple[int, ...], int]], histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the documents go, numbered from 0 by length: (first number, sequence of the first, offset).

    Documents numbered from one entry's first number up to the next entry's go to
    consecutive sequences, at the same offset.
    """
    next_number = np.concatenate([[0], np.cumsum(histogram)[:-1]]).astype(np.int64)
    rows, sequence = [], 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            rows.append((int(next_number[length]), sequence, offset))
            next_number[length] += count
            offset += length
        sequence += count
    first, base, offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return first, base, offset


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, text: str = "text",
                   identity: str = "doc_id") -> DataFrame:
    """Spans of all documents with their place: (id, piece, start, length, ids_crc32, sequence_id, offset).

    ``tokenizer_json`` is the content of a tokenizer file. Every document, also one
    with NULL or empty text, has at least its END_OF_TEXT token; repeated rows are
    packed each. An empty table gives an empty result; other columns are left out.
    """
    # Written first: sorting samples its input, which would tokenise everything twice.
    pieces = materialize(cut_pieces(docs, tokenizer_json, capacity, text, identity), "token-pieces")
    numbered = number_rows(pieces, [F.col("length"), F.col("id"), F.col("piece")], "__number")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in numbered.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["count"]
    first, base, offset = placements(pack_histogram(histogram, capacity), histogram)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("__number").to_numpy() - 1
            at = np.searchsorted(first, number, "right") - 1
            kept = batch.drop_columns(["__number"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(base[at] + number - first[at]), pa.array(offset[at])],
                [*kept.schema.names, "sequence_id", "offset"])

    kind = docs.schema[identity].dataType.simpleString()
    return numbered.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
