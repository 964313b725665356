"""SentencePiece encoding and decoding of whole texts, long ones in parallel.

A BPE model only ever merges characters into pieces of its vocabulary. So a text can be cut at any
single space between two visible characters, and between any two characters that stand side by side
in no piece: the parts encoded on their own give the ids of the whole. Long documents are cut
into such chunks, which Spark spreads over tasks.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SPACE = "\u2581"  # how pieces write a space; the model also puts one before every text
CUT = re.compile(r"(?<=\S) (?=\S)")


def piece_pairs(processor) -> Set[str] | None:
    """All pairs of characters side by side in a piece; None if unknown characters are not encoded one by one."""
    numbers = range(processor.get_piece_size())
    if not any(map(processor.is_byte, numbers)):
        return None
    pieces = [processor.id_to_piece(i) for i in numbers if not (processor.is_byte(i) or processor.is_control(i))]
    return {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}


def _apart(before: str, after: str, pairs: Set[str]) -> bool:
    """Whether no piece, and no normal form of the text, joins two neighbouring characters."""
    return not (before.isspace() or after.isspace() or SPACE in (before, after) or before + after in pairs
                or SPACE + after in pairs) and unicodedata.is_normalized("NFKC", before + after)


def chunks(text: str, size: int, pairs: Set[str] | None = None) -> Iterator[tuple[bool, str]]:
    """Cut ``text`` at a safe place after every ``size`` characters: (whether a space was left out before it, part).

    Spaces within the next ``size`` characters come first, then places between two characters
    that ``pairs`` (see ``piece_pairs``) allows.
    """
    start, at, spaced = 0, size, False
    while at < len(text):
        if cut := CUT.search(text, at, at + size + 2):
            yield spaced, text[start:cut.start()]
            start, spaced = cut.end(), True
            at = start + size
            continue
        inside = range(at, min(at + size, len(text))) if pairs is not None else ()
        place = next((i for i in inside if _apart(text[i - 1], text[i], pairs)), None)
        if place is None:
            at += size
        else:
            yield spaced, text[start:place]
            start, at, spaced = place, place + size, False
    yield spaced, text[start:]


def encode_documents(docs: DataFrame, model: bytes, chunk_chars: int = 100_000, text: str = "text",
                     identity: str = "doc_id") -> DataFrame:
    """(identity, chunk, after_space, text, ids): the piece ids of every text, in chunks numbered from 0.

    ``model`` is the content of a SentencePiece BPE model file. A document's ids are
    those of its chunks in order; most have one. Its text is that of the chunks, with a
    single space before those that are ``after_space``. A NULL text is an empty one without
    ids; repeated rows are encoded each; an empty table gives an empty result.
    """
    kind = docs.schema[identity].dataType.simpleString()
    body = docs.select(F.col(identity).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        pairs = piece_pairs(SentencePieceProcessor(model_proto=model))
        for batch in batches:
            for owner, whole in zip(batch.column(0), batch.column(1)):
                for i, (spaced, part) in enumerate(chunks(whole.as_py(), chunk_chars, pairs)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([owner.as_py()], owner.type), pa.array([i], pa.int32()), pa.array([spaced]), pa.array([part])],
                        ["id", "chunk", "after_space", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                ids = processor.encode(some.column(3).to_pylist(), out_type="numpy", num_threads=1)
                # Within a word, the space that the model puts before every text is not the document's.
                ids = [found[1:] if chunk and not spaced else found for found, chunk, spaced in zip(
                    ids, some.column(1).to_pylist(), some.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(ids, pa.list_(pa.int32()))],
                                                 ["id", "chunk", "after_space", "text", "ids"])

    short = body.filter(F.length("text") <= chunk_chars).select("id", F.lit(0).alias("chunk"), F.lit(False).alias("after_space"), "text")
    long = (body.filter(F.length("text") > chunk_chars).mapInArrow(cut, f"id {kind}, chunk int, after_space boolean, text string")
            .repartition("id", "chunk"))
    return (short.union(long).mapInArrow(encode, f"id {kind}, chunk int, after_space boolean, text string, ids array<int>")
            .withColumnRenamed("id", identity))


def decode_ids(processor, ids: pa.Array) -> list[str]:
    """The text of every list of ids, passed as arrays: making a Python object of each id takes longer than decoding."""
    return processor.decode([row.values.to_numpy() for row in ids], num_threads=1)


def decode_chunks(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with a column ``decoded``, the text of each row's ``ids``."""
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                texts = decode_ids(processor, some.column("ids"))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())],
                                                 [*some.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)
