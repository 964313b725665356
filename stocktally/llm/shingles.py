"""Hashes of word shingles for whole batches of texts, in numpy on Arrow's own buffers.

Words are runs of bytes other than white space, A-Z in lower case. A shingle is a
run of words; a text with fewer words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.Generator(np.random.PCG64(20_240_229))  # fixed: hashes must agree between executors
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = _random.integers(0, 1 << 64, 256, np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
PLACES = 1 << 16  # of a byte within its word; longer words use them again
PLACE_VALUES = _random.integers(0, 1 << 64, PLACES, np.uint64) | np.uint64(1)
STEP = 1 << 20  # bytes of text hashed at a time


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_end(data: np.ndarray, at: int, limit: int) -> int:
    """The first white space from ``at`` on, or ``limit``."""
    while at < limit:
        spaces = IS_SPACE[data[at:min(at + 4096, limit)]]
        if spaces.any():
            return at + int(spaces.argmax())
        at += 4096
    return limit


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, and where each text's words begin."""
    starts, hashes, at, end = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + STEP, end)
        stop = _word_end(data, stop, int(offsets[np.searchsorted(offsets, stop)]))
        part = data[at:stop]
        visible = ~IS_SPACE[part]
        first = visible.copy()
        first[1:] &= ~visible[:-1]
        texts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        first[texts] = visible[texts]
        begins = np.flatnonzero(first[visible])
        if len(begins):
            kept = part[visible]
            place = np.arange(len(kept)) - np.repeat(begins, np.diff(np.append(begins, len(kept))))
            hashes.append(np.add.reduceat(BYTE_VALUES[kept] * PLACE_VALUES[place % PLACES], begins))
            starts.append(np.flatnonzero(first) + at)
        at = stop
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; none for NULL or without a word."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    hashes, begins = word_hashes(data, offsets)

    def chain(parts: list[np.ndarray]) -> np.ndarray:
        found = np.full(len(parts[0]), len(parts), np.uint64)
        for part in parts:
            found = mix(found * np.uint64(3) + part)
        return found

    runs = chain([hashes[i:len(hashes) - width + 1 + i] for i in range(width)]) if len(hashes) >= width else hashes[:0]
    for start, stop in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if stop - start >= width:
            yield np.unique(runs[start:stop - width + 1])
        elif stop > start:
            yield chain([hashes[i:i + 1] for i in range(start, stop)])
        else:
            yield hashes[:0]
