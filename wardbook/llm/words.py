"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lowered.  All bytes of a non-ASCII character are 0x80 or more in UTF-8, so the
rule holds byte by byte, and a whole Arrow column is split with a few array
operations instead of a loop over its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
BATCH_BYTES = 8 << 20

_rng = np.random.default_rng(20240229)
_FOLD = np.zeros(256, np.uint8)
for _b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _FOLD[_b] = _b
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[0] = 0
_RATIO = 0x9E3779B97F4A7C15
_INVERSE = pow(_RATIO, -1, 1 << 64)
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """Hashes of the words of all texts in order; text ``i`` holds ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most_bytes``; a longer text comes alone."""
    for batch in batches:
        _, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows in them; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash ratio and of its inverse, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        _powers[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(n, PIECE_BYTES) - 1, r, np.uint64)])
                      for r in (_RATIO, _INVERSE)]
    return _powers


def words(texts: pa.Array) -> Words:
    """Hash every word of every text; equal words have equal hashes wherever they stand."""
    data, offsets = utf8(texts)
    out, starts_of_words, at = [], [], 0
    edges = np.unique(offsets[:-1])
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        folded = _FOLD[data[at:end]]
        if end < len(data):  # end the piece behind a separator, however far that is
            gap = np.flatnonzero(folded == 0)
            if len(gap):
                end = at + int(gap[-1]) + 1
                folded = folded[:end - at]
            else:
                while end < len(data) and folded[-1]:
                    more = _FOLD[data[end:end + PIECE_BYTES]]
                    gap = np.flatnonzero(more == 0)
                    more = more[:gap[0] + 1] if len(gap) else more
                    folded, end = np.concatenate([folded, more]), end + len(more)
        inside = folded != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first, last = np.searchsorted(edges, [at, end])
        new_text = edges[first:last] - at
        begins[new_text] = inside[new_text]
        starts = np.flatnonzero(begins)
        if len(starts):
            power, inverse = _power_tables(len(folded))
            values = _BYTE_VALUES[folded]
            values *= power[:len(folded)]
            out.append(mix(np.add.reduceat(values, starts) * inverse[starts]))
            starts_of_words.append(starts + at)
        at = end
    if not out:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    return Words(np.concatenate(out), np.searchsorted(np.concatenate(starts_of_words), offsets))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and where each text's runs start in them.

    A text of fewer than ``n`` words, but not none, has one run of all its words.
    """
    hashes, first = found
    counts = np.diff(first)
    short = (counts < n) & (counts > 0)
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(min(n, len(hashes))):
        grams[:len(hashes) - k] = mix(grams[:len(hashes) - k] + hashes[k:] + np.uint64(k + 1))
    runs = np.maximum(counts - n + 1, short)
    tail = np.minimum(counts, n - 1) - short
    ends = first[1:][tail > 0]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, ends - tail[tail > 0], 1)
    np.add.at(change, ends, -1)
    keep = np.cumsum(change)[:-1] == 0
    for i in np.flatnonzero(short):
        value = np.zeros(1, np.uint64)
        for k, h in enumerate(hashes[first[i]:first[i + 1]]):
            value = mix(value + h + np.uint64(k + 1))
        grams[first[i]] = value[0]
    return grams[keep], np.r_[0, np.cumsum(runs)]
