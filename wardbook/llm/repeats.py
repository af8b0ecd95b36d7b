"""Passages that repeat within and across documents, found with content-defined chunks.

A gear rolling hash over the bytes of a text decides where chunks end, so the
same passage is cut in the same places wherever it stands, and an insertion
moves only the chunks around it.  Windows of adjoining chunks, each long enough
to be a passage, are compared by digest, so that common phrases never add up to
one.  Of equal windows, one document keeps the first whole; what only the others
cover is taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.partition import broadcast_counted
from wardbook.llm.words import slices, utf8
from wardbook.session import checkpoint_dir

RADIUS = 11
LONGEST = 1024
PASSAGE_BYTES = 140
SLICE_BITS, MOST_BITS = 18, 29

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
_NEVER = np.uint32(0xFFFFFFFF)


def _least_before(values: np.ndarray) -> np.ndarray:
    """The least of the ``RADIUS`` values before each one."""
    least, width = np.r_[_NEVER, values[:-1]], 1
    while width < RADIUS:
        step = min(width, RADIUS - width)
        least[step:] = np.minimum(least[step:], least[:-step])
        width += step
    return least


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts end: behind the bytes whose hash is the least around, and at each text's end.

    The hash after a byte depends on the last 8 bytes, and is compared with those
    of ``RADIUS`` bytes on each side.  So a passage is cut alike in all places
    but for a few bytes at its edges, and long chunks are far rarer than with a
    fixed limit for the hash.  Chunks end between characters.
    """
    gear = _GEAR[data]
    for step in (1, 2, 4):  # sums over 2, 4 and 8 bytes from sums over half as many
        gear[step:] += gear[:-step] << np.uint32(step)
    gear[:-1][(data[1:] & 0xC0) == 0x80] = _NEVER
    ends = np.flatnonzero((gear < _least_before(gear)) & (gear <= _least_before(gear[::-1])[::-1])) + 1
    ends = np.union1d(ends, offsets[1:])
    gaps = np.diff(ends, prepend=0)
    extra = [np.arange(end - gap + LONGEST, end, LONGEST) for end, gap in
             zip(ends[gaps > LONGEST].tolist(), gaps[gaps > LONGEST].tolist())]
    if extra:
        extra = np.concatenate(extra)
        while (inner := (data[np.minimum(extra, len(data) - 1)] & 0xC0) == 0x80).any():
            extra[inner] += 1
        ends = np.union1d(ends, extra)
    return ends[ends > 0]


def digest_filter(digests: DataFrame) -> np.ndarray:
    """A bit for each value that the first bits of a digest can have, set where ``digests`` has one that begins so.

    There are some sixteen bits for each digest, but never more than 64 megabytes of them: with very many digests
    the filter lets more others pass.  Tasks fill slices of it.
    """
    bits = min(MOST_BITS, max(SLICE_BITS, (16 * digests.count()).bit_length()))

    def filled(key: tuple, table: pa.Table) -> pa.Table:
        slice_ = np.zeros(1 << SLICE_BITS, bool)
        slice_[table["place"].to_numpy() & ((1 << SLICE_BITS) - 1)] = True
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(slice_).tobytes()])})

    places = digests.select(F.shiftrightunsigned("digest", 64 - bits).alias("place")).withColumn("slice", F.shiftright("place", SLICE_BITS))
    out = np.zeros((1 << bits - SLICE_BITS, 1 << SLICE_BITS - 3), np.uint8)
    for row in places.groupBy("slice").applyInArrow(filled, "slice bigint, bits binary").collect():
        out[row.slice] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def may_be_in(digests: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Which digests the filter has a bit for: all that went into it, and few others."""
    place = digests >> np.uint64(65 - (8 * len(filled)).bit_length())
    return (filled[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _windows(least: int, wanted=None):
    """From the start of each chunk, the fewest whole chunks that hold ``least`` bytes; only those that a filter lets pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=1 << 20):
            data, offsets = utf8(batch.column(1))
            ends = chunk_ends(data, offsets) if len(data) else np.zeros(0, np.int64)
            starts = np.r_[0, ends[:-1]][:len(ends)]
            text = np.searchsorted(offsets, starts, side="right") - 1
            whole = starts + least <= offsets[text + 1]
            starts, text = starts[whole], text[whole]
            ends = ends[np.searchsorted(ends, starts + least)]
            raw, digest = data.tobytes(), xxhash.xxh3_64_intdigest
            digests = np.fromiter((digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(ends))
            if wanted is not None:
                kept = may_be_in(digests, wanted.value)
                starts, ends, text, digests = starts[kept], ends[kept], text[kept], digests[kept]
            order = np.lexsort((starts, digests, text))
            again = np.zeros(len(ends), bool)
            again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (digests[order[1:]] == digests[order[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(digests.view(np.int64)),
                 pa.array((starts - offsets[text]) * 2 + again), pa.array((ends - starts).astype(np.int32))],
                names=["key", "digest", "place", "length"])
    return run


def runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Stretches covered by windows, in order, that overlap."""
    if not len(starts):
        return []
    new = np.r_[True, starts[1:] >= ends[:-1]]
    return [(int(a), int(b)) for a, b in zip(starts[new], ends[np.r_[new[1:], True]])]


def without(stretches: list[tuple[int, int]], kept: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What is left of ``stretches`` outside ``kept``; both are in order and free of overlaps."""
    left, first = [], 0
    for a, b in stretches:
        while first < len(kept) and kept[first][1] <= a:
            first += 1
        at = first
        while at < len(kept) and kept[at][0] < b:
            if a < kept[at][0]:
                left.append((a, kept[at][0]))
            a = kept[at][1]
            at += 1
        if a < b:
            left.append((a, b))
    return left


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def characters(raw: bytes) -> int:
        return len(raw.decode("utf-8"))

    for batch in batches:
        rows = []
        for text, windows in zip(batch.column(1).to_pylist(), batch.column(2)):
            raw = text.encode("utf-8")
            place, length, gone = (x.to_numpy(zero_copy_only=False) for x in windows.values.flatten())
            order = np.argsort(place)
            start, gone = place[order], gone[order]
            end = start + length[order]
            passages = runs(start, end)
            removed = without(runs(start[gone], end[gone]), runs(start[~gone], end[~gone]))
            kept, at = [], 0
            for a, b in removed:
                kept.append(raw[at:a])
                at = b
            rows.append(([{"start": characters(raw[:a]), "length": characters(raw[a:b])} for a, b in passages],
                         sum(characters(raw[a:b]) for a, b in removed),
                         b"".join([*kept, raw[at:]]).decode("utf-8")))
        passages, removed, texts = zip(*rows) if rows else ((), (), ())
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        out = pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(passages, spans), pa.array(removed, pa.int64()),
             pa.array(texts, pa.string())], names=["id", "passages", "removed_chars", "text"])
        yield out.filter(pa.array([bool(p) for p in passages], pa.bool_()))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least: int = PASSAGE_BYTES) -> DataFrame:
    """One row per document that has repeated passages: ``(id, passages, removed_chars, text)``.

    ``passages`` are the stretches, in characters, covered by windows of ``least``
    bytes or more that also occur elsewhere in one piece; chunk ends blur their
    edges by a few words.  ``text`` is what is left when the stretches that another
    place keeps are removed.  Documents without such passages, null and empty texts
    have no row.  Repeated rows are one document, so that each of them keeps the same.
    Windows are recognised by a 64-bit hash.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text != ''")
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    schema = "key bigint, digest bigint, place bigint, length int"
    windows = texts.select("key", "text").mapInArrow(_windows(least), schema)
    repeated = (windows.groupBy("digest").agg(F.min("key").alias("keeper"), F.max("key").alias("other"),
                                              F.max(F.col("place") % 2).alias("again"))
                .where("keeper < other or again = 1").select("digest", "keeper").checkpoint())
    # the windows are cut again, not stored, and only those that may repeat leave their task
    wanted = docs.sparkSession.sparkContext.broadcast(digest_filter(repeated))
    found = (texts.select("key", "text").mapInArrow(_windows(least, wanted), schema).join(repeated, "digest")
             .groupBy("key").agg(F.collect_set(F.struct(
                 F.expr("place div 2").alias("start"), F.col("length").cast("bigint").alias("length"),
                 (F.expr("place % 2 = 1") | (F.col("key") != F.col("keeper"))).alias("gone"))).alias("windows"))
             .checkpoint())
    cut = texts.join(broadcast_counted(found.select("key")), "key", "left_semi").join(found, "key")
    id_type = texts.schema["id"].dataType.simpleString()
    return cut.select("id", "text", "windows").mapInArrow(
        _cut, f"id {id_type}, passages array<struct<start: bigint, length: bigint>>, "
              "removed_chars bigint, text string").withColumnRenamed("id", id_col)


def repeated_passages_of_documents(spark, base_dir: str) -> DataFrame:
    """Passages that repeat among all documents, and the texts without them."""
    return repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
