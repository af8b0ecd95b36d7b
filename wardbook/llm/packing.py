"""Documents packed into token sequences of one length with next to no padding.

Documents are encoded once into a stored table.  Whole sequences are cut off the
front of long ones; of what remains only the number of documents of each length
matters.  That histogram, never longer than a sequence, is packed longest first,
each length into the sequences with the most room, as counts of equal sequences.
What would be padding is closed by taking the emptiest sequences apart and
cutting their pieces to fit.  Documents find their places by their rank among
those of equal length.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.partition import broadcast_counted
from wardbook.llm.words import slices
from wardbook.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # how the tokenizer splits a text
END_OF_TEXT = "<|endoftext|>"


class Place(NamedTuple):
    """Where pieces go: those of ``count`` documents of length ``source``, from the rank ``rank`` on.

    The tokens ``start`` to ``start + length`` of each stand at ``offset`` in a sequence of its own, from ``sequence`` on.
    """

    source: int
    start: int
    rank: int
    count: int
    length: int
    sequence: int
    offset: int


def _fill(items: list[tuple], packs: list[tuple], size: int, following: int, cut: bool) -> tuple[list[Place], int]:
    """Put items into the packs with the most room, longest first; ``packs`` is kept up to date.

    An item is ``(-length, source, start, rank, count)``, a pack ``(-room, sequence, count, offset)``.  What
    fits nowhere opens a new pack or, with ``cut``, is cut to fit.
    """
    places = []
    heapify(items)
    heapify(packs)
    while items:
        length, source, start, rank, count = heappop(items)
        length = -length
        while count:
            if not packs or (-packs[0][0] < length and not cut):
                heappush(packs, (-size, following, count, 0))
                following += count
            room, sequence, same, offset = heappop(packs)
            n, taken = min(count, same), min(length, -room)
            places.append(Place(source, start, rank, n, taken, sequence, offset))
            if same > n:
                heappush(packs, (room, sequence + n, same - n, offset))
            if -room > taken:
                heappush(packs, (room + taken, sequence, n, offset + taken))
            if length > taken:
                heappush(items, (taken - length, source, start + taken, rank, n))
            count, rank = count - n, rank + n
    return places, following


def packed(histogram: dict[int, int], size: int) -> list[Place]:
    """Places for ``histogram[length]`` documents of each length below ``size``.

    Every sequence is full, but for a few at the end whose lengths are different powers of two.
    """
    packs: list[tuple] = []
    places, following = _fill([(-length, length, 0, 0, n) for length, n in histogram.items() if n], packs, size, 0, False)
    padding = sum(-room * count for room, _, count, _ in packs)
    apart, left = -(-padding // size), []
    taken = []
    for room, sequence, count, offset in sorted(packs):
        n = min(apart, count)
        apart -= n
        if n:
            taken.append((sequence, sequence + n))
        if count > n:
            left.append((room, sequence + n, count - n, offset))
    kept, items = [], []
    for p in places:
        at = p.sequence
        for first, last in sorted(taken):
            first, last = max(first, at), min(last, p.sequence + p.count)
            if first < last:
                skipped = at - p.sequence
                if first > at:
                    kept.append(p._replace(rank=p.rank + skipped, count=first - at, sequence=at))
                items.append((-p.length, p.source, p.start, p.rank + first - p.sequence, last - first))
                at = last
        if at < p.sequence + p.count:
            kept.append(p._replace(rank=p.rank + at - p.sequence, count=p.sequence + p.count - at, sequence=at))
    rest = -padding % size
    for power in range(size.bit_length()):
        if rest >> power & 1:
            left.append((-(1 << power), following, 1, 0))
            following += 1
    return kept + _fill(items, left, size, following, True)[0]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one a line as base64, and their ids."""
    with open(path, "rb") as file:
        return {b64decode(token): int(number) for token, number in map(bytes.split, file)}


def encoder(ranks: dict[bytes, int]):
    """A function from a text to its token ids; ``END_OF_TEXT`` in it gets the id after the last one."""
    import tiktoken

    encoding = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return partial(encoding.encode_to_numpy, allowed_special="all")


def _encoded(shared, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, sequences = encoder(shared.value), np.zeros(size, np.int64), 0
        for batch in slices(batches):
            tokens, rows = [], []
            for text in batch.column(1):
                ids = np.r_[encode(text.as_py() or ""), end_id].astype("<u4")
                whole, rest = divmod(len(ids), size)
                rows.append((len(ids), rest, seen[rest], sequences))
                tokens.append(ids.tobytes())
                seen[rest] += 1
                sequences += whole
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *map(pa.array, np.array(rows, np.int64).reshape(-1, 4).T),
                 pa.array(tokens, pa.binary())],
                names=["id", "part", "n_tokens", "rest", "rank", "first_whole", "tokens"])
    return run


def _placed(shared, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places = shared.value

        def found(source: np.ndarray, start: np.ndarray, rank: np.ndarray) -> np.ndarray:
            return places[np.searchsorted(keys, (source * size + start << 40) + rank, side="right") - 1]

        for batch in batches:
            part, n_tokens, rest, rank, first = (batch.column(k).to_numpy() for k in range(1, 6))
            whole = n_tokens // size
            row = np.repeat(np.arange(len(whole)), whole)
            number = np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)
            found_rows = [np.stack([row, number * size, np.full(len(row), size),
                                    (part[row] + 1 << 40) + first[row] + number, np.zeros(len(row), np.int64)], axis=1)]
            row, start = np.flatnonzero(rest), np.zeros((rest > 0).sum(), np.int64)
            while len(row):
                at = found(rest[row], start, rank[row])
                found_rows.append(np.stack([row, whole[row] * size + start, at[:, 4], at[:, 5] + rank[row] - at[:, 2], at[:, 6]],
                                           axis=1))
                start = start + at[:, 4]
                more = start < rest[row]
                row, start = row[more], start[more]
            pieces = np.concatenate(found_rows)
            pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]
            for at in range(0, len(pieces), 2048):
                row, start, length, sequence, offset = pieces[at:at + 2048].T
                tokens = [batch.column(6)[r].as_buffer()[4 * a:4 * (a + n)].to_pybytes() for r, a, n in
                          zip(row.tolist(), start.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *map(pa.array, (start, length, n_tokens[row], sequence, offset)),
                     pa.array(tokens, pa.binary())],
                    names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 1,
                   tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: ``(id, start, length, doc_tokens, sequence_id, offset, tokens)``.

    A document is its text's token ids and ``end_id``; a null text has only that.  Its
    tokens from ``start`` on, ``length`` of them, stand at ``offset`` in a sequence of
    ``size`` tokens; ``tokens`` holds them as little-endian 32-bit numbers.  Sequences
    are full, but for a few whose lengths are different powers of two (``size`` has to be one).  ``sequence_id`` is
    unique, not consecutive.  Rows are told apart by their place, so ids may be
    null or repeat, and repeated rows are packed each for itself.

    ``tokenizer`` is the rank file of a byte-level tokenizer, by default
    ``TOKENIZER_FILE`` in the folder that ``TOKENIZER_DIR`` names; "<|endoftext|>" in
    a text is the id after the last one.  The encoded
    documents are written to the shared folder, so that they are encoded once.
    """
    if size & size - 1:
        raise ValueError("the sequence length must be a power of two")
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.spark_partition_id().cast("bigint").alias("part"))
    id_type = texts.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "encoded")
    texts.mapInArrow(_encoded(ranks, size, end_id), f"id {id_type}, part bigint, n_tokens bigint, rest bigint, rank bigint, "
                     "first_whole bigint, tokens binary").write.parquet(path, compression="zstd")
    encoded = spark.read.parquet(path)

    counts = encoded.groupBy("part", "rest").agg(F.count("*").alias("n"))
    before = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "rest", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")).checkpoint()
    histogram = {r.rest: r.n for r in counts.where("rest > 0").groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    places = np.array(sorted(packed(histogram, size)), np.int64).reshape(-1, 7)  # by length, start and rank
    shared = spark.sparkContext.broadcast(((places[:, 0] * size + places[:, 1] << 40) + places[:, 2], places))
    ranked = encoded.join(broadcast_counted(counts.select("part", "rest", "earlier")), ["part", "rest"]).select(
        "id", "part", "n_tokens", "rest", (F.col("rank") + F.col("earlier")).alias("rank"), "first_whole", "tokens")
    return ranked.mapInArrow(_placed(shared, size), f"id {id_type}, start bigint, length bigint, doc_tokens bigint, "
                             "sequence_id bigint, offset bigint, tokens binary").withColumnRenamed("id", id_col)


def packed_documents(spark, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of the token ids of each."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
