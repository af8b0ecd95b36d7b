"""Benchmark passages in training documents, found through a positional inverted index.

``positional_index`` turns the documents, a few megabytes at a time, into
postings: for every term the sorted places where it occurs.  ``search`` looks up
every window of every benchmark item, starting from its rarest term, and keeps
the places at which the postings of all its other terms, shifted by their offset
in the window, meet.  The index never leaves the partition of its documents; only
the benchmark's windows travel, in broadcasts of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.partition import broadcast_counted, free_name
from wardbook.llm.words import slices, words
from wardbook.session import checkpoint_dir, scratch_path

BLOCK_BYTES = 4 << 20
MATCHES = pa.list_(pa.struct([("text", pa.int32()), ("item", pa.string())]))


class Phrases(NamedTuple):
    """Different windows of benchmark items: their terms by number, and the items that hold each."""

    terms: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrases(names: list[str], texts: list[str], size: int) -> Phrases:
    """All windows of ``size`` consecutive words; an item of fewer words, but not none, is one window."""
    hashes, first = words(pa.array(texts, pa.string()))
    terms, number = np.unique(hashes, return_inverse=True)
    holders = defaultdict(set)
    for name, a, b in zip(names, first, first[1:]):
        for at in range(a, max(b - size + 1, min(a + 1, b))):
            holders[tuple(number[at:min(at + size, b)])].add(name)
    windows = np.full((len(holders), size), -1)
    for row, window in enumerate(holders):
        windows[row, :len(window)] = window
    return Phrases(terms, windows, (windows >= 0).sum(axis=1), [sorted(x) for x in holders.values()])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = words(batch.column(1))
        places = np.argsort(found.hashes, kind="stable").astype(np.int32)
        ordered = found.hashes[places]
        new = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)
        none = pa.array([b""], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
             pa.array([found.first.tolist()], pa.list_(pa.int64())),
             *(pa.array([x.tobytes()], pa.binary()) for x in (ordered[new], new, places)), none,
             pa.array([[]], MATCHES), pa.array([[]], MATCHES)],
            names=["ids", "first", "terms", "starts", "places", "hit", "exact", "near"])


def index_schema(id_type: str) -> str:
    return (f"ids array<{id_type}>, first array<bigint>, terms binary, starts binary, places binary, hit binary, "
            "exact array<struct<text: int, item: string>>, near array<struct<text: int, item: string>>")


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of all words of ``docs``: one row for each few megabytes of text.

    ``terms`` are word hashes, ``places`` the word positions of each in turn and
    ``starts`` where a term's places begin; ``first`` tells where each document's
    words begin.  ``hit``, ``exact`` and ``near`` are filled by ``search``.  The
    table can be written and searched again later.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_indexed, index_schema(texts.schema["id"].dataType.simpleString()))


def matches(terms: np.ndarray, starts: np.ndarray, places: np.ndarray, first: np.ndarray, wanted: Phrases,
            slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows found: their number, text and first word's place, and whether every word stands exactly in its place.

    With ``slop``, each word may stand up to that many words off its place, within the same text.
    """
    nothing = *np.zeros((3, 0), np.int64), np.zeros(0, bool)
    if not len(terms) or not len(wanted.terms):
        return nothing
    row = np.minimum(np.searchsorted(terms, wanted.terms), len(terms) - 1)
    there = terms[row] == wanted.terms
    ends = np.r_[starts[1:], len(places)]
    found = np.where(there, ends[row] - starts[row], 0)
    span = len(places) + 1
    chosen = np.flatnonzero(there)
    sizes = found[chosen]
    at = np.repeat(starts[row[chosen]] - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    postings = np.repeat(chosen, sizes) * span + places[at]
    begin = np.searchsorted(postings, np.arange(len(wanted.terms)) * span)

    rarity = np.where(wanted.windows >= 0, found[wanted.windows], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    whole = np.flatnonzero(rarity.min(axis=1) > 0)
    anchor = wanted.windows[whole, order[whole, 0]]
    window = np.repeat(whole, found[anchor])
    at = np.repeat(begin[anchor] - np.r_[0, np.cumsum(found[anchor])[:-1]], found[anchor]) + np.arange(len(window))
    rarest = postings[at] % span
    text = np.searchsorted(first, rarest, side="right")
    off = np.repeat(np.arange(-slop, slop + 1), len(window))  # the rarest word may itself be off its place
    window, rarest, text = (np.tile(x, 2 * slop + 1) for x in (window, rarest, text))
    start, low, high, exact = rarest - order[window, 0] - off, first[text - 1], first[np.minimum(text, len(first) - 1)], off == 0
    for k in range(1, wanted.windows.shape[1]):
        offset = order[window, k]
        term, place = wanted.windows[window, offset], start + offset
        least, most = np.maximum(place - slop, low), np.minimum(place + slop, high - 1)
        nearest = postings[np.minimum(np.searchsorted(postings, term * span + least), len(postings) - 1)] - term * span
        keep = ((nearest >= least) & (nearest <= most)) | (term < 0)
        if slop:
            precise = postings[np.minimum(np.searchsorted(postings, term * span + place), len(postings) - 1)] == term * span + place
            exact &= (precise & (place >= low) & (place < high)) | (term < 0)
        window, text, start, low, high, exact = (x[keep] for x in (window, text, start, low, high, exact))
    return window, text - 1, start, exact


def _searched(block, slop: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Phrases(*block.value)
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                terms, starts, places = (np.frombuffer(part.column(k)[0].as_py(), t)
                                         for k, t in ((2, np.uint64), (3, np.int64), (4, np.int32)))
                first = part.column(1).flatten().to_numpy()
                window, text, start, exact = matches(terms, starts, places, first, wanted, slop)
                cover = np.zeros(len(places) + 1, np.int32)
                np.add.at(cover, start[exact], 1)
                np.add.at(cover, (start + wanted.lengths[window])[exact], -1)
                hit = np.cumsum(cover)[:-1] > 0
                if before := part.column(5)[0].as_py():
                    hit |= np.unpackbits(np.frombuffer(before, np.uint8), count=len(hit)).astype(bool)
                lists = []
                for column, chosen in ((6, exact), (7, ~exact)):
                    pairs = {(m["text"], m["item"]) for m in part.column(column)[0].as_py()}
                    pairs |= {(t, i) for t, w in zip(text[chosen].tolist(), window[chosen].tolist())
                              for i in wanted.items[w]}
                    lists.append(sorted(pairs))
                if not last:
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:5], pa.array([np.packbits(hit).tobytes()], pa.binary()),
                         *(pa.array([[{"text": t, "item": i} for t, i in x]], MATCHES) for x in lists)], names=batch.schema.names)
                    continue
                sums = np.r_[0, np.cumsum(hit)]
                offsets = [np.searchsorted([t for t, _ in x], np.arange(len(first))).astype(np.int32) for x in lists]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).flatten(), pa.array(np.diff(first)), pa.array(sums[first[1:]] - sums[first[:-1]]),
                     *(pa.ListArray.from_arrays(o, pa.array([i for _, i in x], pa.string()))
                       for o, x in zip(offsets, lists))], names=["id", "n_words", "n_hit", "exact", "near"])
    return run


def search(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", size: int = 10,
           slop: int = 0) -> DataFrame:
    """One row per indexed document: ``(id, n_words, n_hit, exact, near)``.

    ``n_hit`` counts the words inside any exact occurrence of a window of
    ``size`` item words; ``exact`` names the items that such windows come from, and
    ``near`` those found only with words up to ``slop`` places off.  A null
    document has no words and is not hit.  Items without an id or words find nothing; rows of one item id count together.
    The benchmark is read in blocks of about ``BLOCK_BYTES`` of text, each sent
    to the tasks in turn.
    """
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    items = items.where("item is not null and text is not null")
    blocks = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).distinct().collect()
        wanted = index.sparkSession.sparkContext.broadcast(
            tuple(phrases([r.item for r in block], [r.text for r in block], size)))
        last = number == blocks - 1
        index = index.mapInArrow(
            _searched(wanted, slop, last),
            f"id {id_type}, n_words bigint, n_hit bigint, exact array<string>, near array<string>"
            if last else index_schema(id_type))
    return index.withColumn("near", F.array_except("near", "exact"))


def contaminated_documents(spark, base_dir: str) -> DataFrame:
    """How far the windows of ten benchmark words cover each document, and which items they come from."""
    docs, items = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    postings = scratch_path(spark, "postings")
    # an index row is megabytes long, so the writer looks at its buffer after each
    positional_index(docs).write.option("parquet.block.size.row.check.min", 1).parquet(postings)
    found = search(spark.read.parquet(postings), items, slop=2)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("exact").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("exact"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near").cast("bigint").alias("n_near_items"))


def clean_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any exact benchmark window; rows are told apart by id and text."""
    checkpoint_dir(docs.sparkSession)
    key = F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))
    found = search(positional_index(docs.select(key.alias("key"), F.col(text_col)), "key", text_col), items)
    name = free_name(docs, "_hit")
    hit = found.where("n_hit > 0").select(F.col("id").alias(name)).distinct().checkpoint()
    return docs.join(broadcast_counted(hit), key == F.col(name), "left_anti")
