"""Near copies: texts whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Equal texts are one node from the start.  Nodes that share a band of MinHash
values form candidate groups.  Within a group, pairs are compared a few MinHash
values at a time and dropped as soon as the posterior probability of reaching
the threshold falls below a tolerance; what is left is verified on the exact
sets.  Groups are cut into parts of bounded size, every pair of parts is one
task's work, and a task returns counts and one root per text, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.partition import broadcast_counted, free_name
from wardbook.llm.words import ngrams, slices, words
from wardbook.operators.graph import connected_components
from wardbook.session import checkpoint_dir

VALUES, BAND = 128, 4
STEPS = (16, 32, 64, VALUES)
PART_BYTES, PART_TEXTS = 4 << 20, 1000

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, VALUES, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 62, BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of each text, one row of ``VALUES`` per text; every text must have a gram."""
    if len(first) < 2:
        return np.zeros((0, VALUES), np.uint32)
    x = (grams >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(x * a + b, first[:-1]) for a, b in zip(_FACTORS, _SHIFTS)], axis=1)


def least_matches(n: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``n`` that leave a chance of ``tolerance`` for a similarity of ``threshold``.

    With a uniform prior, the posterior after m matches is Beta(m + 1, n - m + 1).
    """
    tail = 0.0
    for m in range(n + 1):
        tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        if tail >= tolerance:
            return m
    return n


def _banded(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, first = ngrams(words(batch.column(2)), size)
            full = np.diff(first) > 0
            bands = signatures(grams, np.r_[first[:-1][full], len(grams)]).astype(np.uint64)
            bands = (bands.reshape(-1, VALUES // BAND, BAND) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
            bands = (bands >> np.uint64(6) << np.uint64(6)) + np.arange(VALUES // BAND, dtype=np.uint64)
            offsets = np.r_[0, np.cumsum(full * (VALUES // BAND))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))],
                names=["id", "node", "grams", "bands"])
    return run


def similar_pairs(grams: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float,
                  tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts (one of ``left``, one of ``right``) that are similar; with equal sides, each pair once."""
    lengths = np.array([len(g) for g in grams])
    first = np.r_[0, np.cumsum(lengths)]
    flat = np.concatenate(grams)
    marks = signatures(flat, first)
    _, flat = np.unique(flat, return_inverse=True)
    within, least = left is right, {n: least_matches(n, threshold, tolerance) for n in STEPS}
    rest = np.concatenate([flat[first[j]:first[j + 1]] for j in right])
    rest_first = np.r_[0, np.cumsum(lengths[right])][:-1]
    seen = np.zeros(flat.max() + 1, np.int32)
    found_i, found_j = [], []
    for at, i in enumerate(left):
        others = np.arange(at + 1 if within else 0, len(right))
        same, done = np.zeros(len(others), np.int64), 0
        for n in STEPS:
            same += (marks[right[others], done:n] == marks[i, done:n]).sum(axis=1)
            alive = same >= least[n]
            others, same, done = others[alive], same[alive], n
        if not len(others):
            continue
        seen[flat[first[i]:first[i + 1]]] = 1
        if len(others) > len(right) // 8:
            shared = np.add.reduceat(seen[rest], rest_first)[others]
        else:
            shared = np.array([seen[flat[first[j]:first[j + 1]]].sum() for j in right[others]])
        seen[flat[first[i]:first[i + 1]]] = 0
        hit = shared >= threshold * (lengths[i] + lengths[right[others]] - shared) - 1e-9
        found_j.append(right[others[hit]])
        found_i.append(np.full(int(hit.sum()), i))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_i]), np.concatenate([none, *found_j])


def _compared(size: int, threshold: float, tolerance: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        nodes, at = np.unique(table["node"].to_numpy(), return_index=True)  # repeated rows count once
        part = table["part"].to_numpy()[at]
        grams = []
        texts = table["text"].take(pa.array(at)).combine_chunks()
        for batch in slices(iter([pa.record_batch([texts], names=["text"])])):
            found, first = ngrams(words(batch.column(0)), size)
            grams += [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:])]
        left = np.flatnonzero(part == low)
        right = left if low == high else np.flatnonzero(part == high)
        if not len(left) or not len(right):
            return pa.table({"node": pa.array([], pa.int64()), "root": pa.array([], pa.int64()),
                             "links": pa.array([], pa.int64())})
        i, j = similar_pairs(grams, left, right, threshold, tolerance)
        links = np.bincount(i, minlength=len(nodes)) + np.bincount(j, minlength=len(nodes))
        root, before = np.arange(len(nodes)), None
        while before is None or (before != root).any():
            before = root.copy()
            lower = np.minimum(root[i], root[j])
            np.minimum.at(root, i, lower)
            np.minimum.at(root, j, lower)
            root = root[root]
        keep = links > 0
        return pa.table({"node": nodes[keep], "root": nodes[root][keep], "links": links[keep].astype(np.int64)})
    return run


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                      threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per document: ``(id, class_id, links, copies)``.

    Documents are in one class when a chain of similar texts joins them;
    ``class_id`` is the smallest id in it.  ``links`` counts the different texts
    similar to the document's own, ``copies`` the documents with exactly its text.
    A text of fewer words than ``size`` has one gram of all its words.  A null,
    empty or wordless text is similar only to equal texts, and null and empty
    texts stay alone.  Repeated rows are copies of each other.  Texts are
    recognised by a 64-bit hash.
    """
    return _classes(docs, id_col, text_col, size, threshold, tolerance).select(
        F.col("id").alias(id_col), "class_id", "links", "copies")


def _classes(docs: DataFrame, id_col: str, text_col: str, size: int = 5, threshold: float = 0.8,
             tolerance: float = 1e-6) -> DataFrame:
    """The classes with each document's text hash, ``node``, and ``component``, which is null for null and empty texts."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("node"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    banded = (texts.where("text != ''")
              .mapInArrow(_banded(size), f"id {id_type}, node bigint, grams bigint, bands array<bigint>")
              .checkpoint())
    nodes = banded.groupBy("node").agg(F.min("id").alias("lowest"), F.count("*").alias("copies"),
                                       F.max("grams").alias("grams"))
    buckets = banded.select("node", F.explode("bands").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b"))
              .where("a < b").select("bucket"))
    groups = connected_components(buckets.join(shared, "bucket"), "node", "bucket")

    placed = groups.join(nodes, "node")
    parts = placed.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("grams") * 8 / PART_BYTES), F.ceil(F.count("*") / PART_TEXTS)).cast("int").alias("parts"))
    placed = (placed.join(parts, "component")
              .select("node", "lowest", "component", "parts",
                      F.pmod(F.xxhash64("node", F.lit("part")), "parts").cast("int").alias("part"))
              .checkpoint())
    pairs = (texts.join(broadcast_counted(placed), ["node"]).where("id <=> lowest")
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("node", "text", "part", "component", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))
    compared = (pairs.groupBy("component", "low", "high")
                .applyInArrow(_compared(size, threshold, tolerance), "node bigint, root bigint, links bigint")
                .checkpoint())
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    linked = connected_components(compared, "node", "root").join(links, "node")

    classes = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = classes.groupBy("component").agg(F.min("lowest").alias("class_id"))
    classes = classes.join(lowest, "component").select(
        "node", "component", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "copies")
    alone = texts.where("text = ''").select(
        "id", "node", F.lit(None).cast("bigint").alias("component"), F.col("id").alias("class_id"),
        F.lit(0).cast("bigint").alias("links"), F.lit(1).cast("bigint").alias("copies"))
    return (banded.select("id", "node").join(classes, "node")
            .select("id", "node", "component", "class_id", "links", "copies").unionByName(alone))


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-copy class, a document of the smallest id in it.

    Ids need not be unique: different texts under one id are different documents.
    A document without an id stays when its class has no id, one row a class.
    Null and empty texts are alone in their class; repeated rows of them count
    once where they have an id.
    """
    nameless = F.col(id_col).isNull() & (F.coalesce(F.col(text_col).cast("string"), F.lit("")) == "")
    classes = _classes(docs, id_col, text_col).where("id <=> class_id and (id is not null or component is not null)")
    alone = F.col("component").isNull()
    kept = (classes.groupBy("component", F.when(alone, F.col("id")).alias("_own"), F.when(alone, F.col("node")).alias("_empty"))
            .agg(F.min("id").alias("_kept"), F.min("node").alias("_text"), F.count("*").alias("_rows"))
            .select("_kept", "_text", "_rows").checkpoint())
    own, other, text = (free_name(docs, name) for name in ("_hash", "_kept", "_text"))
    rest = docs.where(~nameless).withColumn(own, F.xxhash64(F.col(text_col)))
    found = rest.join(kept.select(F.col("_kept").alias(other), F.col("_text").alias(text)),
                      F.col(id_col).eqNullSafe(F.col(other)) & (F.col(own) == F.col(text)), "left_semi")
    if kept.where("_rows > 1").limit(1).count():
        found = found.dropDuplicates([id_col, own])
    return found.drop(own).unionByName(docs.where(nameless))


def near_copies(spark, base_dir: str) -> DataFrame:
    """Near-copy classes of all documents."""
    return near_copy_classes(spark.read.parquet(f"{base_dir}/documents.parquet"))
