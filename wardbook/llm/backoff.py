"""Stupid-backoff language-model scores of every document against all the others.

The corpus is cut into groups of documents.  Each group counts its own n-grams
and sends every distinct one once, split over hash buckets; a bucket adds up the
counts of all groups and answers each group with the totals of what it asked
for.  A frequent n-gram is thus one entry per group, however often it occurs.
Each document is scored with the totals less its own counts, so that it does
not vouch for itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.partition import pieces
from wardbook.llm.words import Words, mix, words

ALPHA = 0.4
KEY_BYTES = 7


def _planes(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of sorted or small integers, byte by byte, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _values(planes: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(planes) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(planes, np.uint8).reshape(size, -1).T
    return out.view("<u8").ravel()


def ending_grams(found: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length 1 to ``order``: the n-gram that ends at each word, and whether the text has one there.

    N-grams are ``KEY_BYTES`` long keys; 0 stands for the empty n-gram, of which each word counts one.
    """
    hashes, first = found
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    grams, out = hashes, []
    for n in range(1, order + 1):
        if n > 1:
            grams = mix(np.r_[np.uint64(0), grams[:-1]] * np.uint64(3) + hashes)
        out.append((np.maximum(grams >> np.uint64(64 - 8 * KEY_BYTES), np.uint64(1)), place >= n - 1))
    return out


def _counted(order: int, buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        found = words(table["text"].combine_chunks())
        keys = [np.zeros(len(found.hashes), np.uint64)]
        keys += [grams[there] for grams, there in ending_grams(found, order)]
        grams, counts = np.unique(np.concatenate(keys), return_counts=True)
        bounds = [(b << 8 * KEY_BYTES) // buckets for b in range(1, buckets)]
        cuts = np.r_[0, np.searchsorted(grams, np.array(bounds, np.uint64)), len(grams)]
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "piece": pa.array([key[0].as_py()] * len(full), pa.int32()), "bucket": pa.array(full, pa.int32()),
            "grams": pa.array([_planes(grams[cuts[b]:cuts[b + 1]], KEY_BYTES) for b in full], pa.binary()),
            "counts": pa.array([_planes(counts[cuts[b]:cuts[b + 1]], 4) for b in full], pa.binary())})
    return run


def _totalled(table: pa.Table) -> pa.Table:
    grams = [_values(x.as_py(), KEY_BYTES) for x in table["grams"]]
    counts = np.concatenate([_values(x.as_py(), 4) for x in table["counts"]])
    _, entry = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(entry, weights=counts).astype(np.int64)[entry]
    cuts = np.cumsum([0, *map(len, grams)])
    return pa.table({"piece": table["piece"], "bucket": table["bucket"],
                     "totals": pa.array([_planes(totals[a:b], 8) for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _scored(order: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = words(texts["text"].combine_chunks())
        lengths = np.diff(found.first)
        score = np.zeros(len(found.hashes))
        if len(score):
            text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
            # the n-grams of a piece take many times its size, so each array goes as soon as it has served
            by_length = ending_grams(found, order)
            keys = np.concatenate([grams[there] for grams, there in by_length])
            by_length = [there for _, there in by_length]
            texts_of = np.concatenate([text[there] for there in by_length])
            sorting = np.argsort(keys, kind="stable").astype(np.int32)  # texts stay in order within each n-gram
            keys, texts_of = keys[sorting], texts_of[sorting]
            new = np.r_[True, keys[1:] != keys[:-1]]
            del keys
            run = np.flatnonzero(new | np.r_[True, texts_of[1:] != texts_of[:-1]])
            del texts_of
            own = np.diff(np.r_[run, len(new)])
            gram = np.cumsum(new, dtype=np.int32)[run]  # 0 is the empty n-gram
            del new, run
            totals = np.concatenate([_values(x.as_py(), 8) for x in answers.sort_by("bucket")["totals"]]).astype(np.int64)
            elsewhere = np.empty(len(sorting), np.int64)
            elsewhere[sorting] = np.repeat(totals[gram] - own, own)
            del sorting, gram, own
            others = totals[0] - lengths[text]
            context = others  # how often the words before occur in other documents
            score = -np.log10(np.maximum(others, 1))
            at = 0
            for there in by_length:
                count = np.zeros(len(score), np.int64)
                count[there] = elsewhere[at:at + there.sum()]
                at += there.sum()
                seen = count > 0
                score[there & ~seen] += np.log10(ALPHA)
                score[seen] = np.log10(count[seen] / context[seen])
                context = np.r_[0, count[:-1]]
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), score, len(lengths))
        mean = np.divide(sums, lengths, out=np.zeros(len(sums)), where=lengths > 0)
        return pa.table({"id": texts["id"], "n_words": lengths, "log10_score": sums,
                         "mean_log10_score": pa.array(mean, mask=lengths == 0)})
    return run


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3) -> DataFrame:
    """One row per document: ``(id, n_words, log10_score, mean_log10_score)``.

    A word after the ``order - 1`` words before it scores the share of their
    occurrences in other documents that it follows; where there is none, the
    score of the next shorter context times 0.4 for each step.  A word that no
    other document has counts as seen once.  Texts without words, null among
    them, score 0 with a null mean.  Repeated rows are separate documents.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n = pieces(texts)
    texts = texts.withColumn("piece", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int"))
    asked = texts.groupBy("piece").applyInArrow(
        _counted(order, n), "piece int, bucket int, grams binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(_totalled, "piece int, bucket int, totals binary")
    id_type = texts.schema["id"].dataType.simpleString()
    scored = texts.groupBy("piece").cogroup(answers.groupBy("piece")).applyInArrow(
        _scored(order), f"id {id_type}, n_words bigint, log10_score double, mean_log10_score double")
    return scored.withColumnRenamed("id", id_col)


def language_model_scores(spark, base_dir: str) -> DataFrame:
    """Trigram stupid-backoff scores of all documents."""
    return backoff_scores(spark.read.parquet(f"{base_dir}/documents.parquet"))
