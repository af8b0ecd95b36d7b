"""Stretches of a text in which the same words come again and again, and the text with each said once.

A run is a stretch of words that repeats with some period at least twice and can't be made longer.  Runs are
found through suffix trees of the words and of their reversal: the longest Lyndon words that start at each word, for
the order of the alphabet and for its inverse, hold the root of every run, and constant-time
longest common extensions carry each root on in both directions.  Only parts of a text that could hold
a run, because their word sequences occur twice in it, get trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.words import mix, slices

LEAST_WORDS = 12


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers from 1 on, closed by a 0.

    A node is the place ``starts[node]`` to ``ends[node]`` of the label on the edge to it; ``edges`` maps
    ``parent * width + first number`` to a node.
    """

    def __init__(self, codes: list[int]):
        s = [*codes, 0]
        width, total = max(s) + 1, len(s)
        starts, ends, links, edges = [0], [0], [0], {}
        node = edge = length = pending = 0
        for i, code in enumerate(s):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                key = node * width + s[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    ends.append(total)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    first = starts[below]
                    long = ends[below] - first
                    if length >= long:
                        node = below
                        edge += long
                        length -= long
                        continue
                    if s[first + length] == code:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    split = len(starts)
                    edges[key] = split
                    starts += (first, i)
                    ends += (first + length, total)
                    links += (0, 0)
                    starts[below] = first + length
                    edges[split * width + code] = split + 1
                    edges[split * width + s[first + length]] = below
                    if unlinked:
                        links[unlinked] = split
                    unlinked = split
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        self.width, self.total = width, total
        self.starts, self.ends = starts, ends
        keys = np.fromiter(edges, np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        self.parents, self.symbols, self.children = keys // width, keys % width, children

    def tour(self, inverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and how long a beginning each shares with the one before.

        These are the leaves of an Euler tour, and between them the depth of its highest node, which is
        their lowest common ancestor.  ``inverse`` turns the order of numbers round, but not that of an end before all others.
        """
        symbols = np.where(self.symbols > 0, self.width - self.symbols, 0) if inverse else self.symbols
        order = np.lexsort((-symbols, self.parents))  # the first child comes last, and off the stack first
        children = self.children[order].tolist()
        cuts = np.searchsorted(self.parents[order], np.arange(len(self.starts) + 1)).tolist()
        starts, ends, total = self.starts, self.ends, self.total
        suffixes, shared, low = [], [], 0
        stack = [(child, 0) for child in children[cuts[0]:cuts[1]]]
        while stack:
            node, depth = stack.pop()
            if depth < low:
                low = depth
            if ends[node] == total and cuts[node] == cuts[node + 1]:
                suffixes.append(starts[node] - depth)
                shared.append(low)
                low = total
            else:
                depth += ends[node] - starts[node]
                stack += [(child, depth) for child in children[cuts[node]:cuts[node + 1]]]
        return np.array(suffixes), np.array(shared)


class Extensions:
    """How far the texts from two places on are equal, in constant time, from the tour of a suffix tree."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [shared]
        while 2 << len(self.least) - 1 <= len(shared):
            row, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(row[:-step], row[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different places; the end of the text shares nothing with any other."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][first[at]], self.least[k][last[at] - (1 << int(k))])
        return out


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each suffix the next one behind it that is smaller, up to which its longest Lyndon word reaches."""
    end = len(rank) - 1  # the empty suffix, which is smaller than all
    following = [end] * end
    for i in range(end - 1, -1, -1):
        j, own = i + 1, rank[i]
        while rank[j] > own:
            j = following[j]
        following[i] = j
    return np.array(following, np.int64)


def runs(codes: list[int]) -> np.ndarray:
    """All runs of a list of numbers from 1 on, as rows ``(start, length, period)`` by start, then period."""
    n = len(codes)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(codes)
    ahead = Extensions(*tree.tour())
    behind = Extensions(*SuffixTree(codes[::-1]).tour())
    inverse = np.empty(n + 1, np.int64)
    inverse[tree.tour(inverse=True)[0]] = np.arange(n + 1)
    found = []
    for rank in (ahead.rank, inverse):
        i, j = np.arange(n), next_smaller(rank.tolist())
        before = behind(n - i, n - j)  # place n - i of the reversal is the number before i
        start = i - before
        length = j + ahead(i, j) - start
        found.append(np.stack([start, length, j - i], axis=1)[length >= 2 * (j - i)])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def possible_stretches(hashes: np.ndarray, first: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches, in order, that hold all runs of ``least`` words or more of all texts; text ``i`` starts at ``first[i]``.

    In such a run each word is in a sequence of half as many words that occurs again in the run.
    """
    size = (least + 1) // 2
    if len(hashes) < size:
        return []
    grams = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        grams = mix(grams + hashes[k:len(hashes) - size + 1 + k])
    text = np.searchsorted(first, np.arange(len(grams)), side="right")
    inside = np.arange(len(grams)) + size <= np.r_[first, len(hashes)][text]
    grams = mix(grams + text.astype(np.uint64))
    grams[~inside] = np.arange(len(grams), dtype=np.uint64)[~inside]
    ordered = np.sort(grams)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return []
    at = np.flatnonzero(inside & (twice[np.minimum(np.searchsorted(twice, grams), len(twice) - 1)] == grams))
    new = np.flatnonzero(np.r_[True, (at[1:] > at[:-1] + size) | (text[at[1:]] != text[at[:-1]])])
    return [(a, b + size) for a, b in zip(at[new].tolist(), at[np.r_[new[1:], len(at)] - 1].tolist()) if b + size - a >= least]


def _searched(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in slices(batches, most_bytes=2 << 20):
            texts = [(t.as_py() or "").encode().split() for t in batch.column(1)]
            first = np.cumsum([0, *map(len, texts)])
            words = [w for words in texts for w in words]
            hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
            found: dict[int, list[np.ndarray]] = {}
            dropped = np.zeros(len(words) + 1, np.int64)
            for a, b in possible_stretches(hashes, first[:-1], least):
                numbers: dict[bytes, int] = {}
                own = runs([numbers.setdefault(w, len(numbers) + 1) for w in words[a:b]])
                own = own[own[:, 1] >= least]
                np.add.at(dropped, a + own[:, 0] + own[:, 2], 1)
                np.add.at(dropped, a + own[:, 0] + own[:, 1], -1)
                text = int(np.searchsorted(first, a, side="right")) - 1
                found.setdefault(text, []).append(own + [a - first[text], 0, 0])
            gone = np.cumsum(dropped)[:-1] > 0
            lists, kept = [], []
            for i, own in enumerate(texts):
                rows = np.concatenate(found[i]).tolist() if i in found else []
                lists.append([{"start": s, "length": n, "period": p} for s, n, p in rows])
                if rows:
                    own = [w for w, out in zip(own, gone[first[i]:first[i + 1]].tolist()) if not out]
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, kind), pa.array(kept, pa.string())],
                                             names=["id", "runs", "text"])
    return run


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``(id, runs, text)``.

    Words are what ASCII white space separates.  ``runs`` has the runs of ``least`` words or more by
    start, then period, all counted in words from 0.  ``text`` has the words, joined by
    single blanks, without those that a run repeats after its first period.
    A null or empty text has no runs and an empty ``text``.  Repeated rows get equal results.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_searched(least), f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                            "text string").withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.expr("longest.length * 1000 div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
