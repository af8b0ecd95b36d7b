"""Spelling variants: words that differ by one letter, and the common form that a rare one stands for.

A word's letters are counted by groups, and its counts, one after the other, are a path in a trie.  One letter
more, less or other changes at most one count up and one down, so a depth-first search with a budget of one
surplus and one deficit meets all words near to a word; what stands at the leaves is compared letter by letter.
Subtrees are searched apart, each with all words whose path can reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import checkpoint_dir

#: Letters by group; all others are in one more.
GROUPS = "e", "t", "a", "n", "i", "o", "s", "r", "h", "l", "d", "u", "cm", "fpg", "wybv"
LEVELS = len(GROUPS) + 1
LEAST_LETTERS = 7
SUBTREE_WORDS = 20_000
CHUNK = 1 << 18
WIDTH = 48

_GROUP_OF = np.full(256, LEVELS - 1, np.uint8)
for _k, _letters in enumerate(GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _k


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the length of each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.array([len(w) for w in words], np.int64)


def letter_counts(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many letters of each group each word has."""
    group = np.where(codes < 256, _GROUP_OF[np.minimum(codes, 255)], LEVELS - 1)
    word = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(word * LEVELS + group, minlength=len(lengths) * LEVELS).reshape(-1, LEVELS)


class Words:
    """Words in the order of their letter counts, with the trie of the counts.

    Level ``k`` has a node for each different beginning of ``k + 1`` counts: ``keys[k]`` holds parent and count
    together, in order, and ``below[k]`` where the children of each node of the level above begin.
    """

    def __init__(self, words: list[str], n: np.ndarray, base: int):
        codes, lengths = letters(words)
        counts = letter_counts(codes, lengths)
        order = np.lexsort(counts.T[::-1])
        counts, self.n, self.lengths = counts[order], n[order], lengths[order]
        self.words = [words[i] for i in order]
        new = np.logical_or.accumulate(np.r_[np.ones((1, LEVELS), bool), counts[1:] != counts[:-1]], axis=1)
        parent, above = np.zeros(len(words), np.int64), 1
        self.keys, self.below = [], []
        for level in range(LEVELS):
            first = np.flatnonzero(new[:, level])
            self.keys.append(parent[first] * base + counts[first, level])
            self.below.append(np.searchsorted(parent[first], np.arange(above + 1)))
            parent, above = np.cumsum(new[:, level]) - 1, len(first)
        self.leaves = np.r_[first, len(words)]
        starts = (np.cumsum(lengths) - lengths)[order]
        place = np.arange(WIDTH)
        self.codes = codes[np.minimum(starts[:, None] + place, len(codes) - 1)] * (place < self.lengths[:, None])
        ends = codes[np.minimum(starts[:, None] + self.lengths[:, None] - 1 - np.arange(3), len(codes) - 1)].astype(np.uint64)
        shift = np.array([0, 21, 42], np.uint64)
        self.head = (self.codes[:, :3].astype(np.uint64) << shift).sum(axis=1)
        self.tail = (ends << shift).sum(axis=1)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one word becomes the other when one letter is put in, taken out or replaced."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _verified(own: Words, others: Words, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that are one letter apart; of seven letters or more, the first or the last three are then equal."""
    maybe = (own.head[i] == others.head[j]) | (own.tail[i] == others.tail[j])
    i, j = i[maybe], j[maybe]
    more = own.lengths[i] - others.lengths[j]
    long = np.maximum(own.lengths[i], others.lengths[j]) > WIDTH
    a, b = own.codes[i], others.codes[j]
    good = (more == 0) & ((a != b).sum(axis=1) == 1)
    for sign, x, y in ((1, a, b), (-1, b, a)):  # x is the longer word
        at = np.flatnonzero(more == sign)
        differ, shifted = x[at] != y[at], x[at, 1:] != y[at, :-1]
        first = differ.argmax(axis=1)
        last = np.where(shifted.any(axis=1), shifted.shape[1] - 1 - shifted[:, ::-1].argmax(axis=1), -1)
        good[at] = last < first
    for k in np.flatnonzero(long):
        good[k] = one_letter_apart(own.words[i[k]], others.words[j[k]])
    return i[good], j[good]


def near_pairs(own: Words, others: Words, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word of ``own`` and one of ``others`` that are one letter apart.

    The tries are searched together, depth first, some thousand pairs of nodes at a time.
    """
    root = np.zeros(1, np.int64)
    stack, found = [(0, root, root, root, root)], []
    while stack:
        level, x, y, more, less = stack.pop()
        if len(x) > CHUNK:
            stack += [(level, *(v[at:at + CHUNK] for v in (x, y, more, less))) for at in range(0, len(x), CHUNK)]
            continue
        if level == LEVELS:
            sizes = (own.leaves[x + 1] - own.leaves[x]) * (others.leaves[y + 1] - others.leaves[y])
            cuts = np.searchsorted(np.cumsum(sizes), np.arange(CHUNK, sizes.sum() + CHUNK, CHUNK), side="right")
            for a, b in zip([0, *cuts], [*cuts, len(x)]):
                if a < b:
                    size, wide = sizes[a:b], others.leaves[y[a:b] + 1] - others.leaves[y[a:b]]
                    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    wide = np.repeat(wide, size)
                    found.append(_verified(own, others, np.repeat(own.leaves[x[a:b]], size) + at // wide,
                                           np.repeat(others.leaves[y[a:b]], size) + at % wide))
            continue
        first, sizes = own.below[level][x], own.below[level][x + 1] - own.below[level][x]
        child = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        y, more, less = (np.repeat(v, sizes) for v in (y, more, less))
        wanted, keys = y * base + own.keys[level][child] % base, others.keys[level]
        parts = []
        for step in (-1, 0, 1):
            able = np.flatnonzero((more < 1) if step > 0 else (less < 1) if step < 0 else np.ones(len(y), bool))
            able = able[own.keys[level][child[able]] % base + step >= 0]
            at = np.minimum(np.searchsorted(keys, wanted[able] + step), len(keys) - 1)
            there = keys[at] == wanted[able] + step
            able, at = able[there], at[there]
            parts.append((child[able], at, more[able] + (step > 0), less[able] + (step < 0)))
        x, y, more, less = (np.concatenate(v) for v in zip(*parts))
        if len(x):
            stack.append((level + 1, x, y, more, less))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *(i for i, _ in found)]), np.concatenate([none, *(j for _, j in found)])


def _subtree_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.minimum(letter_counts(*letters(batch.column(0).to_pylist())), 15)
        for levels in range(1, LEVELS):
            path, n = np.unique(counts[:, :levels] @ (1 << 4 * np.arange(levels)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([levels] * len(path), pa.int32()), pa.array(path), pa.array(n)],
                                             names=["levels", "path", "n"])


def _sent(levels: int):
    """Send each word to its own subtree, below the first ``levels`` counts, and as a guest to all that it can reach."""
    steps = np.array([s for s in product((0, 1, -1), repeat=levels) if s.count(1) < 2 and s.count(-1) < 2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.minimum(letter_counts(*letters(batch.column(0).to_pylist())), 15)[:, :levels]
            for number, step in enumerate(steps):
                reached = counts + step
                at = np.flatnonzero((reached.min(axis=1) >= 0) & (reached.max(axis=1) <= 15))
                path = reached[at] @ (1 << 4 * np.arange(levels))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(path), pa.array([number == 0] * len(at)), *(c.take(pa.array(at)) for c in batch.columns)],
                    names=["path", "own", "word", "n"])
    return run


def _searched(ratio: int):
    def run(table: pa.Table) -> pa.Table:
        words, n = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
        home = np.flatnonzero(table["own"].to_numpy())
        base = int(max(map(len, words))) + 3
        if not len(home):
            return pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64()), "form": pa.array([], pa.string()),
                             "n_near": pa.array([], pa.int64()), "form_n": pa.array([], pa.int64())})
        own, others = Words(words[home].tolist(), n[home], base), Words(words.tolist(), n, base)
        i, j = near_pairs(own, others, base)
        near = np.bincount(i, minlength=len(home))
        best, place = np.unique(j, return_inverse=True)
        rank = np.empty(len(best), np.int64)
        rank[sorted(range(len(best)), key=lambda k: (-others.n[best[k]], others.words[best[k]]))] = np.arange(len(best))
        order = np.lexsort((rank[place], i))
        i, j = i[order], j[order]
        first = np.flatnonzero(np.r_[True, i[1:] != i[:-1]][:len(i)])
        first = first[others.n[j[first]] >= ratio * own.n[i[first]]]
        forms, counts = [None] * len(home), [None] * len(home)
        for a, b in zip(i[first].tolist(), j[first].tolist()):
            forms[a], counts[a] = others.words[b], int(others.n[b])
        return pa.table({"word": pa.array(own.words, pa.string()), "n": own.n, "form": pa.array(forms, pa.string()),
                         "n_near": near, "form_n": pa.array(counts, pa.int64())})
    return run


def word_counts(docs: DataFrame, text_col: str = "text", least: int = LEAST_LETTERS, least_n: int = 2) -> DataFrame:
    """``(word, n)``: runs of ``least`` Latin letters or more, with A-Z lowered, that occur ``least_n`` times or more."""
    lowered = F.translate(F.col(text_col).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(lowered, F.lit(f"([a-zÀ-ÿ]{{{least},}})"), F.lit(1))
    return docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_n)


def spelling_forms(docs: DataFrame, text_col: str = "text", ratio: int = 10) -> DataFrame:
    """One row per word of seven letters or more that occurs at least twice: ``(word, n, form, root, n_near, form_n)``.

    ``n_near`` counts the words one letter apart.  Of these the most frequent one, or of several the first in
    code-point order, is the word's ``form`` if it is at least ``ratio`` times as frequent as the word;
    ``root`` is the last of the chain of forms, or the word itself.  Null texts have no words.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, text_col).checkpoint()
    sizes = (words.select("word").mapInArrow(_subtree_sizes, "levels int, path bigint, n bigint")
             .groupBy("levels", "path").agg(F.sum("n").alias("n"))
             .groupBy("levels").agg(F.max("n").alias("most")).orderBy("levels").collect())
    levels = next((r.levels for r in sizes if r.most <= SUBTREE_WORDS), LEVELS - 1)
    near = (words.mapInArrow(_sent(levels), "path bigint, own boolean, word string, n bigint").groupBy("path")
            .applyInArrow(_searched(ratio), "word string, n bigint, form string, n_near bigint, form_n bigint").checkpoint())
    links = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a link reaches; a form is at least ``ratio`` times as frequent as its word
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(after, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            break
    return near.join(links, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
