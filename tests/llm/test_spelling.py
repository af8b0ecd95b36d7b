import random
from collections import Counter

import numpy as np

from wardbook.llm import spelling
from wardbook.llm.spelling import Words, near_pairs, one_letter_apart, spelling_forms


def apart(a, b):
    """One letter apart, by trying every change."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def made_up_words(rng, count, alphabet="etacé", least=7, most=9):
    return sorted({"".join(rng.choices(alphabet, k=rng.randint(least, most))) for _ in range(count)})


def test_pairs_equal_brute_force():
    words = made_up_words(random.Random(1), 700) + ["e" * 60, "e" * 61, "e" * 59 + "t", "ta" * 30, "ta" * 29 + "tt"]
    own = Words(words, np.ones(len(words), np.int64), 70)
    i, j = near_pairs(own, own, 70)
    got = sorted((own.words[a], own.words[b]) for a, b in zip(i, j))
    assert got == sorted((a, b) for a in words for b in words if apart(a, b))
    assert all(one_letter_apart(a, b) == apart(a, b) for a in words[:80] for b in words)


def test_forms_and_roots_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", 50)  # as with many words, subtrees of several levels
    rng = random.Random(2)
    words = made_up_words(rng, 150, "etqé", 7, 8)
    counts = {w: rng.choice([1, 2, 3, 30, 400]) for w in words}
    counts |= {"kkkkkkkk": 2, "kkkkkkkz": 30, "kkkkkkzz": 400}
    text = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(text)
    docs = [(" ".join(w.replace("e", "E", k % 2) for w in text[k::40]) + "; short, 12", None) for k in range(40)]
    frame = spark.createDataFrame([*docs, (None, "x"), ("", "x"), ("short words only", "x")], "text string, word string")
    got = {r.word: r for r in spelling_forms(frame).collect()}
    n = {w: c for w, c in Counter(text).items() if c >= 2}
    assert got.keys() == n.keys()
    form = {}
    for w in n:
        near = [v for v in n if apart(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
        assert (got[w].n, got[w].n_near, got[w].form, got[w].form_n) == (n[w], len(near), form[w], n.get(form[w]))
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        assert got[w].root == root
    assert any(form[w] and form[form[w]] for w in n)


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
