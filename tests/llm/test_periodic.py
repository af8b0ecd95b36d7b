import hashlib
import random

import numpy as np
import pytest

from wardbook.llm.periodic import Extensions, SuffixTree, periodic_runs, run_digests, runs


def plain_runs(words, least=0):
    """Every run, by trying each period at each place."""
    out, n = set(), len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j - i >= p and not any(all(words[k] == words[k + q] for k in range(i, j + p - q)) for q in range(1, p)):
                out.add((i, j + p - i, p))
            i = j
    return sorted(r for r in out if r[1] >= least)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(300):
        codes = [rng.randint(1, letters) for _ in range(rng.randint(0, 30))]
        if rng.random() < 0.5:
            codes = codes * rng.randint(1, 3) + codes[:3]
        assert [(s, p, n) for s, n, p in runs(codes).tolist()] == [(s, p, n) for s, n, p in sorted(plain_runs(codes), key=lambda r: (r[0], r[2]))]


def test_extensions_equal_brute_force():
    rng = random.Random(1)
    codes = [rng.randint(1, 2) for _ in range(60)]
    extend = Extensions(*SuffixTree(codes).tour())
    a, b = np.array([(i, j) for i in range(61) for j in range(61) if i != j]).T
    want = [next((k for k in range(61) if max(i, j) + k >= 60 or codes[i + k] != codes[j + k]), 0) for i, j in zip(a, b)]
    assert extend(a, b).tolist() == want


def test_documents(spark):
    # texts made up for the test: plain ones, periodic ones, null, empty, white space of all kinds and repeated rows
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "word", "a b " * 6, "a b " * 6, "x" + " y" * 30, "é è\x0b" * 20 + "end"]
    for _ in range(120):
        words = [f"w{rng.randint(1, 30)}" for _ in range(rng.randint(0, 60))]
        at = rng.randint(0, len(words))
        texts.append(" ".join(words[:at] + words[at:at + rng.randint(1, 9)] * rng.randint(1, 5) + words[at:]))
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.doc_id or 0: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id or 0: r for r in run_digests(docs).collect()}
    assert len(got) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = sorted(plain_runs(words, 12), key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in got[i].runs] == want
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i].text == kept.decode()
        row = digests[i]
        assert row.n_runs == len(want)
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        s, n, p = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period, row.exponent_milli) == (s, n, p, n and 1000 * n // p)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
