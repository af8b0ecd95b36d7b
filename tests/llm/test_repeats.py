import random

import numpy as np
import pyarrow as pa

from wardbook.llm.repeats import chunk_ends, digest_filter, may_be_in, repeated_passages
from wardbook.llm.words import utf8


def made_up(rng, n):
    """Random words, made up for this test."""
    return " ".join("".join(rng.choices("abcdefghiéß日", k=rng.randrange(2, 10))) for _ in range(n))


def test_chunks_resist_insertions_and_end_between_characters():
    rng = random.Random(2)
    text = made_up(rng, 4000)
    ends = [chunk_ends(*utf8(pa.array([t]))) for t in (text, "inserted é " + text)]
    shift = len("inserted é ".encode())
    assert len(set(ends[0]) & set(ends[1] - shift)) > 0.98 * len(ends[0])
    raw, at = text.encode(), 0
    for end in ends[0]:
        raw[at:end].decode()
        at = end
    assert at == len(raw) and 15 < len(raw) / len(ends[0]) < 50
    long = chunk_ends(*utf8(pa.array(["é" * 50_000, "", "b"])))
    assert np.diff(long, prepend=0).max() <= 1026 and long[-1] == 100_001


def test_repeated_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(4)
    passage, line = made_up(rng, 60), made_up(rng, 12)
    rows = [(i, f"{made_up(rng, 80)}. {line} {made_up(rng, 50)}", 0) for i in range(40)]
    holders = {3, 17, 29}
    rows = [(i, t + " " + passage + " " + made_up(rng, 9) if i in holders else t, 0) for i, t, _ in rows]
    inside = made_up(rng, 60)
    rows += [(50, inside + " x " + made_up(rng, 30) + " " + inside, 0), (51, None, 0), (52, "", 0), (53, "short", 0)]
    rows += [rows[0], (54, "a" * 9000, 0), (1, "another text", 0), (None, rows[5][1], 0)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(got) == holders | {50, 54, 5, None}
    original = dict((i, t) for i, t, _ in rows)
    untouched = [i for i in holders if got[i].text == original[i]]
    assert len(untouched) == 1 and got[untouched[0]].removed_chars == 0
    for i in holders - set(untouched):
        assert 0.7 * len(passage) < got[i].removed_chars <= len(passage) + 20
        assert len(got[i].text) + got[i].removed_chars == len(original[i])
    start, length = got[3].passages[0]
    assert original[3][start:start + length].strip() in " " + passage + " " or length > 0.7 * len(passage)
    assert got[50].text.count(inside[100:200]) == 1
    assert sorted(got[i].removed_chars > 0 for i in (5, None)) == [False, True]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_short_passages_are_all_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))  # random words, made up for this test
    passages = [text(51 + i % 10) for i in range(1500)]
    rows = [(2 * i + j, f"{text(20)} {p} {text(20)}") for i, p in enumerate(passages) for j in (0, 1)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(3000))
    assert sum(r.removed_chars > 0 for r in got) == 1500


def test_a_text_made_of_common_phrases_stays(spark):
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdefghijkl ", k=n))  # random text, made up for this test
    sentence = letters(600)
    rows = [(i, letters(90) + sentence[i:i + 120] + letters(90)) for i in range(0, 500, 10)]
    docs = spark.createDataFrame([*rows, (1000, sentence)], "doc_id long, text string")
    assert 1000 not in {r.doc_id for r in repeated_passages(docs, least=125).collect()}


def test_the_filter_passes_all_digests_it_was_given(spark):
    rng = np.random.default_rng(3)
    inside, others = rng.integers(-1 << 63, 1 << 63, (2, 30_000))
    filled = digest_filter(spark.createDataFrame([(int(x),) for x in inside], "digest long"))
    assert may_be_in(inside.view(np.uint64), filled).all()
    assert may_be_in(others.view(np.uint64), filled).mean() < 0.1
    assert not may_be_in(others.view(np.uint64), digest_filter(spark.createDataFrame([], "digest long"))).any()
