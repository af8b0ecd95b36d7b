import random
import re

import wardbook.llm.contamination as contamination
from wardbook.llm.contamination import positional_index, search


def split(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    some = lambda n: [rng.choice(["The", "of", "é", "x1", "zwölf", "Ab", "日本"]) for _ in range(n)]
    items = [(k, " ".join(some(n))) for k, n in enumerate([12, 25, 4, 1, 10])]
    items += [(5, None), (6, "?!"), (None, "of"), (0, " ".join(some(11)))]
    texts = [None, "", "...", "The"]
    for _ in range(40):
        k, passage = rng.choice(items[:5])
        texts.append(", ".join(some(rng.randrange(9))) + " " + passage.upper() + ".of " + " ".join(some(5)))
    texts.append(items[1][1].replace(" ", "--") * 50)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, id string, hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")

    windows = {}
    for k, t in items:
        ws = split(t)
        if k is not None and ws:
            windows.setdefault(k, set()).update(tuple(ws[i:i + 10]) for i in range(max(1, len(ws) - 9)))
    expected = {}
    for i, t in enumerate(texts):
        ws, hit, found = split(t), set(), set()
        for k, own in windows.items():
            for w in own:
                for at in range(len(ws) - len(w) + 1):
                    if tuple(ws[at:at + len(w)]) == w:
                        hit.update(range(at, at + len(w)))
                        found.add(str(k))
        expected[i] = (len(ws), len(hit), sorted(found))
    for block_bytes in (4 << 20, 60):  # one block of items, then several
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
        got = {r.id: (r.n_words, r.n_hit, sorted(r.exact)) for r in search(positional_index(docs), bench).collect()}
        assert got == expected
    assert search(positional_index(docs.limit(0)), bench).count() == 0
    assert {r.n_hit for r in search(positional_index(docs), bench.limit(0)).collect()} == {0}


def test_near_matches_allow_words_out_of_place(spark):
    bench = spark.createDataFrame([("a", "one two three four five six seven eight nine ten")], "item_id string, text string")
    docs = spark.createDataFrame([
        (1, "one two three four extra five six seven eight nine ten"),
        (2, "one two three four extra more words five six seven eight nine ten"),
        (3, "zero one two three four five six seven eight nine ten")], "doc_id int, text string")
    got = {r.id: (r.exact, r.near) for r in search(positional_index(docs), bench, slop=1).collect()}
    assert got == {1: ([], ["a"]), 2: ([], []), 3: (["a"], [])}


def test_near_matches_equal_brute_force(spark):
    rng = random.Random(9)
    words = lambda n: [rng.choice("abcdefgh") + rng.choice("xy") for _ in range(n)]  # made up for this test
    items = [words(rng.choice([2, 4, 6])) for _ in range(12)]
    docs = [words(rng.randrange(12)) for _ in range(40)]
    for item in items * 6:  # passages with words swapped, put in or left out, also at the edges of a text
        text = list(item)
        at = rng.randrange(len(text) - 1)
        rng.choice([lambda: text.insert(at, "new"), lambda: text.pop(at), lambda: text.__setitem__(slice(at, at + 2), text[at:at + 2][::-1])])()
        docs.append(words(rng.randrange(3)) + text + words(rng.randrange(3)))
    size, slop = 4, 1
    windows = {(k, tuple(item[i:i + size])) for k, item in enumerate(items) for i in range(max(1, len(item) - size + 1))}

    def holds(text, window, slop):
        return any(all(w in text[max(0, s + k - slop):max(0, s + k + slop + 1)] for k, w in enumerate(window))
                   for s in range(-slop, len(text) + slop))

    got = search(positional_index(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")),
                 spark.createDataFrame([(str(k), " ".join(t)) for k, t in enumerate(items)], "item_id string, text string"),
                 size=size, slop=slop).collect()
    for row in got:
        exact = {str(k) for k, w in windows if holds(docs[row.id], w, 0)}
        assert set(row.exact) == exact
        assert set(row.near) == {str(k) for k, w in windows if holds(docs[row.id], w, slop)} - exact
    assert sum(len(r.near) for r in got) > 40
