import random

from wardbook.llm.near_copies import near_copy_classes, one_of_each_class

SCHEMA = "doc_id long, text string, id long, node string"


def grams(text, n=5):
    words = text.lower().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def made_up_texts():
    """Random words in groups of near copies, made up for this test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for group in range(12):
        base = [word() for _ in range(rng.choice([3, 30, 120]))]
        for copy in range(rng.choice([1, 2, 9])):
            edited = list(base)
            for _ in range(copy % 5):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
    return texts + [texts[3], texts[3].upper(), "one two", "one two"]


def test_classes_and_links_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in near_copy_classes(docs).collect()}
    assert len(got) == len(texts)

    sets = [grams(t) for t in texts]
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    label = list(range(len(texts)))
    for _ in texts:
        for a in label:
            for b in range(len(texts)):
                if near(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    for i, t in enumerate(texts):
        assert got[i].links == len({texts[j] for j in range(len(texts)) if near(i, j)} - {t})
        assert got[i].copies == texts.count(t)
        same = {j for j in got if got[j].class_id == got[i].class_id}
        assert i in same and all(j in same for j in range(len(texts)) if near(i, j))
        assert got[i].class_id == min(same) == label[i]


def test_odd_rows(spark):
    rows = [(1, None), (2, None), (3, ""), (4, "..."), (5, "..."), (6, "a b c d e f"), (6, "a b c d e f"), (None, "z")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    got = sorted((r.doc_id or 0, r.class_id or 0, r.copies) for r in near_copy_classes(docs).collect())
    assert got == [(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2), (5, 4, 2), (6, 6, 2), (6, 6, 2)]
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6]
    assert near_copy_classes(docs.limit(0)).count() == 0


def test_one_row_of_each_class_whatever_the_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "no id, first text"), (None, "no id, second text"),
            (None, "no id, second text"), (None, None), (None, None), (None, ""), (2, "one text"), (2, "an unrelated text"),
            (3, long), (3, long + " more"), (None, long), (4, ""), (4, ""), (4, "beside an empty text")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in one_of_each_class(docs).collect()]
    near = [row for row in kept if row[0] == 3]
    assert len(near) == 1 and near[0] in rows
    assert sorted(map(str, set(kept) - set(near))) == sorted(map(str, set(rows) - {r for r in rows if r[1] and long in r[1]}))
    assert len(kept) == len(set(kept)) + 1 and kept.count((None, None)) == 2
