import random

from wardbook.llm.quality import good_documents, held_out


def made_up(rng, good):
    """Sentences of random syllables, made up for this test; bad ones are full of marks or say words twice."""
    words = ["".join(rng.choices(["an", "er", "tion", "st", "ou"], k=3)) for _ in range(rng.randrange(10, 60))]
    if good:
        return " ".join(words)
    return " ".join(w + "***" for w in words) if rng.random() < 0.5 else " ".join(w + " " + w for w in words)


def test_bad_texts_go_and_good_ones_stay_also_where_labels_are_held_out(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, i % 4 > 0), i % 4 > 0, 0.5) for i in range(600)]
    docs = spark.createDataFrame([r[:2] + (r[3], [i]) for i, r in enumerate(rows)],
                                 "doc_id long, text string, _score double, tags array<int>")
    labels = spark.createDataFrame([(i, int(q)) for i, _, q, _ in rows] + [(None, 1), (7, None)], "doc_id long, quality int")
    unseen = {r.doc_id for r in docs.where(held_out()).collect()}
    assert 60 < len(unseen) < 180
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    right = sum((i in ids) == q for i, _, q, _ in rows if i in unseen)
    assert right >= 0.97 * len(unseen)


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (3, "ab"), (4, "word " * 9999)], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1)], "doc_id long, quality int")
    assert good_documents(docs, labels).count() == 5
    assert good_documents(docs, labels.limit(0)).count() == 5
    assert good_documents(docs.limit(0), labels).count() == 0
