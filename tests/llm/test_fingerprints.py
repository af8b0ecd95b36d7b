import random

from pyspark.sql import functions as F

from wardbook.llm.fingerprints import as_text, containment, distinct_shingles, fingerprint, merged, resemblance


def test_estimates_are_near_the_exact_figures(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdéß", k=6)) for _ in range(6000)]
    join = " ".join
    pairs = [(join(words[:3000]), join(words[1000:4000])), (join(words[:500]), join(words)), (join(words[:90]), join(words[30:100])),
             ("A b, c D e!", "a-b-c-d-e"), ("", None), ("one", "one"), ("***", "***"), ("***", "+++"), ("", "x")]
    shingles = lambda t: {tuple((t or "").lower().split()[i:i + 5]) for i in range(len((t or "").split()) - 4)}
    frame = spark.createDataFrame(pairs, "a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    got = frame.select(resemblance(a, b).alias("j"), containment(a, b).alias("c"), distinct_shingles(a).alias("n"),
                       as_text(a).alias("f"), as_text(b).alias("g"), F.size(merged(a, b)).alias("m")).collect()
    for row, (x, y) in zip(got[:3], pairs):
        x, y = shingles(x), shingles(y)
        assert abs(row.j - len(x & y) / len(x | y)) < 0.15 and abs(row.c - len(x & y) / len(x)) < 0.25
        assert abs(row.n / len(x) - 1) < 0.3 and row.m <= 128
    assert abs(got[2].j - len(shingles(pairs[2][0]) & shingles(pairs[2][1])) / 96) < 1e-9  # few shingles: exact
    assert [r.j for r in got[3:]] == [1.0, 1.0, 1.0, 1.0, 0.0, 0.0]
    assert got[3].f == got[3].g and got[4].f == "" and len(got[0].f) == 128 * 16
