import math
import random
from collections import Counter

from wardbook.llm.backoff import backoff_scores


def test_scores_equal_counting_other_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(40))) for _ in range(30)]
    texts += [texts[0], None, "", "??", "word " * 500, "unseen"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece long")
    got = {r.doc_id: r for r in backoff_scores(docs).collect()}
    split = [[w for w in (t or "").replace("?", " ").split()] for t in texts]
    count = lambda ws: Counter(tuple(ws[i:i + n]) for n in (1, 2, 3) for i in range(len(ws) - n + 1))
    counts = [count(ws) for ws in split]
    everything = sum(counts, Counter())
    for i, ws in enumerate(split):
        other = everything - counts[i]
        n_other = sum(map(len, split)) - len(ws)

        def score(context, w):
            if other[(*context, w)]:
                return other[(*context, w)] / (other[context] if context else n_other)
            return 0.4 * (score(context[1:], w) if context else 1 / n_other)

        expected = sum(math.log10(score(tuple(ws[max(0, k - 2):k]), w)) for k, w in enumerate(ws))
        assert got[i].n_words == len(ws) and abs(got[i].log10_score - expected) < 1e-6
        assert (got[i].mean_log10_score is None) == (not ws)
    assert len(got) == len(texts) and backoff_scores(docs.limit(0)).count() == 0
