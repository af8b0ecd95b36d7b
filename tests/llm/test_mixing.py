import random

from wardbook.llm.mixing import with_rates

WORDS = {"a": ["red", "green", "blue", "the"], "b": ["un", "deux", "trois", "the"], "c": ["eins", "zwei", "drei", "the"]}


def test_expected_tokens_meet_targets(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):  # texts made up of the words of one domain, or of two
        domain = rng.choice("aaaabbc")
        words = WORDS[domain] + (WORDS["b"] if i % 10 == 0 else [])
        rows.append((i, " ".join(rng.choices(words, k=rng.randrange(5, 80))), domain, 0.0))
    rows += [rows[1], (900, None, "a", 0.0), (901, "", None, 0.0), (None, "?!", "a", 0.0), (902, "zwei " * 30000, "c", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate double")
    weights = {"a": 2.0, "b": 1.0, "c": 1.0, "unknown": 5.0}
    result = with_rates(docs, docs.where("doc_id < 150"), weights, "domain")
    assert sorted(result.columns) == ["copies", "doc_id", "domain", "domains", "rate", "text"]
    got = result.collect()
    assert len(got) == len(rows) and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in got)
    total = {d: sum(len((r.text or "").split()) * r.domains[d] * r.rate for r in got if (r.text or "?!") != "?!") for d in "abc"}
    for d, share in (("a", 0.5), ("b", 0.25), ("c", 0.25)):
        assert abs(total[d] / sum(total.values()) - share) < 0.01
    sure = [r for r in got if r.doc_id and r.doc_id % 10 and r.doc_id < 300]
    assert sum(max(r.domains, key=r.domains.get) == r.domain for r in sure) > 0.95 * len(sure)


def test_without_examples_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, domain string")
    assert with_rates(docs, docs.limit(0), {"x": 1.0}, "domain").first().rate == 1.0
    assert with_rates(docs.limit(0), docs, {"x": 1.0}, "domain").count() == 0
