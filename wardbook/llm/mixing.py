"""Rates at which documents enter a training mix whose domains have target shares of its tokens.

A naive Bayes classifier, counted from a table of documents with known domains,
gives every document a soft membership in each domain.  Projected-gradient steps
then fit one nonnegative rate per document, so that the expected tokens of each
domain meet their target in the sense of least squares.  A step needs only the
domains' totals, one aggregate over the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.fingerprints import SEPARATORS
from wardbook.session import checkpoint_dir

WORD_BUCKETS = 1 << 14
EVIDENCE_WORDS = 50
PRECISION = 1e-4
ROUNDS_PER_CHECKPOINT = 10


def _words(docs: DataFrame) -> DataFrame:
    """One row per word, as the bucket of its hash; texts without words have one row without a bucket."""
    words = F.filter(F.split(F.lower("text"), SEPARATORS), lambda w: w != "")
    return (docs.withColumn("word", F.explode_outer(words)).drop("text")
            .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))).drop("word"))


def word_weights(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``(bucket, w0, w1, ...)``: log share of each word bucket in each domain's words, smoothed by one.

    At most ``WORD_BUCKETS`` rows; ``labelled`` has ``text`` and ``domain``.
    """
    counts = _words(labelled).where("bucket is not null").groupBy("bucket").agg(
        *(F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains)))
    every = labelled.sparkSession.range(WORD_BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    every = every.na.fill(0).checkpoint()
    totals = every.agg(*(F.sum(f"n{k}") for k in range(len(domains)))).first()
    return every.select("bucket", *(F.log((F.col(f"n{k}") + 1) / (totals[k] + WORD_BUCKETS)).alias(f"w{k}")
                                    for k in range(len(domains))))


def memberships(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``(key, tokens, p0, p1, ...)`` for each key of ``docs``: its words and how likely it is of each domain.

    The evidence of a longer text counts as that of ``EVIDENCE_WORDS`` words,
    which keeps mixed texts between their domains.
    """
    n = len(domains)
    weights = F.broadcast(word_weights(labelled, domains))  # a fixed number of rows
    sums = _words(docs).join(weights, "bucket", "left").groupBy("key").agg(
        F.count("bucket").alias("tokens"), *(F.coalesce(F.sum(f"w{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(n)))
    scale = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest("tokens", F.lit(1)))
    best = F.greatest(*(F.col(f"s{k}") for k in range(n))) if n > 1 else F.col("s0")
    odds = sums.select("key", "tokens", *(F.exp((F.col(f"s{k}") - best) * scale).alias(f"e{k}") for k in range(n)))
    total = reduce(Column.__add__, (F.col(f"e{k}") for k in range(n)))
    return odds.select("key", "tokens", *((F.col(f"e{k}") / total).alias(f"p{k}") for k in range(n)))


def fitted_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """``members`` with a ``rate`` for each row that brings the domains' expected tokens to ``targets``.

    Starting from 1, each step moves a rate against the gradient of the squared
    misses, each measured in its domain's tokens, and back to 0 if it got
    negative.  Steps end when the totals hardly change.
    """
    n = len(targets)
    totals = lambda df: [x or 0.0 for x in df.agg(*(F.sum(F.col("tokens") * F.col(f"p{k}") * F.col("rate")) for k in range(n))).first()]
    members = members.withColumn("rate", F.lit(1.0))
    size = now = totals(members)
    everything, moved, rounds = max(sum(targets), 1.0), float("inf"), 0
    while moved > PRECISION:
        steps = [(x - t) / s if s else 0.0 for x, t, s in zip(now, targets, size)]
        change = reduce(Column.__add__, (F.col(f"p{k}") * step for k, step in enumerate(steps)))
        members = members.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - change))
        rounds += 1
        if rounds % ROUNDS_PER_CHECKPOINT == 0:
            members = members.checkpoint()
        before, now = now, totals(members)
        moved = sum(abs(a - b) for a, b in zip(before, now)) / everything
    return members


def with_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], domain_col: str,
               text_col: str = "text", tokens: float | None = None) -> DataFrame:
    """``docs`` with ``domains``, ``rate`` and ``copies``, for a mix with the given domain weights.

    ``labelled`` has texts whose domain is known; domains without a weight or
    without labelled texts are left out, and the other weights add up to 1.
    ``domains`` maps each domain to the document's share in it.  The mix has
    ``tokens`` words; by default as many as it takes for no domain to shrink.
    ``copies`` is the rate rounded up or down at random, with the rate as its mean
    and always the same for a text.  Rows of one text share a rate; texts without
    words, null among them, have a rate of 1.  Columns of ``docs`` with the names
    of new ones are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("domains", "rate", "copies")
    labelled = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(domain_col).cast("string").alias("domain"))
    labelled = labelled.where(F.col("domain").isin([d for d, w in weights.items() if w > 0]))
    domains = sorted(r.domain for r in labelled.select("domain").distinct().collect())
    if not domains:
        return docs.withColumns({"domains": F.lit(None).cast("map<string,double>"), "rate": F.lit(1.0),
                                 "copies": F.lit(1).cast("bigint")})
    key = "_text_key"
    while key in docs.columns:
        key += "_"
    docs = docs.withColumn(key, F.xxhash64(F.col(text_col).cast("string")))
    members = memberships(docs.select(F.col(key).alias("key"), F.col(text_col).cast("string").alias("text")),
                          labelled, domains).checkpoint()
    size = [x or 0.0 for x in members.agg(*(F.sum(F.col("tokens") * F.col(f"p{k}")) for k in range(len(domains)))).first()]
    share = [weights[d] / sum(weights[x] for x in domains) for d in domains]
    tokens = max(s / w for s, w in zip(size, share)) if tokens is None else tokens
    draw = F.pmod(F.xxhash64(F.lit("copies"), "key"), F.lit(1 << 30)) / (1 << 30)
    rates = (fitted_rates(members, [w * tokens for w in share])
             .withColumn("rate", F.when(F.col("tokens") > 0, F.col("rate")).otherwise(1.0))
             .select(F.col("key").alias(key), F.create_map(*(
                 x for k, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{k}")))).alias("domains"), "rate",
                 (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("bigint")).alias("copies")))
    return docs.join(rates, key).drop(key)


LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
MOST_EXAMPLES = 20_000


def mix_languages(docs: DataFrame, known: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """``docs`` with rates for ``LANGUAGE_WEIGHTS``, learned from those whose ``doc_id`` is in ``known``.

    Of more than ``most_examples`` known ids, about that many are drawn by their hash, so that
    they can be sent to wherever the documents are.
    """
    ids = known.select("doc_id").distinct()
    share = most_examples / max(1, ids.count())
    drawn = ids.where(F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1_000_000)) < share * 1_000_000)
    return with_rates(docs, docs.join(F.broadcast(drawn), "doc_id", "left_semi"), LANGUAGE_WEIGHTS, "lang")


def language_mix(spark, base_dir: str) -> DataFrame:
    """Rates for all documents that give the languages their target shares; the labelled ones are the examples."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    return mix_languages(docs, labels).select("doc_id", "domains", "rate", "copies")
