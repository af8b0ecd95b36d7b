"""Bottom-k fingerprints of texts: the k smallest hashes of their word 5-grams.

The fingerprint of a whole follows from those of its parts, and two fingerprints
tell how alike two texts are, how much of one lies in the other, and how many
different shingles there are.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEPT = 128
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Hashes of all runs of ``size`` words; of fewer words, all are one run, and other signs are one as a whole."""
    words = F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")

    def runs(words: Column) -> Column:
        return F.when(F.size(words) >= size, F.transform(
            F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
        ).when((F.size(words) > 0) | (text != ""), F.array(F.xxhash64(words, F.when(F.size(words) == 0, text))))

    held = F.transform(F.array(words), runs)  # names the words, so that they are split once
    return F.coalesce(F.get(held, F.lit(0)), F.array().cast("array<bigint>"))


def fingerprint(text: Column, kept: int = KEPT) -> Column:
    """The ``kept`` smallest different shingle hashes, in order; null and empty texts have none."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(F.coalesce(text, F.lit(""))))), 1, kept)


def merged(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, kept)


def resemblance(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of the shingles of both texts together that are in both, 1 for two empty texts."""
    both = merged(a, b, kept)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, kept: int = KEPT) -> Column:
    """Estimated number of different shingles; exact below ``kept``."""
    span = (F.get(a, F.lit(kept - 1)).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < kept, F.size(a).cast("double")).otherwise((kept - 1) / span)


def containment(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of the first text's shingles that are in the second, 1 for an empty first text."""
    shared = resemblance(a, b, kept) * distinct_shingles(merged(a, b, kept), kept)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, kept)))


def as_text(a: Column) -> Column:
    """A fingerprint as a string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
