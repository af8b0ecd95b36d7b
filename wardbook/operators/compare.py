"""Differences between two copies of a table, found through checksums of key ranges.

Each copy is reduced to a count and a checksum for every range of keys, wherever its rows lie.  Only the
rows of ranges that disagree are then joined, so that copies that are nearly equal are compared almost without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.load import same_values

RANGES = 4096


def _marked(columns: Sequence[str]) -> list:
    """The columns with a mark of their nulls, which checksums would skip."""
    return [x for c in columns for x in (F.col(c), F.col(c).isNull())]


def key_range(keys: Sequence[str], ranges: int = RANGES):
    """The range that a row belongs to, by the hash of its key."""
    return F.pmod(F.xxhash64(*_marked(keys)), F.lit(ranges)).cast("int")


def range_checksums(copy: DataFrame, keys: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """``(range_no, row_total, checksum)``: at most ``ranges`` rows; the sum does not depend on the order of rows."""
    columns = sorted(copy.columns)
    return copy.groupBy(key_range(keys, ranges).alias("range_no")).agg(
        F.count("*").alias("row_total"), F.sum(F.xxhash64(*_marked(columns)).cast("decimal(38,0)")).alias("checksum"))


def copy_differences(first: DataFrame, second: DataFrame, keys: Sequence[str], ranges: int = RANGES) -> tuple[DataFrame, DataFrame]:
    """The rows in which two copies differ, and ``(copy, row_total)`` for both.

    A difference is ``(keys..., difference, changed_columns)``: ``missing`` from the second copy, ``extra`` in it, or
    ``changed`` with the names of the columns.  NULL equals NULL, in keys as well.  A range with differences is overlooked
    only if two different 64-bit checksums of its rows happen to have the same sum.
    """
    sums = (range_checksums(first, keys, ranges).alias("a").join(range_checksums(second, keys, ranges).alias("b"), "range_no", "full")
            .select("range_no", *(F.coalesce(f"{side}.row_total", F.lit(0)).alias(f"{side}_total") for side in "ab"),
                    F.col("a.checksum").eqNullSafe(F.col("b.checksum")).alias("equal")).checkpoint())
    totals = sums.agg(*(F.coalesce(F.sum(f"{side}_total"), F.lit(0)).alias(name) for side, name in (("a", "first"), ("b", "second")))
                      ).unpivot([], ["first", "second"], "copy", "row_total")
    suspect = F.broadcast(sums.where("not equal or a_total != b_total").select("range_no"))  # at most ``ranges`` rows
    values = [c for c in first.columns if c not in keys]
    a, b = (copy.withColumn("range_no", key_range(keys, ranges)).join(suspect, "range_no", "left_semi").withColumn("there", F.lit(True))
            for copy in (first, second))
    both = a.alias("a").join(b.alias("b"), same_values([*keys, "range_no"], "a", "b"), "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in values)))
    kind = F.when(F.col("b.there").isNull(), "missing").when(F.col("a.there").isNull(), "extra").when(F.size(changed) > 0, "changed")
    found = both.select(*(F.when(F.col("a.there"), F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in keys),
                        kind.alias("difference"), F.when(kind == "changed", F.array_join(changed, ",")).alias("changed_columns"))
    return found.where("difference is not null"), totals
