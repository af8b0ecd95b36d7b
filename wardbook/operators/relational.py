"""Joins and set operations the warehouse jobs share.

Broadcasts are only requested for sides whose size has been checked
(``broadcast_small``); anything else is left to the planner, which still
broadcasts tables its statistics prove small and lets adaptive execution turn
a sort-merge join into a broadcast join once a shuffle side is measured.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def plan_size_bound(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` in bytes, from file sizes scaled by the columns read.

    Filters, projections, aggregates and semi joins only shrink their input,
    so for the plans this library builds on reference tables the estimate is
    an upper bound; it costs no job.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its size bound is at most ``max_bytes``.

    Beyond the bound the frame is returned unhinted: joins with it shuffle on
    their keys, and adaptive execution may still broadcast it once a shuffle
    has measured it small.
    """
    return F.broadcast(df) if plan_size_bound(df) <= max_bytes else df


def semi(df: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``right`` (SQL ``IN (subquery)``)."""
    return df.join(right.select(*keys), list(keys), "left_semi")


def anti(df: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``right``; a NULL key never matches."""
    return df.join(right.select(*keys), list(keys), "left_anti")


def exclude_keys(df: DataFrame, blocklist: DataFrame, col: str, block_col: str | None = None,
                 keep_null: bool = True) -> DataFrame:
    """Remove rows whose ``col`` is in the blocklist.

    NULL entries of the blocklist are ignored (unlike SQL ``NOT IN``, where a
    single NULL empties the result).  Rows whose own value is NULL are kept
    when ``keep_null`` and dropped otherwise.
    """
    block_col = block_col or col
    bl = blocklist.select(F.col(block_col).alias("_blocked")).where(F.col("_blocked").isNotNull()).distinct()
    kept = df.join(bl, df[col] == bl["_blocked"], "left_anti")
    return kept if keep_null else kept.where(F.col(col).isNotNull())


def in_org_units(df: DataFrame, col: str, orgs: DataFrame, roots: Sequence[int],
                 negate: bool = False) -> DataFrame:
    """Keep (or, with ``negate``, drop) rows at the root units or their direct children."""
    units = orgs.where(F.col("org_id").isin(list(roots)) | F.col("parent_id").isin(list(roots)))
    units = broadcast_small(units.select(F.col("org_id").alias("_unit")))
    how = "left_anti" if negate else "left_semi"
    return df.join(units, df[col] == units["_unit"], how)


def flag_exists(df: DataFrame, right: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1 when the row's key occurs in ``right``, else 0."""
    marks = right.select(*keys).distinct().withColumn(name, F.lit(1))
    return df.join(marks, list(keys), "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def fill_from(df: DataFrame, fallback: DataFrame, keys: Sequence[str], cols: Sequence[str],
              missing=None) -> DataFrame:
    """Fill only missing values of ``cols`` from a second source matched on ``keys``.

    ``missing(column) -> Column`` says when a value counts as missing
    (default: NULL).  Calls can be chained to cascade over several sources.
    """
    missing = missing or (lambda c: c.isNull())
    fb = fallback.select(*keys, *[F.col(c).alias(f"_fb_{c}") for c in cols])
    out = df.join(fb, list(keys), "left")
    for c in cols:
        out = out.withColumn(c, F.when(missing(F.col(c)), F.col(f"_fb_{c}")).otherwise(F.col(c)))
    return out.drop(*[f"_fb_{c}" for c in cols])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_by_priority(frames: Sequence[DataFrame], keys: Sequence[str],
                      tie_order: Sequence[Column] = ()) -> DataFrame:
    """Union, then one row per key where earlier frames win."""
    tagged = [f.withColumn("_prio", F.lit(i)) for i, f in enumerate(frames)]
    u = union_all(tagged)
    w = Window.partitionBy(*keys).orderBy(F.col("_prio"), *tie_order)
    return u.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_prio")


def stack_tagged(frames: Sequence[DataFrame], tag: str = "source_no") -> DataFrame:
    """Stack same-shaped frames with a 1-based ordinal of the frame each row came from."""
    return union_all([f.withColumn(tag, F.lit(i + 1)) for i, f in enumerate(frames)])


def join_aggregate(df: DataFrame, detail: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Left join ``df`` with ``detail`` aggregated to one row per key (pre-aggregated before the join)."""
    return df.join(detail.groupBy(*keys).agg(*aggs), list(keys), "left")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_ts: str, right_ts: str,
              right_cols: Sequence[str], bucket: str = "day") -> DataFrame:
    """Pair each left row with every right row at the latest ``right_ts <= left_ts`` of the same ``by``.

    Ties are kept (one output row per right row at that time) and a left row
    without a match is kept once with NULL right columns.

    No inequality join, no pairs within a group and no window over a whole
    ``by`` group.  Distinct left and right times are stacked and split into
    time buckets (``bucket``: a ``date_trunc`` unit).  Inside a (by, bucket)
    group, a running maximum of the right times in time order gives each left
    time its latest right time of the same bucket; the latest right time of
    any earlier bucket comes from a running maximum over the per-(by, bucket)
    maxima, a table with one row per bucket.  The chosen time is joined back
    to fetch every right row at it.  A popular ``by`` value is spread over its
    buckets instead of landing in one task.
    """
    unit = bucket
    rt = (right.select(*by, F.col(right_ts).alias("_t")).where(F.col("_t").isNotNull()).distinct()
          .withColumn("_side", F.lit(0)))
    lt = (left.select(*by, F.col(left_ts).alias("_t")).where(F.col("_t").isNotNull()).distinct()
          .withColumn("_side", F.lit(1)))
    times = rt.unionByName(lt).withColumn("_b", F.date_trunc(unit, "_t"))
    # right times sort before left times at the same instant, so "<=" matches
    in_bucket = (Window.partitionBy(*by, "_b").orderBy("_t", "_side")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = (times.withColumn("_same", F.max(F.when(F.col("_side") == 0, F.col("_t"))).over(in_bucket))
            .where(F.col("_side") == 1).select(*by, "_b", F.col("_t").alias("_lts"), "_same"))
    bucket_max = (times.groupBy(*by, "_b")
                  .agg(F.max(F.when(F.col("_side") == 0, F.col("_t"))).alias("_bmax")))
    earlier = (Window.partitionBy(*by).orderBy(F.unix_micros(F.col("_b").cast("timestamp")))
               .rangeBetween(Window.unboundedPreceding, -1))
    before = bucket_max.select(*by, "_b", F.max("_bmax").over(earlier).alias("_prev"))
    best = (same.join(before, [*by, "_b"], "left")
            .select(*by, "_lts", F.coalesce("_same", "_prev").alias("_best")))
    l2 = left.withColumn("_lts", F.col(left_ts)).join(best, [*by, "_lts"], "left")
    r2 = right.select(*by, F.col(right_ts).alias("_best"),
                      *[F.col(c).alias(f"_r_{c}") for c in right_cols])
    out = l2.join(r2, [*by, "_best"], "left")
    out = out.drop("_lts", "_best")
    for c in right_cols:
        out = out.withColumnRenamed(f"_r_{c}", c)
    return out
