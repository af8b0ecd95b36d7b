"""Ranking per key: latest row, first-ranked rows with ties, multi-ranking survivors.

A filter on ``row_number``/``dense_rank`` equal to 1 is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task already
keeps only its best rows per key; a hot key does not ship all its rows to one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (a total order is expected).

    ``order`` holds sort expressions such as ``F.col("updated_dttm").desc()``.
    NULL key values form one group, as in SQL ``GROUP BY``.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """All rows ranked first per key under ``order``; ties are kept (dense rank 1)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rk", F.dense_rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def survivors(df: DataFrame, rankings: Sequence[tuple[Sequence[str], Sequence[Column]]]) -> DataFrame:
    """Rows ranked first (dense rank) in every one of several independent rankings.

    Each ranking is ``(partition_keys, order)``.  A group can lose every row
    when its best rows under different rankings are different rows.
    """
    names = []
    for i, (keys, order) in enumerate(rankings):
        name = f"_rk{i}"
        df = df.withColumn(name, F.dense_rank().over(Window.partitionBy(*_cols(keys)).orderBy(*order)))
        names.append(name)
    cond = F.lit(True)
    for name in names:
        cond = cond & (F.col(name) == 1)
    return df.where(cond).drop(*names)


def latest_snapshot(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """All rows at the key's latest timestamp."""
    return top_rank(df, keys, [F.col(ts).desc()])


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deterministic stand-in for a loose ``GROUP BY``: the row with the smallest ``order`` tuple.

    Implemented as an aggregate (``min`` of a struct) so the reduction is
    partially done map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_m")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in list(order) + others])
