"""Incremental extraction: run-relative windows, entities touched through
their children, the slice of a target a batch can touch, and range backfills.

Windows are whole days relative to an injected ``as_of`` and compare bare
columns with constants, so they reach the Parquet (or JDBC) scan as pushed
filters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(value: _dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_window(col: str, as_of: str, days_back: int, days_ahead: int = 0) -> Column:
    """``as_of - days_back <= col < as_of + days_ahead`` (``as_of`` an ISO timestamp at midnight)."""
    t = _dt.datetime.fromisoformat(as_of)
    return (F.col(col) >= _ts(t - _dt.timedelta(days=days_back))) & (F.col(col) < _ts(t + _dt.timedelta(days=days_ahead)))


def incremental_scan(df: DataFrame, windows: Mapping[str, tuple[int, int]], as_of: str) -> DataFrame:
    """Rows where any listed timestamp falls in its own whole-day window around ``as_of``."""
    conds = [day_window(c, as_of, back, ahead) for c, (back, ahead) in windows.items()]
    return df.where(reduce(lambda a, b: a | b, conds))


def changed_entities(parent: DataFrame, children: Sequence[DataFrame], keys: Sequence[str],
                     touched: Callable[[DataFrame], Column]) -> tuple[DataFrame, list[DataFrame]]:
    """Entities touched by their own change or by a change of any child row.

    Returns the parent rows and *all* child rows of every touched key, so
    derived values are recomputed from complete children, not only from the
    children that changed.
    """
    touched_keys = reduce(lambda a, b: a.unionByName(b),
                          [f.where(touched(f)).select(*keys) for f in [parent, *children]]).distinct()
    return (parent.join(touched_keys, list(keys), "left_semi"),
            [c.join(touched_keys, list(keys), "left_semi") for c in children])


def target_slice(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose composite key occurs in the batch (all key columns matching together)."""
    return target.join(source.select(*keys).distinct(), list(keys), "left_semi")


def backfill(existing: DataFrame, recomputed: DataFrame, date_col: str, start: str, end: str) -> DataFrame:
    """Days ``start..end`` (inclusive, every day) taken from the recomputation, other days kept."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_range = (F.col(date_col) >= lo) & (F.col(date_col) <= hi)
    return existing.where(~in_range).unionByName(recomputed.where(in_range))
