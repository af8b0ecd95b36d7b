"""Data-quality operators: row totals, count reconciliation, daily volume logs,
load summaries and column-level difference profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.load import column_differences


def table_counts(named: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(id, table_name, row_total)`` for each named frame, ids 1.. in the given order."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_total"))
             .select(F.lit(i + 1).alias("id"), F.lit(name).alias("table_name"), "row_total")
             for i, (name, df) in enumerate(named)]
    return reduce(DataFrame.unionByName, parts)


def reconcile_counts(source: DataFrame, warehouse: DataFrame, by: Column, name: str) -> DataFrame:
    """Per value of ``by``: source count, warehouse count and a 0/1 mismatch flag; groups where
    either side is positive."""
    s = source.groupBy(by.alias(name)).agg(F.count(F.lit(1)).alias("source_count"))
    w = warehouse.groupBy(by.alias(name)).agg(F.count(F.lit(1)).alias("fact_count"))
    out = s.join(w, name, "full").select(
        name, F.coalesce("source_count", F.lit(0)).alias("source_count"),
        F.coalesce("fact_count", F.lit(0)).alias("fact_count"))
    out = out.where((F.col("source_count") > 0) | (F.col("fact_count") > 0))
    return out.withColumn("mismatch", F.when(F.col("source_count") != F.col("fact_count"), 1).otherwise(0))


def daily_volume(df: DataFrame, ts: str, dims: Sequence[str], date_name: str = "visit_date") -> DataFrame:
    """Row counts per day of ``ts`` and the listed dimensions; NULL is a group of its own."""
    return df.groupBy(F.to_date(ts).alias(date_name), *dims).agg(F.count(F.lit(1)).alias("row_count"))


def load_summary(changes: DataFrame, kinds: Sequence[str], change_col: str = "change_type") -> DataFrame:
    """Count of each change kind of a load; every listed kind is reported, 0 allowed."""
    spark = changes.sparkSession
    listed = spark.createDataFrame([(k,) for k in kinds], f"{change_col} string")
    counts = changes.groupBy(change_col).agg(F.count(F.lit(1)).alias("total"))
    return listed.join(counts, change_col, "left").select(
        change_col, F.coalesce("total", F.lit(0)).cast("long").alias("total"))


def column_diff(source: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """For keys on both sides: per compared column, how many keys differ in it (columns with none omitted)."""
    diffs = column_differences(source, target, keys, compare)
    return diffs.groupBy("column_name").agg(F.countDistinct(*keys).alias("diff_count"))
