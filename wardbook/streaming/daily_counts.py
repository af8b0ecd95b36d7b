"""Daily lab form counts from the observation stream, corrected for late rows.

A row is late, and ignored, when its ``updated_dttm`` is more than the
lateness bound (10 days) after its event time ``obs_dttm``.  The count of a
day is the number of distinct lab form fills (``order_id`` of panel 940).

Distinct counting needs to know which fills a day already has.  Each
micro-batch keeps its distinct (day, fill) pairs (``streaming.batches``).  At
the end of a run they are merged into a stored table of pairs with a partition
a day; only the days that the run touched are read, written and counted again, and
those counts are merged into the mart with the sent flag reset for changed days.  So the
final counts equal the batch result whatever the arrival order or batch split,
and a restart resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.load import upsert
from wardbook.session import scratch_path
from wardbook.sources.sinks import latest_version, path_exists, versions, write_version
from wardbook.sources.stored import StoredTable
from wardbook.sources.tables import table_path
from wardbook.streaming.batches import add_batches, new_batches
from wardbook.streaming.order_upsert import stream_reader

LATENESS_DAYS = 10
LAB_PANEL = 940
PAIR = ["count_date", "order_id"]


def fill_pairs(observations: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Distinct (count_date, order_id) of lab fills among rows that are not late."""
    on_time = F.col("updated_dttm") <= F.col("obs_dttm") + F.make_dt_interval(F.lit(lateness_days))
    return (observations.where((F.col("panel_id") == LAB_PANEL) & on_time)
            .select(F.to_date("obs_dttm").alias("count_date"), "order_id").distinct())


def merge_counts(spark: SparkSession, batches_dir: str, pairs_dir: str, mart_dir: str, run_ts: Column) -> None:
    """Count the days again that the batches after the mart's latest version touched."""
    new = new_batches(spark, batches_dir, max(versions(spark, mart_dir), default=None))
    if new is None:
        return
    fills, number = new[0].distinct().persist(), new[1]
    try:
        pairs = StoredTable(spark, pairs_dir, fills.schema, F.col("count_date"))
        days = pairs.touched(fills, PAIR, number, moving=False)
        if not days:
            return
        pairs.merge(fills, PAIR, number, moving=False)
    finally:
        fills.unpersist()
    counts = pairs.read(parts=days).groupBy("count_date").agg(F.count(F.lit(1)).alias("fill_count"))
    previous = latest_version(spark, mart_dir)
    if previous is None:
        previous = spark.createDataFrame([], "count_date date, fill_count long, is_sent int, update_ts timestamp_ntz")
    merged = upsert(previous, counts, ["count_date"], reset={"is_sent": 0, "update_ts": run_ts})
    write_version(merged, mart_dir, number)


def run_daily_count_stream(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int = 1) -> str:
    """Process all available observations into the count mart under ``state_dir``; returns the mart path."""
    batches_dir, pairs_dir, mart_dir = (os.path.join(state_dir, name) for name in ("batches", "fills", "mart"))
    add_batches(stream_reader(spark, source, "observations", max_files_per_trigger), batches_dir,
                os.path.join(state_dir, "checkpoint"), fill_pairs)
    merge_counts(spark, batches_dir, pairs_dir, mart_dir, F.current_timestamp().cast("timestamp_ntz"))
    return mart_dir


def stream_daily_lab_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the observation stream over the source folder and return the corrected daily counts."""
    state = scratch_path(spark, "daily-lab-counts")
    mart_dir = run_daily_count_stream(spark, table_path(base_dir, "observations"), state)
    if not path_exists(spark, mart_dir):
        return spark.createDataFrame([], "count_date date, fill_count long")
    return latest_version(spark, mart_dir).select("count_date", "fill_count")


STREAM_DAILY_LAB_COUNTS_SQL = """
SELECT CAST(obs_dttm AS DATE) AS count_date, count(DISTINCT order_id) AS fill_count FROM observations
WHERE panel_id = 940 AND updated_dttm <= obs_dttm + INTERVAL 10 DAY GROUP BY 1
"""
