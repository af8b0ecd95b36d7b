"""Jobs fed by spreadsheet workbooks: the unit revenue fact and the lookup
lists that are kept in spreadsheets.

* ``merge_unit_revenue``: revenue per period and unit read from workbooks,
  conformed (text to date and decimal, bad rows dropped), reduced to one row
  per (period, unit) and merged into the revenue fact as a type-1 upsert.
* ``refresh_lookup``: a lookup list read from its workbook replaces the whole
  lookup table (full refresh).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.keys import latest_per_key
from wardbook.operators.load import upsert
from wardbook.sources.sinks import replace

REVENUE_COLUMNS = ["period", "unit_id", "revenue"]


def conform_revenue(rows: DataFrame) -> DataFrame:
    """Workbook text to typed revenue rows; rows whose period, unit or amount do not parse are dropped.
    A (period, unit) repeated across files keeps the row of the last file and row in name order."""
    typed = rows.select(
        "file", "row_no",
        F.coalesce(F.try_to_date(F.trim("period"), "yyyy-MM-dd"),
                   F.try_to_date(F.trim("period"), "yyyy-MM")).alias("period"),
        F.trim("unit_id").try_cast("bigint").alias("unit_id"),
        F.bround(F.trim("revenue").try_cast("decimal(20,4)"), 2).cast("decimal(18,2)").alias("revenue"))
    typed = typed.where(F.col("period").isNotNull() & F.col("unit_id").isNotNull() & F.col("revenue").isNotNull())
    return latest_per_key(typed, ["period", "unit_id"], [F.col("file").desc(), F.col("row_no").desc()]).select(
        *REVENUE_COLUMNS)


def merge_unit_revenue(fact: DataFrame, workbook_rows: DataFrame, orgs: DataFrame, run_ts) -> DataFrame:
    """Next state of the unit revenue fact after merging the workbooks' rows (units must exist)."""
    incoming = conform_revenue(workbook_rows).join(
        orgs.select(F.col("org_id").alias("unit_id")), "unit_id", "left_semi")
    return upsert(fact, incoming, ["period", "unit_id"], audit=("inserted_ts", "updated_ts"), run_ts=run_ts)


def refresh_lookup(workbook_rows: DataFrame, key: str, columns: Sequence[str], target: str | None = None) -> DataFrame:
    """One row per key (last file and row win) from a lookup workbook; written over ``target`` when given."""
    rows = workbook_rows.where(F.col(key).isNotNull() & (F.trim(key) != "")).select(
        "file", "row_no", *[F.trim(c).alias(c) for c in columns])
    lookup = latest_per_key(rows, [key], [F.col("file").desc(), F.col("row_no").desc()]).select(*columns)
    if target is not None:
        replace(lookup, target)
    return lookup
