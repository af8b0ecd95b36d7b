"""Checks that the warehouses hold the same facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import ts_lit
from wardbook.operators.compare import copy_differences
from wardbook.plans.fact_loads import FEE_KEY
from wardbook.plans.orders import SERVICE_FEES_SQL, service_fees_frame
from wardbook.session import scratch_path
from wardbook.sources.sinks import append
from wardbook.sources.tables import Tables

COPY_STOPPED = "2026-03-25"


def warehouse_copy_differences(spark: SparkSession, base_dir: str, totals_path: str | None = None) -> DataFrame:
    """Fee fact rows in which a copy that got no changes since ``COPY_STOPPED`` differs from the full one.

    The row totals of both copies are appended to ``totals_path``.
    """
    t, folder = Tables(spark, base_dir), scratch_path(spark, "fee-copies")
    copies = []
    for name, orders in (("first", t.order_roles), ("second", t.order_roles.where(F.col("updated_dttm") < ts_lit(COPY_STOPPED)))):
        service_fees_frame(orders, t.org_units).write.parquet(f"{folder}/{name}")
        copies.append(spark.read.parquet(f"{folder}/{name}"))
    differences, totals = copy_differences(*copies, FEE_KEY)
    append(totals, totals_path or f"{folder}/totals")
    return differences


_OLD = SERVICE_FEES_SQL.replace("FROM order_roles", f"FROM (SELECT * FROM order_roles WHERE updated_dttm < TIMESTAMP '{COPY_STOPPED}')")
_VALUES = ["employee_id", "fee", "facility_fee", "category", "payer_class", "status_cd"]
_NAMES = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _VALUES)
WAREHOUSE_COPY_DIFFERENCES_SQL = f"""
SELECT * FROM (
  SELECT CASE WHEN a.x THEN a.order_id ELSE b.order_id END AS order_id, CASE WHEN a.x THEN a.role_no ELSE b.role_no END AS role_no,
         CASE WHEN b.x IS NULL THEN 'missing' WHEN a.x IS NULL THEN 'extra' WHEN concat_ws(',', {_NAMES}) <> '' THEN 'changed' END AS difference,
         CASE WHEN a.x AND b.x AND concat_ws(',', {_NAMES}) <> '' THEN concat_ws(',', {_NAMES}) END AS changed_columns
  FROM (SELECT *, true AS x FROM ({SERVICE_FEES_SQL})) a FULL JOIN (SELECT *, true AS x FROM ({_OLD})) b
    ON a.order_id = b.order_id AND a.role_no IS NOT DISTINCT FROM b.role_no)
WHERE difference IS NOT NULL
"""
