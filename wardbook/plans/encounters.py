"""Encounter-level reporting: one row per admission combining the stay flag,
stay time, service charges, drug billing and lab activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower
from wardbook.plans.common import DONE_ORDER_STATUSES, current_order_rows
from wardbook.plans.pharmacy import dispense_headers_frame
from wardbook.plans.stays import inpatient_status_frame
from wardbook.sources.tables import Tables


def service_amounts(order_roles: DataFrame) -> DataFrame:
    """``(admission_id, service_amount)``: the prices of an admission's done orders."""
    # one pass over the current order rows: price over all of an order's rows, done-ness and
    # the admission from its final or verified rows
    is_done = clean_lower("status_cd").isin(DONE_ORDER_STATUSES)
    per_order = current_order_rows(order_roles, "admission_id", "price").groupBy("order_id").agg(
        F.max("price").alias("_price"), F.max(is_done).alias("_done"),
        F.min(F.when(is_done, F.col("admission_id"))).alias("admission_id"))
    return per_order.where("_done").groupBy("admission_id").agg(F.sum("_price").cast("decimal(25,2)").alias("service_amount"))


def drug_amounts(dispense_lines: DataFrame) -> DataFrame:
    """``(admission_id, drug_amount)``: what an admission's prescriptions were billed at."""
    return dispense_headers_frame(dispense_lines).groupBy("admission_id").agg(
        F.sum("billed_amount").cast("decimal(38,4)").alias("drug_amount"))


def encounter_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clinical admission: stay flag and seconds, service and drug amounts, lab form fills.

    Every measure is aggregated to one row per admission before it is joined,
    so the joins are one-to-one on the admission key.
    """
    t = Tables(spark, base_dir)
    status = inpatient_status_frame(t.admissions, t.stay_segments, t.org_units, with_seconds=True).select(
        "admission_id", "patient_id", "stay_ind", "total_seconds")
    service, drug = service_amounts(t.order_roles), drug_amounts(t.dispense_lines)
    lab = (t.observations.where(F.col("panel_id") == 940).select("admission_id", "order_id").distinct()
           .groupBy("admission_id").agg(F.count(F.lit(1)).alias("lab_fills")))
    out = (status.join(service, "admission_id", "left")
           .join(drug, "admission_id", "left").join(lab, "admission_id", "left"))
    return out.select(
        "admission_id", "patient_id", "stay_ind",
        F.coalesce("total_seconds", F.lit(0)).cast("long").alias("stay_seconds"),
        F.coalesce("service_amount", F.lit(0)).cast("decimal(25,2)").alias("service_amount"),
        F.coalesce("drug_amount", F.lit(0)).cast("decimal(38,4)").alias("drug_amount"),
        F.coalesce("lab_fills", F.lit(0)).cast("long").alias("lab_fills"))


def _oracle_sql() -> str:
    from wardbook.plans.orders import CURRENT_ORDER_ROWS_SQL
    from wardbook.plans.pharmacy import DISPENSE_HEADERS_SQL
    from wardbook.plans.stays import INPATIENT_STATUS_SQL, STAY_SECONDS_SQL
    return f"""
WITH s AS ({INPATIENT_STATUS_SQL}), d AS ({STAY_SECONDS_SQL}), c AS ({CURRENT_ORDER_ROWS_SQL}),
p AS (SELECT order_id, max(price) AS price FROM c GROUP BY 1),
dn AS (SELECT order_id, min(admission_id) AS admission_id FROM c
       WHERE lower(trim(status_cd)) IN ('final', 'verified') GROUP BY 1),
sv AS (SELECT admission_id, sum(price) AS amt FROM dn JOIN p USING (order_id) GROUP BY 1),
h AS ({DISPENSE_HEADERS_SQL}), dr AS (SELECT admission_id, sum(billed_amount) AS amt FROM h GROUP BY 1),
lb AS (SELECT admission_id, count(DISTINCT order_id) AS n FROM observations WHERE panel_id = 940 GROUP BY 1)
SELECT s.admission_id, s.patient_id, s.stay_ind, coalesce(d.total_seconds, 0) AS stay_seconds,
       CAST(coalesce(sv.amt, 0) AS DECIMAL(25,2)) AS service_amount,
       CAST(coalesce(dr.amt, 0) AS DECIMAL(38,4)) AS drug_amount, coalesce(lb.n, 0) AS lab_fills
FROM s LEFT JOIN d USING (admission_id) LEFT JOIN sv USING (admission_id) LEFT JOIN dr USING (admission_id)
LEFT JOIN lb USING (admission_id)
"""


ENCOUNTER_SUMMARY_SQL = _oracle_sql()
