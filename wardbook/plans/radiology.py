"""Radiology reports and the time from order to first report.

The accession number carries the modality letters and the order id digits
(leading zeros kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, seconds_between
from wardbook.plans.common import DONE_ORDER_STATUSES, current_order_rows, with_order_time
from wardbook.plans.orders import CURRENT_ORDER_ROWS_SQL
from wardbook.sources.tables import Tables

RADIOLOGY_UNIT = 1410


def has_text(c: str) -> Column:
    """Whether a text holds more than blanks and line ends."""
    return F.coalesce(F.col(c).rlike(r"[^ \t\r\n]"), F.lit(False))


def accession_order() -> Column:
    return F.nullif(F.regexp_extract("accession_no", "[0-9]+", 0), F.lit(""))


def radiology_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct report: a report without text of its own takes the addendum's text and
    author, and of reports sent again unchanged the highest id stays."""
    own = has_text("report_text")
    parsed = Tables(spark, base_dir).radiology_reports.select(
        "report_id", accession_order().alias("order_id"),
        F.nullif(F.regexp_extract("accession_no", "[A-Za-z]+", 0), F.lit("")).alias("accession_code"),
        "medical_no", "service_cd", F.col("observation_dttm").alias("report_dttm"),
        F.trim(F.when(own, F.col("report_text")).otherwise(F.col("addendum_text"))).alias("report_text"),
        F.when(own, F.col("observer_id")).otherwise(F.col("addendum_observer_id")).alias("author_id"),
        F.when(own, F.col("observer_nm")).otherwise(F.col("addendum_observer_nm")).alias("author_nm"))
    return parsed.groupBy(*parsed.columns[1:]).agg(F.max("report_id").alias("report_id")).select(*parsed.columns)


def radiology_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from each done radiology order to its first report with text; orders without one stay, for follow-up."""
    t = Tables(spark, base_dir)
    rows = current_order_rows(with_order_time(t.order_roles), "org_id", "ordered_dttm")
    orders = (rows.where((F.col("org_id") == RADIOLOGY_UNIT) & clean_lower("status_cd").isin(DONE_ORDER_STATUSES))
              .groupBy("order_id").agg(F.min("ordered_dttm").alias("ordered_dttm")))
    first = (t.radiology_reports.where(has_text("report_text") | has_text("addendum_text"))
             .groupBy(accession_order().alias("order_id")).agg(F.min("observation_dttm").alias("reported_dttm")))
    minutes = F.floor(seconds_between("ordered_dttm", "reported_dttm") / 60)
    return orders.join(first, "order_id", "left").withColumn(
        "minutes", F.when(F.col("reported_dttm").isNotNull(), F.greatest(F.lit(0), minutes)).cast("bigint"))


RADIOLOGY_TURNAROUND_SQL = f"""
WITH o AS (SELECT DISTINCT order_id FROM ({CURRENT_ORDER_ROWS_SQL})
           WHERE org_id = 1410 AND lower(trim(status_cd)) IN ('final', 'verified')),
d AS (SELECT order_id, min(order_dttm) AS ordered_dttm FROM order_roles GROUP BY 1),
r AS (SELECT regexp_extract(accession_no, '[0-9]+') AS order_id, min(observation_dttm) AS reported_dttm
      FROM radiology_reports WHERE trim(report_text, E' \\t\\r\\n') <> '' OR trim(addendum_text, E' \\t\\r\\n') <> '' GROUP BY 1)
SELECT order_id, ordered_dttm, reported_dttm,
       CASE WHEN reported_dttm IS NOT NULL
            THEN greatest(0, (epoch_us(reported_dttm) - epoch_us(ordered_dttm)) // 60000000) END AS minutes
FROM o JOIN d USING (order_id) LEFT JOIN r USING (order_id)
"""
