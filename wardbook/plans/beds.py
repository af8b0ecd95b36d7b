"""Beds of both source systems: their versioned dimension and monthly use per ward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, collapse_blanks, ts_lit
from wardbook.operators.keys import latest_per_key
from wardbook.operators.load import assign_surrogate_keys, scd2_merge, versions_from_history
from wardbook.operators.relational import union_all
from wardbook.plans.common import DEAD_STATUSES
from wardbook.plans.stays import CENSUS_END, CENSUS_START, census_frame
from wardbook.sources.tables import Tables

BED_TRACKED = ["source_flag", "bed_cd", "bed_nm", "location_id", "org_id", "condition_cd", "status_cd"]
LAST_LOAD = "2026-03-01 00:00:00"
BED_RUN_TS = "2026-04-01 00:00:00"


def clean_beds(beds: DataFrame) -> DataFrame:
    """Bed rows with blanks trimmed and codes in lower case, so that spelling alone makes no change."""
    return beds.withColumns({"bed_cd": F.trim("bed_cd"), "bed_nm": collapse_blanks("bed_nm"),
                             "condition_cd": clean_lower("condition_cd"), "status_cd": clean_lower("status_cd")})


def bed_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beds of both systems in one versioned dimension.

    The dimension as of the last load holds a version per change; beds changed since
    then close their current version and open a new one.
    """
    beds = clean_beds(Tables(spark, base_dir).beds)
    known = beds.where(F.col("updated_dttm") < ts_lit(LAST_LOAD))
    versions = versions_from_history(known, ["bed_id"], BED_TRACKED, "updated_dttm")
    dim = assign_surrogate_keys(versions, ["valid_from", "bed_id", *BED_TRACKED], sk="bed_sk").select(
        "bed_sk", "bed_id", *BED_TRACKED, "valid_from", "valid_to", "is_current")
    now = latest_per_key(beds, ["bed_id"], [F.col("updated_dttm").desc()]).select("bed_id", *BED_TRACKED)
    return scd2_merge(dim, now, ["bed_id"], BED_TRACKED, ts_lit(BED_RUN_TS), sk="bed_sk")


OCCUPANCY_MONTHS = ["2026-01-01", "2026-02-01", "2026-03-01"]


def ward_bed_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beds, patient days and discharges per month and ward, with occupancy, mean stay, turnover and idle time."""
    t = Tables(spark, base_dir)
    key = ["month_start", "org_id"]
    month = F.explode(F.array(*[F.lit(m).cast("date") for m in OCCUPANCY_MONTHS]))
    known = t.beds.select("bed_id", "org_id", "status_cd", "updated_dttm", month.alias("month_start")).where(
        F.col("updated_dttm") < F.add_months("month_start", 1).cast("timestamp_ntz"))
    beds = (latest_per_key(known, ["month_start", "bed_id"], [F.col("updated_dttm").desc()])
            .where(clean_lower("status_cd") == "active").groupBy(*key).agg(F.count("*").alias("beds")))
    days = (census_frame(t.admissions, CENSUS_START, CENSUS_END)
            .groupBy(F.trunc("census_date", "month").alias("month_start"), "org_id").agg(F.count("*").alias("patient_days")))
    left = t.admissions.where((F.col("admission_type") == "IP") & ~clean_lower("status_cd").isin(DEAD_STATUSES)
                              & (F.col("discharge_dttm") >= ts_lit(CENSUS_START))
                              & (F.col("discharge_dttm") < ts_lit(BED_RUN_TS)))
    stay = F.greatest(F.lit(1), F.datediff("discharge_dttm", "admission_dttm"))
    discharges = left.groupBy(F.trunc("discharge_dttm", "month").alias("month_start"), "org_id").agg(
        F.count("*").alias("discharges"), F.sum(stay).alias("stay_days"))
    # three small tables of one row per month and ward, stacked and added up
    numbers = ["beds", "patient_days", "discharges", "stay_days"]
    wards = union_all([beds, days, discharges]).groupBy(*key).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in numbers])
    month_days = F.day(F.last_day("month_start"))
    capacity = F.col("beds") * month_days
    return wards.select(
        *key, "beds", "patient_days", "discharges",
        F.try_divide(100.0 * F.col("patient_days"), capacity).cast("double").alias("occupancy_pct"),
        F.try_divide(F.col("stay_days").cast("double"), "discharges").alias("mean_stay_days"),
        F.try_divide(F.col("discharges").cast("double"), "beds").alias("turnover"),
        F.try_divide((capacity - F.col("patient_days")).cast("double"), "discharges").alias("idle_days"))


WARD_BED_OCCUPANCY_SQL = """
WITH m AS (SELECT CAST(d.m AS DATE) AS month_start, CAST(d.m + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end
           FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) d(m)),
b AS (SELECT month_start, org_id, count(*) AS beds FROM (
        SELECT m.month_start, bed_id, arg_max(org_id, updated_dttm) AS org_id, arg_max(status_cd, updated_dttm) AS st
        FROM m JOIN beds ON updated_dttm < month_end GROUP BY 1, 2) WHERE lower(trim(st)) = 'active' GROUP BY 1, 2),
a AS (SELECT * FROM admissions WHERE admission_type = 'IP' AND lower(trim(status_cd)) NOT IN ('cancelled', 'nullified')),
p AS (SELECT CAST(date_trunc('month', d.d) AS DATE) AS month_start, a.org_id, count(*) AS patient_days
      FROM a, range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) d(d)
      WHERE (a.admission_dttm < d.d + INTERVAL 1 DAY AND (a.discharge_dttm IS NULL OR a.discharge_dttm >= d.d + INTERVAL 1 DAY))
         OR (a.admission_dttm >= d.d AND a.discharge_dttm < d.d + INTERVAL 1 DAY) GROUP BY 1, 2),
l AS (SELECT month_start, org_id, count(*) AS discharges,
             sum(greatest(1, CAST(discharge_dttm AS DATE) - CAST(admission_dttm AS DATE))) AS stay_days
      FROM a JOIN m ON discharge_dttm >= month_start AND discharge_dttm < month_end GROUP BY 1, 2),
w AS (SELECT month_start, org_id, coalesce(beds, 0) AS beds, coalesce(patient_days, 0) AS patient_days,
             coalesce(discharges, 0) AS discharges, stay_days, day(last_day(month_start)) * coalesce(beds, 0) AS capacity
      FROM b FULL JOIN p USING (month_start, org_id) FULL JOIN l USING (month_start, org_id))
SELECT month_start, org_id, beds, patient_days, discharges, 100.0 * patient_days / nullif(capacity, 0) AS occupancy_pct,
       stay_days / nullif(discharges, 0) AS mean_stay_days, discharges / nullif(beds, 0) AS turnover,
       (capacity - patient_days) / nullif(discharges, 0) AS idle_days FROM w
"""
