"""Inpatient readmissions within 30 days of discharge, per person.

A person can be registered under several patient ids; the duplicate clusters of
the patient index bring them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, seconds_between
from wardbook.plans.common import DEAD_STATUSES
from wardbook.plans.patients import mpi_duplicate_clusters
from wardbook.sources.tables import Tables

WITHIN_DAYS = 30
DAY_SECONDS = 86400


def readmissions_frame(stays: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """One row per discharged stay with the person's first other stay that begins within the days after it.

    ``stays`` has ``admission_id``, ``person_id``, ``patient_id``, ``admission_dttm`` and
    ``discharge_dttm``.  Time is cut into buckets as long as the wait, and an admission enters
    its own bucket and the one before, so a discharge finds its readmission in its own bucket.
    One pass from late to early then carries the nearest admission along; no stays are paired,
    and a person with very many of them is spread over the buckets.
    """
    def bucket(ts: str):
        return F.floor(F.datediff(F.col(ts), F.lit("1970-01-01").cast("date")) / within_days)

    person = ["person_id", "admission_id", "patient_id"]
    admitted = stays.select(*person, F.col("admission_dttm").alias("at"), F.lit(None).cast("timestamp_ntz").alias("left"),
                            F.explode(F.array(bucket("admission_dttm") - 1, bucket("admission_dttm"))).alias("bucket"))
    discharged = stays.where(F.col("discharge_dttm").isNotNull()).select(
        *person, F.col("discharge_dttm").alias("at"), F.col("discharge_dttm").alias("left"),
        bucket("discharge_dttm").alias("bucket"))
    # from late to early; at one instant admissions come before discharges, the smallest id last
    late_first = Window.partitionBy("person_id", "bucket").orderBy(
        F.col("at").desc(), F.col("left").isNotNull(), F.col("admission_id").desc())
    before = late_first.rowsBetween(Window.unboundedPreceding, -1)
    stay = F.when(F.col("left").isNull(), F.struct("admission_id", "patient_id", "at"))
    events = admitted.unionByName(discharged).withColumn("next", F.last(stay, ignorenulls=True).over(before))
    # a stay that begins at its own discharge is passed over for the one after it
    nearest = F.last(F.when(F.col("left").isNull(), F.struct("admission_id", "patient_id", "at", "next")),
                     ignorenulls=True).over(before)
    own = F.col("nearest.admission_id") == F.col("admission_id")
    found = (events.withColumn("nearest", nearest).where(F.col("left").isNotNull())
             .withColumn("found", F.when(own, F.col("nearest.next")).otherwise(
                 F.struct("nearest.admission_id", "nearest.patient_id", "nearest.at"))))
    waited = seconds_between("left", "found.at")
    in_time = F.col("found.at") <= F.col("left") + F.make_dt_interval(F.lit(within_days))
    return found.select(
        "admission_id", "person_id", F.col("left").alias("discharge_dttm"),
        F.when(in_time, F.col("found.admission_id")).alias("readmission_id"),
        F.when(in_time, F.floor(waited / DAY_SECONDS)).cast("int").alias("days_after"),
        F.when(in_time, (F.col("found.patient_id") != F.col("patient_id")).cast("int")).alias("other_registration"))


def readmissions_by_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readmissions of inpatients, also those registered under another patient id of the same person."""
    stays = Tables(spark, base_dir).admissions.where(
        (F.col("admission_type") == "IP") & ~clean_lower("status_cd").isin(DEAD_STATUSES))
    persons = mpi_duplicate_clusters(spark, base_dir).select("patient_id", "cluster_id")
    stays = stays.select("admission_id", "patient_id", "admission_dttm", "discharge_dttm").join(persons, "patient_id", "left")
    return readmissions_frame(stays.withColumn("person_id", F.coalesce("cluster_id", "patient_id")))


READMISSIONS_SQL = """
WITH RECURSIVE tokens AS (
  SELECT DISTINCT patient_id, 'n:' || trim(nik) AS token FROM patient_feed
  WHERE regexp_full_match(trim(nik), '[0-9]{16}') AND trim(nik) <> '0000000000000000'
  UNION SELECT DISTINCT patient_id, 'p:' || regexp_replace(phone_no, '[^0-9]', '', 'g') FROM patient_feed
  WHERE length(regexp_replace(phone_no, '[^0-9]', '', 'g')) >= 10),
linked AS (SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM tokens a JOIN tokens b USING (token)),
reached AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a),
persons AS (SELECT a AS patient_id, min(b) AS person FROM reached GROUP BY a),
stays AS (SELECT admission_id, patient_id, admission_dttm, discharge_dttm, coalesce(person, patient_id) AS person_id
          FROM admissions LEFT JOIN persons USING (patient_id)
          WHERE admission_type = 'IP' AND lower(trim(status_cd)) NOT IN ('cancelled', 'nullified')),
pairs AS (SELECT s.admission_id, s.person_id, s.discharge_dttm, r.admission_id AS readmission_id,
            CAST((epoch_us(r.admission_dttm) - epoch_us(s.discharge_dttm)) // 86400000000 AS INT) AS days_after,
            CAST(r.patient_id <> s.patient_id AS INT) AS other_registration,
            row_number() OVER (PARTITION BY s.admission_id ORDER BY r.admission_dttm, r.admission_id) AS nearest
          FROM stays s LEFT JOIN stays r ON r.person_id = s.person_id AND r.admission_id <> s.admission_id
            AND r.admission_dttm BETWEEN s.discharge_dttm AND s.discharge_dttm + INTERVAL 720 HOUR
          WHERE s.discharge_dttm IS NOT NULL)
SELECT * EXCLUDE (nearest) FROM pairs WHERE nearest = 1
"""
