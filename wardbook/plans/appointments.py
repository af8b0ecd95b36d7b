"""Outpatient appointment jobs: matching visits to bookings (the queue fact),
tomorrow's insured bookings with filled identifiers, and clinic queue
milestones with dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, date_lit, hour_slot, shift_days, ts_lit, valid_nik
from wardbook.operators.relational import broadcast_small
from wardbook.plans.common import clinical_admissions, latest_patient_rows, unit_keys
from wardbook.plans.patients import patient_versions
from wardbook.sources.tables import Tables

WALK_IN_QUOTA_PUBLIC = 5
PUBLIC_INSURANCE = 71


def _first_ranked(col: str):
    """Predicate: ``col`` holds the group's first value in ascending order with NULL first
    (dense rank 1), given the group's ``_null_<col>`` and ``_min_<col>`` aggregates."""
    return F.when(F.col(f"_null_{col}"), F.col(col).isNull()).otherwise(F.col(col) == F.col(f"_min_{col}"))


def appointment_queue_frame(t: Tables) -> DataFrame:
    """Visits matched to bookings, keeping rows ranked first by queue number, by booking time and,
    among visits of a patient at the same instant, by the highest admission id.

    The candidates of a visit depend only on (visit number, clinic, day), so the first two
    rankings are decided per booking group by aggregates, and only each group's first-ranked
    bookings are joined to its visits: visits and bookings are never paired wholesale.
    """
    visits = clinical_admissions(t.admissions.where(F.col("admission_type") == "OP"), t.org_units)
    numbers = latest_patient_rows(t.patient_feed).select("patient_id", F.col("medical_no").alias("visit_no"))
    v = visits.select("admission_id", "patient_id", "admission_dttm", "org_id", "payplan_id").join(
        numbers, "patient_id", "left").withColumn("visit_date", F.to_date("admission_dttm"))
    top = F.max("admission_id").over(Window.partitionBy("patient_id", "admission_dttm"))
    v = v.withColumn("_top", top).where(F.col("admission_id") == F.col("_top"))
    group = ["visit_no", "org_id", "visit_date"]
    bookings = (t.appointments.where(clean_lower("status_cd") != "cancelled")
                .select("appointment_id", F.trim("medical_no").alias("visit_no"), "org_id",
                        F.to_date("appointment_dttm").alias("visit_date"), "appointment_dttm", "queue_no",
                        "created_dttm", F.col("employee_id").alias("doctor_id")))
    stats = bookings.groupBy(*group).agg(
        F.max(F.col("queue_no").isNull()).alias("_null_queue_no"), F.min("queue_no").alias("_min_queue_no"),
        F.max(F.col("created_dttm").isNull()).alias("_null_created_dttm"),
        F.min("created_dttm").alias("_min_created_dttm"))
    best = (bookings.join(stats, group).where(_first_ranked("queue_no") & _first_ranked("created_dttm"))
            .select(*group, "appointment_id", "appointment_dttm", "queue_no", "doctor_id"))
    # each visit meets its group's flag and first-ranked bookings once: a visit with bookings
    # keeps those rows (none if the rankings disagree), a visit without bookings is a walk-in
    flags = stats.select(*group, F.lit(True).alias("_has_bookings"))
    joined = v.join(flags, group, "left").join(best, group, "left")
    kept = joined.where(F.col("appointment_id").isNotNull() | F.col("_has_bookings").isNull())
    walk_in = F.col("appointment_id").isNull()
    slot_ts = F.coalesce(F.col("appointment_dttm"), F.col("admission_dttm"))
    return kept.select(
        "admission_id", "patient_id", F.coalesce("appointment_id", F.lit(0)).cast("long").alias("appointment_id"),
        "queue_no", "doctor_id", hour_slot(slot_ts, 30).alias("practice_start"),
        hour_slot(slot_ts, 120).alias("practice_end"),
        F.when(walk_in, F.when(F.col("payplan_id") == PUBLIC_INSURANCE, WALK_IN_QUOTA_PUBLIC).otherwise(0))
        .cast("int").alias("rest_quota"))


def appointment_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outpatient visits matched to their same-day booking at the same clinic; walk-ins get defaults."""
    return appointment_queue_frame(Tables(spark, base_dir))


LATEST_NUMBER_SQL = """
SELECT patient_id, medical_no FROM (SELECT f.*, row_number() OVER (PARTITION BY patient_id ORDER BY updated_dttm DESC,
  medical_no DESC NULLS LAST, patient_nm DESC NULLS LAST, birth_dttm DESC NULLS LAST, gender_cd DESC NULLS LAST,
  marital_cd DESC NULLS LAST, religion_id DESC NULLS LAST, regional_cd DESC NULLS LAST, nik DESC NULLS LAST,
  address DESC NULLS LAST, phone_no DESC NULLS LAST, email DESC NULLS LAST, mother_nm DESC NULLS LAST,
  occupation_cd DESC NULLS LAST, status_cd DESC NULLS LAST, death_dttm DESC NULLS LAST) AS rn FROM patient_feed f)
WHERE rn = 1
"""

APPOINTMENT_QUEUE_SQL = f"""
WITH v AS (SELECT a.*, n.medical_no AS visit_no FROM admissions a LEFT JOIN ({LATEST_NUMBER_SQL}) n USING (patient_id)
           WHERE a.admission_type = 'OP' AND a.org_id NOT IN (SELECT org_id FROM org_units
                 WHERE org_id IN (687, 1872, 2418) OR parent_id IN (687, 1872, 2418))),
b AS (SELECT * FROM appointments WHERE lower(trim(status_cd)) <> 'cancelled'),
c AS (SELECT v.admission_id, v.patient_id, v.admission_dttm, v.payplan_id, b.appointment_id, b.queue_no,
             b.created_dttm, b.employee_id AS doctor_id, b.appointment_dttm
      FROM v LEFT JOIN b ON trim(b.medical_no) = v.visit_no AND b.org_id = v.org_id
                         AND CAST(b.appointment_dttm AS DATE) = CAST(v.admission_dttm AS DATE)),
r AS (SELECT *, dense_rank() OVER (PARTITION BY admission_id ORDER BY queue_no ASC NULLS FIRST) AS r1,
             dense_rank() OVER (PARTITION BY admission_id ORDER BY created_dttm ASC NULLS FIRST) AS r2,
             dense_rank() OVER (PARTITION BY patient_id, admission_dttm ORDER BY admission_id DESC) AS r3 FROM c)
SELECT admission_id, patient_id, coalesce(appointment_id, 0) AS appointment_id, queue_no, doctor_id,
       strftime(date_trunc('hour', coalesce(appointment_dttm, admission_dttm) + INTERVAL 30 MINUTE), '%H:00:00') AS practice_start,
       strftime(date_trunc('hour', coalesce(appointment_dttm, admission_dttm) + INTERVAL 2 HOUR), '%H:00:00') AS practice_end,
       CAST(CASE WHEN appointment_id IS NULL THEN CASE WHEN payplan_id = 71 THEN 5 ELSE 0 END END AS INT) AS rest_quota
FROM r WHERE r1 = 1 AND r2 = 1 AND r3 = 1
"""

UPCOMING_AS_OF = "2026-03-15 00:00:00"


def upcoming_appointments(spark: SparkSession, base_dir: str, as_of: str = UPCOMING_AS_OF) -> DataFrame:
    """The next day's live, publicly insured bookings with national id and insurance card filled in."""
    t = Tables(spark, base_dir)
    tomorrow = date_lit(shift_days(as_of, 1)[:10])
    bookings = t.appointments.where(
        (F.to_date("appointment_dttm") == tomorrow) & (F.col("payplan_id") == PUBLIC_INSURANCE)
        & (clean_lower("status_cd") != "cancelled"))
    # per medical number, the smallest patient id and that patient's cleansed national id, in one pass
    latest = latest_patient_rows(t.patient_feed)
    by_number = latest.groupBy("medical_no").agg(
        F.min(F.struct("patient_id", valid_nik("nik").alias("nik"))).alias("_p")).select(
        "medical_no", F.col("_p.patient_id").alias("patient_id"), F.col("_p.nik").alias("nik"))
    card = (t.admissions.where(F.col("admission_dttm") < ts_lit(as_of))
            .select("patient_id", F.trim("card_no").alias("card_no")).where(F.length("card_no") == 13)
            .groupBy("patient_id").agg(F.max("card_no").alias("card_no")))
    b = bookings.select("appointment_id", F.trim("medical_no").alias("medical_no"), "appointment_dttm", "org_id",
                        F.col("employee_id").alias("doctor_id"))
    return (b.join(by_number, "medical_no", "left").join(card, "patient_id", "left")
            .select("appointment_id", "patient_id", "appointment_dttm", "org_id", "doctor_id", "nik", "card_no"))


UPCOMING_APPOINTMENTS_SQL = """
WITH l AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY patient_id ORDER BY updated_dttm DESC,
  medical_no DESC NULLS LAST, patient_nm DESC NULLS LAST, birth_dttm DESC NULLS LAST, gender_cd DESC NULLS LAST,
  marital_cd DESC NULLS LAST, religion_id DESC NULLS LAST, regional_cd DESC NULLS LAST, nik DESC NULLS LAST,
  address DESC NULLS LAST, phone_no DESC NULLS LAST, email DESC NULLS LAST, mother_nm DESC NULLS LAST,
  occupation_cd DESC NULLS LAST, status_cd DESC NULLS LAST, death_dttm DESC NULLS LAST) AS rn FROM patient_feed f)
  WHERE rn = 1),
m AS (SELECT medical_no, min(patient_id) AS patient_id FROM l GROUP BY 1),
c AS (SELECT patient_id, max(trim(card_no)) AS card_no FROM admissions
      WHERE admission_dttm < TIMESTAMP '2026-03-15' AND length(trim(card_no)) = 13 GROUP BY 1)
SELECT b.appointment_id, m.patient_id, b.appointment_dttm, b.org_id, b.employee_id AS doctor_id,
       CASE WHEN regexp_full_match(trim(l.nik), '[0-9]{16}') AND trim(l.nik) <> '0000000000000000' THEN trim(l.nik) END AS nik,
       c.card_no
FROM appointments b LEFT JOIN m ON m.medical_no = trim(b.medical_no) LEFT JOIN l ON l.patient_id = m.patient_id
LEFT JOIN c ON c.patient_id = m.patient_id
WHERE CAST(b.appointment_dttm AS DATE) = DATE '2026-03-16' AND b.payplan_id = 71
  AND lower(trim(b.status_cd)) <> 'cancelled'
"""

QUEUE_AS_OF = "2026-03-31 00:00:00"
QUEUE_LOOKBACK_DAYS = 2


def clinic_queue_facts(spark: SparkSession, base_dir: str, as_of: str = QUEUE_AS_OF,
                       lookback_days: int = QUEUE_LOOKBACK_DAYS, given_keys: DataFrame | None = None) -> DataFrame:
    """Clinic queue milestones per booking with patient and unit surrogate keys.

    Bookings changed in the last ``lookback_days`` before ``as_of`` are
    re-read so that late rows are picked up by the next run.  Milestones:
    registration (booking created), scheduled slot, check-in (last change of a
    checked-in booking) and close (last change of a cancelled, no-show or
    rescheduled booking).  The patient key is the current version of the
    patient whose latest feed row carries the booking's medical number; units
    keep the keys in ``given_keys``, and others are numbered in id order.
    """
    t = Tables(spark, base_dir)
    lo, hi = ts_lit(shift_days(as_of, -lookback_days)), ts_lit(as_of)
    appts = t.appointments.where((F.col("updated_dttm") >= lo) & (F.col("updated_dttm") < hi))
    status = clean_lower("status_cd")
    latest = latest_patient_rows(t.patient_feed)
    by_number = latest.groupBy("medical_no").agg(F.min("patient_id").alias("patient_id"))
    current = patient_versions(t.patient_feed).where(F.col("is_current") == 1).select(
        "patient_id", F.col("sk").alias("patient_sk"))
    return (appts.select("appointment_id", "slot_id", "queue_no", "org_id", F.trim("medical_no").alias("medical_no"),
                         F.col("created_dttm").alias("registration_dttm"),
                         F.col("appointment_dttm").alias("scheduled_dttm"),
                         F.when(status == "checked_in", F.col("updated_dttm")).alias("checked_in_dttm"),
                         F.when(status.isin("cancelled", "no_show", "rescheduled"), F.col("updated_dttm"))
                         .alias("closed_dttm"), status.alias("status"))
            .join(by_number, "medical_no", "left").join(current, "patient_id", "left")
            .join(broadcast_small(unit_keys(t.org_units, given_keys)), "org_id", "left").drop("medical_no"))
