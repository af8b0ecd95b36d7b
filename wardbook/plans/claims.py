"""Monthly claims to the public insurance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, missing_text, ts_lit
from wardbook.plans.common import DEAD_STATUSES, clinical_admissions
from wardbook.plans.encounters import ENCOUNTER_SUMMARY_SQL, drug_amounts, service_amounts
from wardbook.plans.patients import PATIENT_CARD_FILL_SQL, patient_card_fill
from wardbook.session import scratch_path
from wardbook.sources.stored import StoredTable
from wardbook.sources.tables import Tables

PUBLIC_INSURANCE = 71
CARD_LENGTH = 13
CLAIM_MONTH = "2026-02"
CLAIMS = ("admission_id bigint, patient_id bigint, claim_no string, card_no string, service_amount decimal(25,2), "
          "drug_amount decimal(38,4), reject_reason string, month string")


def claims_of(spark: SparkSession, base_dir: str, month: str) -> DataFrame:
    """All claims of a month, with the first reason for which one can't be submitted."""
    t = Tables(spark, base_dir)
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start + dt.timedelta(days=31)).replace(day=1)
    stays = clinical_admissions(t.admissions, t.org_units).where(
        (F.col("admission_dttm") >= ts_lit(start.isoformat())) & (F.col("admission_dttm") < ts_lit(end.isoformat()))
        & (F.col("payplan_id") == PUBLIC_INSURANCE) & F.col("discharge_dttm").isNotNull() & ~clean_lower("status_cd").isin(DEAD_STATUSES))
    stays = stays.select("admission_id", "patient_id", F.when(~missing_text("claim_no"), F.trim("claim_no")).alias("claim_no"))
    repeated = stays.where("claim_no is not null").groupBy("claim_no").agg((F.count("*") > 1).alias("repeated"))
    cards = patient_card_fill(spark, base_dir).select("admission_id", F.col("filled_card_no").alias("card_no"))
    reason = (F.when(F.col("claim_no").isNull(), "no claim number").when(F.col("repeated"), "repeated claim number")
              .when(F.coalesce(F.length("card_no"), F.lit(0)) != CARD_LENGTH, "no valid card"))
    joined = stays.join(repeated, "claim_no", "left").join(cards, "admission_id", "left")
    for amounts in (service_amounts(t.order_roles), drug_amounts(t.dispense_lines)):
        joined = joined.join(amounts, "admission_id", "left")
    return joined.na.fill(0, ["service_amount", "drug_amount"]).select(
        "admission_id", "patient_id", "claim_no", "card_no", "service_amount", "drug_amount", reason.alias("reject_reason"))


def claim_tables(spark: SparkSession, folder: str) -> tuple[StoredTable, StoredTable]:
    """The stored claims and those set aside, with a partition for each month."""
    claims, aside = (StoredTable(spark, f"{folder}/{name}", CLAIMS, F.col("month")) for name in ("claims", "set_aside"))
    return claims, aside


def load_claims(spark: SparkSession, base_dir: str, folder: str, month: str) -> DataFrame:
    """Write a month's claims to the claim table, and those that can't be submitted to another; both replace what was there."""
    batch = claims_of(spark, base_dir, month).withColumn("month", F.lit(month)).persist()
    try:
        for table, chosen in zip(claim_tables(spark, folder), ("reject_reason is null", "reject_reason is not null")):
            table.replace(batch.where(chosen), ["admission_id"], [month])
    finally:
        batch.unpersist()
    claims, aside = claim_tables(spark, folder)
    return claims.read(parts=[month]).unionByName(aside.read(parts=[month])).drop("month")


def monthly_claim_batch(spark: SparkSession, base_dir: str, month: str = CLAIM_MONTH) -> DataFrame:
    """A month's claims, loaded into new tables."""
    return load_claims(spark, base_dir, scratch_path(spark, "claims"), month)


MONTHLY_CLAIM_BATCH_SQL = f"""
WITH c AS (SELECT a.admission_id, a.patient_id, CASE WHEN trim(claim_no) NOT IN ('', '-') THEN trim(claim_no) END AS claim_no,
                  filled_card_no AS card_no, e.service_amount, e.drug_amount
           FROM admissions a JOIN ({ENCOUNTER_SUMMARY_SQL}) e USING (admission_id) JOIN ({PATIENT_CARD_FILL_SQL}) f USING (admission_id)
           WHERE a.admission_dttm >= TIMESTAMP '2026-02-01' AND a.admission_dttm < TIMESTAMP '2026-03-01' AND a.payplan_id = 71
             AND a.discharge_dttm IS NOT NULL AND lower(trim(a.status_cd)) NOT IN ('cancelled', 'nullified'))
SELECT *, CASE WHEN claim_no IS NULL THEN 'no claim number' WHEN count(*) OVER (PARTITION BY claim_no) > 1 THEN 'repeated claim number'
               WHEN card_no IS NULL OR length(card_no) <> 13 THEN 'no valid card' END AS reject_reason FROM c
"""
