"""Admission and bed-stay jobs: the inpatient flag and its loads, stay
durations and paths, the daily census, and admission-level checks.

Each public job takes ``(spark, base_dir)`` and returns the DataFrame it loads;
the ``*_frame`` functions hold the logic over DataFrames so other jobs reuse
them.  ``*_SQL`` constants state the same results in plain SQL over the source
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, hms, previous_month, seconds_between, shift_days, ts_lit
from wardbook.operators.extract import changed_entities
from wardbook.operators.extract import target_slice as extract_target_slice
from wardbook.operators.keys import top_rank
from wardbook.operators.quality import daily_volume, reconcile_counts
from wardbook.operators.load import MODIFIED, INSERTED, rows_not_in, upsert
from wardbook.operators.relational import broadcast_small, flag_exists
from wardbook.plans.common import (DEAD_STATUSES, DONE_ORDER_STATUSES, clinical_admissions,
                                   counting_wards, live_segments, non_clinical_units)
from wardbook.sources.tables import Tables

CENSUS_START, CENSUS_END = "2026-01-01", "2026-03-31"
EIGHT_HOURS = 8 * 3600

# ---------------------------------------------------------------- inpatient flag


def segment_facts(segs: DataFrame, orgs: DataFrame, with_seconds: bool = True) -> DataFrame:
    """Per admission with a live segment, in one aggregation: whether a live segment lies in a
    counting census ward, and the total live stay in whole seconds (negatives and open stays as 0;
    exact copies once).  Copies don't change the flag, so it alone reads three columns and no distinct rows."""
    wards = broadcast_small(counting_wards(orgs).withColumn("_ward", F.lit(True)))
    secs = F.greatest(F.coalesce(seconds_between("start_dttm", "stop_dttm"), F.lit(0)), F.lit(0))
    if not with_seconds:
        live = segs.where(~clean_lower("status_cd").isin("nullified", "reserved"))
        return live.join(wards, "in_org_id", "left").groupBy("admission_id").agg(
            F.max(F.coalesce("_ward", F.lit(False))).alias("_hit"), F.lit(0).alias("total_seconds"))
    return (live_segments(segs).join(wards, "in_org_id", "left").groupBy("admission_id")
            .agg(F.max(F.coalesce("_ward", F.lit(False))).alias("_hit"),
                 F.sum(secs).cast("long").alias("total_seconds")))


def inpatient_status_frame(adm: DataFrame, segs: DataFrame, orgs: DataFrame,
                           with_seconds: bool = False) -> DataFrame:
    """'y' when a clinical admission has a live segment in a census ward other than the transit
    ward; ``with_seconds`` adds the admission's total live stay (0 without segments)."""
    clin = clinical_admissions(adm, orgs)
    out = (clin.join(segment_facts(segs, orgs, with_seconds), "admission_id", "left")
           .select("admission_id", "patient_id", "admission_dttm",
                   F.when(F.col("_hit"), "y").otherwise("n").alias("stay_ind"),
                   F.col("stay_ind").alias("stay_ind_admission"), "source_flag",
                   F.coalesce("total_seconds", F.lit(0)).cast("long").alias("total_seconds")))
    return out if with_seconds else out.drop("total_seconds")


def inpatient_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay fact: per clinical admission, whether the patient stayed in a census ward."""
    t = Tables(spark, base_dir)
    return inpatient_status_frame(t.admissions, t.stay_segments, t.org_units)


INPATIENT_STATUS_SQL = """
WITH nc AS (SELECT org_id FROM org_units WHERE org_id IN (687, 1872, 2418) OR parent_id IN (687, 1872, 2418)),
clin AS (SELECT * FROM admissions WHERE org_id NOT IN (SELECT org_id FROM nc)),
hit AS (SELECT DISTINCT s.admission_id FROM stay_segments s JOIN org_units o ON s.in_org_id = o.org_id
        WHERE lower(trim(s.status_cd)) NOT IN ('nullified', 'reserved') AND o.census_ind = '1' AND o.org_id <> 104)
SELECT c.admission_id, c.patient_id, c.admission_dttm,
       CASE WHEN h.admission_id IS NOT NULL THEN 'y' ELSE 'n' END AS stay_ind,
       c.stay_ind AS stay_ind_admission, c.source_flag
FROM clin c LEFT JOIN hit h ON c.admission_id = h.admission_id
"""


SECOND_SYSTEM = 2


def second_system_stay_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay rows of the admissions that the second system serves: any counted location makes an inpatient."""
    t = Tables(spark, base_dir)
    units = broadcast_small(non_clinical_units(t.org_units))
    wards = broadcast_small(t.org_units.where(F.col("census_ind") == "1").select(F.col("org_id").alias("in_org_id")))
    stayed = t.stay_segments.where(clean_lower("status_cd") != "nullified").join(wards, "in_org_id", "left_semi")
    admissions = t.admissions.join(units, "org_id", "left_semi")
    return flag_exists(admissions, stayed, ["admission_id"], "_stayed").select(
        "admission_id", "patient_id", "admission_dttm", F.when(F.col("_stayed") == 1, "y").otherwise("n").alias("stay_ind"),
        F.when(F.col("admission_type") == "IP", "y").when(F.col("admission_type") == "OP", "n").alias("stay_ind_admission"),
        F.lit(SECOND_SYSTEM).alias("source_flag"))


SECOND_SYSTEM_STAY_STATUS_SQL = """
SELECT admission_id, patient_id, admission_dttm,
       CASE WHEN admission_id IN (SELECT admission_id FROM stay_segments s JOIN org_units o ON s.in_org_id = o.org_id
              WHERE lower(trim(s.status_cd)) <> 'nullified' AND o.census_ind = '1') THEN 'y' ELSE 'n' END AS stay_ind,
       CASE admission_type WHEN 'IP' THEN 'y' WHEN 'OP' THEN 'n' END AS stay_ind_admission, 2 AS source_flag
FROM admissions WHERE org_id IN (SELECT org_id FROM org_units WHERE org_id IN (687, 1872, 2418) OR parent_id IN (687, 1872, 2418))
"""


def stay_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stay fact that both systems share; no admission is served by both."""
    return inpatient_status(spark, base_dir).unionByName(second_system_stay_status(spark, base_dir))


def stay_seconds_frame(segs: DataFrame) -> DataFrame:
    """Per admission with a live segment: total live stay in whole seconds, negatives as 0."""
    live = live_segments(segs)
    secs = F.greatest(F.coalesce(seconds_between("start_dttm", "stop_dttm"), F.lit(0)), F.lit(0))
    return live.groupBy("admission_id").agg(
        F.sum(secs).cast("long").alias("total_seconds"))


def inpatient_status_by_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay flag variant: a total live stay of eight hours or more also counts."""
    t = Tables(spark, base_dir)
    out = inpatient_status_frame(t.admissions, t.stay_segments, t.org_units, with_seconds=True)
    return out.select("admission_id", "patient_id", "total_seconds",
                      F.when((F.col("stay_ind") == "y") | (F.col("total_seconds") >= EIGHT_HOURS), "y")
                      .otherwise("n").alias("stay_ind"))


LIVE_SEGMENTS_SQL = """
SELECT DISTINCT * FROM stay_segments WHERE lower(trim(status_cd)) NOT IN ('nullified', 'reserved')
"""

STAY_SECONDS_SQL = f"""
SELECT admission_id,
       CAST(sum(CASE WHEN stop_dttm IS NULL OR stop_dttm < start_dttm THEN 0
                ELSE (epoch_us(stop_dttm) - epoch_us(start_dttm)) // 1000000 END) AS BIGINT) AS total_seconds
FROM ({LIVE_SEGMENTS_SQL}) GROUP BY admission_id
"""

INPATIENT_STATUS_BY_DURATION_SQL = f"""
SELECT i.admission_id, i.patient_id, coalesce(d.total_seconds, 0) AS total_seconds,
       CASE WHEN i.stay_ind = 'y' OR coalesce(d.total_seconds, 0) >= 28800 THEN 'y' ELSE 'n' END AS stay_ind
FROM ({INPATIENT_STATUS_SQL}) i LEFT JOIN ({STAY_SECONDS_SQL}) d ON i.admission_id = d.admission_id
"""


def guarded_status_frame(adm: DataFrame, segs: DataFrame, orgs: DataFrame) -> DataFrame:
    """The recomputed flag loaded over the previous one, refusing 'y' -> 'n'.

    Expressed as a guarded type-1 merge: the previously loaded flag is the
    target, the recomputed flag the source, and the guard rejects the change
    from 'y' to 'n'.
    """
    status = inpatient_status_frame(adm, segs, orgs)
    previous = status.select("admission_id", F.col("stay_ind_admission").alias("stay_ind"))
    computed = status.select("admission_id", "stay_ind")
    guard = ~((F.col("t.stay_ind") == "y") & (F.col("s.stay_ind") == "n"))
    merged = upsert(previous, computed, ["admission_id"], guard=guard)
    return (status.join(merged.withColumnRenamed("stay_ind", "loaded_ind"), "admission_id")
            .select("admission_id", F.col("stay_ind_admission").alias("previous_ind"),
                    F.col("stay_ind").alias("computed_ind"), "loaded_ind",
                    F.when((F.col("stay_ind_admission") == "y") & (F.col("stay_ind") == "n"), 1)
                    .otherwise(0).alias("blocked"), "patient_id"))


def inpatient_status_guarded_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guarded stay-flag load: an inpatient 'y' is never lowered to 'n' by a reload."""
    t = Tables(spark, base_dir)
    return guarded_status_frame(t.admissions, t.stay_segments, t.org_units).drop("patient_id")


INPATIENT_STATUS_GUARDED_LOAD_SQL = f"""
SELECT admission_id, stay_ind_admission AS previous_ind, stay_ind AS computed_ind,
       CASE WHEN stay_ind_admission = 'y' AND stay_ind = 'n' THEN 'y' ELSE stay_ind END AS loaded_ind,
       CASE WHEN stay_ind_admission = 'y' AND stay_ind = 'n' THEN 1 ELSE 0 END AS blocked
FROM ({INPATIENT_STATUS_SQL})
"""


def stay_regression_recheck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions the guarded load refused to lower, recomputed from all their segments and accepted."""
    t = Tables(spark, base_dir)
    guarded = guarded_status_frame(t.admissions, t.stay_segments, t.org_units)
    candidates = guarded.where(F.col("blocked") == 1).select("admission_id")
    adm = t.admissions.join(candidates, "admission_id", "left_semi")
    segs = t.stay_segments.join(candidates, "admission_id", "left_semi")
    return inpatient_status_frame(adm, segs, t.org_units).select(
        "admission_id", "patient_id", F.col("stay_ind").alias("accepted_ind"))


STAY_REGRESSION_RECHECK_SQL = f"""
SELECT admission_id, patient_id, stay_ind AS accepted_ind FROM ({INPATIENT_STATUS_SQL})
WHERE stay_ind_admission = 'y' AND stay_ind = 'n'
"""

ORPHAN_CUTOFF = "2026-03-15 00:00:00"


def stay_orphan_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions with orders but no row in the loaded stay fact, rebuilt with their stay flag."""
    t = Tables(spark, base_dir)
    status = inpatient_status_frame(t.admissions, t.stay_segments, t.org_units)
    loaded = status.where(F.col("admission_dttm") < ts_lit(ORPHAN_CUTOFF)).select("admission_id")
    ordered = t.order_roles.select("admission_id")
    return (status.join(ordered, "admission_id", "left_semi")
            .join(loaded, "admission_id", "left_anti"))


STAY_ORPHAN_REPAIR_SQL = f"""
SELECT * FROM ({INPATIENT_STATUS_SQL}) i
WHERE admission_id IN (SELECT admission_id FROM order_roles)
  AND admission_id NOT IN (SELECT admission_id FROM ({INPATIENT_STATUS_SQL})
                           WHERE admission_dttm < TIMESTAMP '2026-03-15 00:00:00')
"""

# ---------------------------------------------------------------- segments


def admission_location_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per admission, its live stay locations in time order as one comma-separated text."""
    live = live_segments(Tables(spark, base_dir).stay_segments)
    item = F.struct(F.col("start_dttm"), F.col("location_id"),
                    F.col("stop_dttm").isNull().alias("_open"), F.col("stop_dttm"))
    agg = live.groupBy("admission_id").agg(F.sort_array(F.collect_list(item)).alias("_segs"))
    return agg.select("admission_id",
                      F.array_join(F.transform("_segs", lambda s: s["location_id"]), ",").alias("location_path"),
                      F.size("_segs").cast("long").alias("segment_count"))


ADMISSION_LOCATION_PATH_SQL = f"""
SELECT admission_id,
       string_agg(location_id, ',' ORDER BY start_dttm, location_id, stop_dttm NULLS LAST) AS location_path,
       count(*) AS segment_count
FROM ({LIVE_SEGMENTS_SQL}) GROUP BY admission_id
"""


def stay_duration_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total live stay per admission, in seconds and as H:MM:SS (hours not wrapped)."""
    dur = stay_seconds_frame(Tables(spark, base_dir).stay_segments)
    return dur.select("admission_id", "total_seconds", hms("total_seconds").alias("total_hms"))


STAY_DURATION_TOTAL_SQL = f"""
SELECT admission_id, total_seconds,
       printf('%02d:%02d:%02d', total_seconds // 3600, (total_seconds % 3600) // 60, total_seconds % 60) AS total_hms
FROM ({STAY_SECONDS_SQL})
"""

# ---------------------------------------------------------------- census


def census_frame(adm: DataFrame, start: str = CENSUS_START, end: str = CENSUS_END) -> DataFrame:
    """(census_date, org_id, admission_id) for each day an inpatient admission is in the census.

    A day d counts when the admission is open at the end of d, or was admitted
    and discharged within d.  Candidate days come from ``sequence`` over the
    admission's own date span clipped to the report window, so the expansion
    is bounded by the window length; the exact predicate then filters them.
    """
    ip = adm.where((F.col("admission_type") == "IP") & ~clean_lower("status_cd").isin(DEAD_STATUSES))
    a_day, d_day = F.to_date("admission_dttm"), F.to_date("discharge_dttm")
    w_lo, w_hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    lo = F.greatest(w_lo, F.least(a_day, F.coalesce(d_day, a_day)))
    hi = F.when(d_day.isNull(), w_hi).otherwise(F.least(w_hi, F.greatest(a_day, d_day)))
    days = ip.where(lo <= hi).select("admission_id", "org_id", "admission_dttm", "discharge_dttm",
                                     F.explode(F.sequence(lo, hi)).alias("census_date"))
    d0 = F.col("census_date").cast("timestamp_ntz")
    d1 = F.date_add("census_date", 1).cast("timestamp_ntz")
    open_at_end = (F.col("admission_dttm") < d1) & (F.col("discharge_dttm").isNull() | (F.col("discharge_dttm") >= d1))
    same_day = (F.col("admission_dttm") >= d0) & (F.col("discharge_dttm") < d1)
    return days.where(open_at_end | same_day).select("census_date", "org_id", "admission_id")


def inpatient_census_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily census of inpatient admissions per ward over the first quarter of 2026."""
    cen = census_frame(Tables(spark, base_dir).admissions)
    # one census row per (day, admission): admission ids are unique, so distinct admissions = rows
    return cen.groupBy("census_date", "org_id").agg(F.count(F.lit(1)).alias("patient_count"))


CENSUS_SQL = """
SELECT CAST(d.d AS DATE) AS census_date, a.org_id, a.admission_id
FROM admissions a, range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) d(d)
WHERE a.admission_type = 'IP' AND lower(trim(a.status_cd)) NOT IN ('cancelled', 'nullified')
  AND ((a.admission_dttm < d.d + INTERVAL 1 DAY AND (a.discharge_dttm IS NULL OR a.discharge_dttm >= d.d + INTERVAL 1 DAY))
       OR (a.admission_dttm >= d.d AND a.discharge_dttm < d.d + INTERVAL 1 DAY))
"""

INPATIENT_CENSUS_DAILY_SQL = f"""
SELECT census_date, org_id, count(DISTINCT admission_id) AS patient_count FROM ({CENSUS_SQL}) GROUP BY 1, 2
"""

CHARGES_DAY = "2026-02-15"


def inpatient_daily_charges(spark: SparkSession, base_dir: str, day: str = CHARGES_DAY) -> DataFrame:
    """Charge lines of one day's census of inpatients not on public insurance: orders and drugs."""
    t = Tables(spark, base_dir)
    adm = t.admissions
    census = census_frame(adm, day, day).select("admission_id").distinct()
    payers = census.join(adm.where(F.col("payplan_id") != 71).select("admission_id"), "admission_id", "left_semi")
    orders = t.order_roles.join(payers, "admission_id", "left_semi")
    done = orders.groupBy("order_id").agg(
        F.max(clean_lower("status_cd").isin(DONE_ORDER_STATUSES)).alias("_done"),
        F.max("price").alias("_amount"), F.min("admission_id").alias("admission_id"))
    service = done.where("_done").select(
        "admission_id", F.lit("service").alias("line_source"), F.col("order_id").alias("line_ref"),
        F.col("_amount").cast("decimal(30,4)").alias("amount"))
    lines = (t.dispense_lines.join(payers, "admission_id", "left_semi")
             .where((F.col("line_type") == "dispense") & (clean_lower("status_cd") == "final"))
             .select("admission_id", "prescription_id", "order_id", "sequence_id", "payer_share", "patient_share")
             .distinct())
    drug = lines.select(
        "admission_id", F.lit("drug").alias("line_source"),
        F.concat_ws("-", "prescription_id", F.col("sequence_id").cast("string")).alias("line_ref"),
        F.when(F.col("payer_share") == 0, F.col("patient_share")).otherwise(F.col("payer_share"))
        .cast("decimal(30,4)").alias("amount"))
    return service.unionByName(drug)


INPATIENT_DAILY_CHARGES_SQL = f"""
WITH adm AS (SELECT DISTINCT c.admission_id FROM ({CENSUS_SQL}) c JOIN admissions a USING (admission_id)
             WHERE c.census_date = DATE '2026-02-15' AND a.payplan_id <> 71),
svc AS (SELECT order_id, min(admission_id) AS admission_id, max(price) AS amount,
               bool_or(lower(trim(status_cd)) IN ('final', 'verified')) AS done
        FROM order_roles WHERE admission_id IN (SELECT admission_id FROM adm) GROUP BY order_id),
drg AS (SELECT DISTINCT admission_id, prescription_id, order_id, sequence_id, payer_share, patient_share
        FROM dispense_lines WHERE admission_id IN (SELECT admission_id FROM adm)
          AND line_type = 'dispense' AND lower(trim(status_cd)) = 'final')
SELECT admission_id, 'service' AS line_source, order_id AS line_ref, CAST(amount AS DECIMAL(30,4)) AS amount
FROM svc WHERE done
UNION ALL
SELECT admission_id, 'drug', prescription_id || '-' || CAST(sequence_id AS VARCHAR),
       CAST(CASE WHEN payer_share = 0 THEN patient_share ELSE payer_share END AS DECIMAL(30,4))
FROM drg
"""

# ---------------------------------------------------------------- admission checks


def admission_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission counts per day, recording system and source inpatient flag (a monitoring log)."""
    return daily_volume(Tables(spark, base_dir).admissions, "admission_dttm", ["source_flag", "stay_ind"])


ADMISSION_DAILY_VOLUME_SQL = """
SELECT CAST(admission_dttm AS DATE) AS visit_date, source_flag, stay_ind, count(*) AS row_count
FROM admissions GROUP BY 1, 2, 3
"""

CHANGES_AS_OF = "2026-03-20"


def changed_admissions_frame(t: Tables, as_of: str = CHANGES_AS_OF) -> DataFrame:
    lo, hi = ts_lit(shift_days(as_of, -2)), ts_lit(as_of)
    adm, (segs,) = changed_entities(t.admissions, [t.stay_segments], ["admission_id"],
                                    lambda f: (f["updated_dttm"] >= lo) & (f["updated_dttm"] < hi))
    return inpatient_status_frame(adm, segs, t.org_units)


def changed_admissions_extract(spark: SparkSession, base_dir: str, as_of: str = CHANGES_AS_OF) -> DataFrame:
    """Admissions touched in the two days before ``as_of`` (directly or through a stay segment), with the flag from all segments."""
    return changed_admissions_frame(Tables(spark, base_dir), as_of)


CHANGED_ADMISSIONS_EXTRACT_SQL = f"""
SELECT * FROM ({INPATIENT_STATUS_SQL}) WHERE admission_id IN (
  SELECT admission_id FROM admissions
  WHERE updated_dttm >= TIMESTAMP '2026-03-18 00:00:00' AND updated_dttm < TIMESTAMP '2026-03-20 00:00:00'
  UNION
  SELECT admission_id FROM stay_segments
  WHERE updated_dttm >= TIMESTAMP '2026-03-18 00:00:00' AND updated_dttm < TIMESTAMP '2026-03-20 00:00:00')
"""


def target_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay-fact rows that the changed-admissions batch can touch, matched on the composite key."""
    t = Tables(spark, base_dir)
    target = inpatient_status_frame(t.admissions, t.stay_segments, t.org_units)
    batch = changed_admissions_frame(t)
    return extract_target_slice(target, batch, ["patient_id", "admission_id"]).select(
        "admission_id", "patient_id", "stay_ind", "source_flag")


TARGET_SLICE_SQL = f"""
SELECT t.admission_id, t.patient_id, t.stay_ind, t.source_flag FROM ({INPATIENT_STATUS_SQL}) t
WHERE EXISTS (SELECT 1 FROM ({CHANGED_ADMISSIONS_EXTRACT_SQL}) b
              WHERE b.patient_id = t.patient_id AND b.admission_id = t.admission_id)
"""


def source_scoped_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert of system 1's stay flags into a table both systems share; system 2's rows stay untouched."""
    t = Tables(spark, base_dir)
    status = inpatient_status_frame(t.admissions, t.stay_segments, t.org_units)
    target = status.select("admission_id", "source_flag", F.col("stay_ind_admission").alias("stay_ind"))
    source = status.where(F.col("source_flag") == 1).select("admission_id", "source_flag", "stay_ind")
    merged = upsert(target, source, ["admission_id", "source_flag"], scope={"source_flag": 1},
                    change_col="_change")
    return merged.select("admission_id", "source_flag", "stay_ind",
                         F.when(F.col("_change").isin(MODIFIED, INSERTED), 1).otherwise(0).alias("changed"))


SOURCE_SCOPED_UPSERT_SQL = f"""
SELECT admission_id, source_flag,
       CASE WHEN source_flag = 1 THEN stay_ind ELSE stay_ind_admission END AS stay_ind,
       CASE WHEN source_flag = 1 AND stay_ind IS DISTINCT FROM stay_ind_admission THEN 1 ELSE 0 END AS changed
FROM ({INPATIENT_STATUS_SQL})
"""

EARLIER_EXTRACT = "2026-03-01 00:00:00"


def whole_row_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay rows of the new extract absent from the earlier one (whole-row, NULL-safe, repeats kept)."""
    segs = Tables(spark, base_dir).stay_segments
    return rows_not_in(segs, segs.where(F.col("updated_dttm") < ts_lit(EARLIER_EXTRACT)))


WHOLE_ROW_DIFFERENCE_SQL = """
SELECT l.* FROM stay_segments l
WHERE NOT EXISTS (SELECT 1 FROM stay_segments r WHERE r.updated_dttm < TIMESTAMP '2026-03-01 00:00:00'
  AND r.admission_id IS NOT DISTINCT FROM l.admission_id AND r.patient_id IS NOT DISTINCT FROM l.patient_id
  AND r.location_id IS NOT DISTINCT FROM l.location_id AND r.in_org_id IS NOT DISTINCT FROM l.in_org_id
  AND r.start_dttm IS NOT DISTINCT FROM l.start_dttm AND r.stop_dttm IS NOT DISTINCT FROM l.stop_dttm
  AND r.status_cd IS NOT DISTINCT FROM l.status_cd AND r.created_dttm IS NOT DISTINCT FROM l.created_dttm
  AND r.updated_dttm IS NOT DISTINCT FROM l.updated_dttm)
"""

RECONCILED_AS_OF = "2026-04-01"


def admission_count_reconciliation(spark: SparkSession, base_dir: str, as_of: str = RECONCILED_AS_OF) -> DataFrame:
    """Per day of the month before ``as_of``, admission counts in the source against the loaded stay fact, with a mismatch flag."""
    t = Tables(spark, base_dir)
    lo, hi = map(ts_lit, previous_month(as_of))
    in_win = (F.col("admission_dttm") >= lo) & (F.col("admission_dttm") < hi)
    adm = t.admissions.where(in_win)
    src = clinical_admissions(adm, t.org_units).where(~clean_lower("status_cd").isin(DEAD_STATUSES))
    fact = inpatient_status_frame(adm, t.stay_segments, t.org_units)
    return reconcile_counts(src, fact, F.to_date("admission_dttm"), "admission_date")


ADMISSION_COUNT_RECONCILIATION_SQL = f"""
WITH nc AS (SELECT org_id FROM org_units WHERE org_id IN (687, 1872, 2418) OR parent_id IN (687, 1872, 2418)),
src AS (SELECT CAST(admission_dttm AS DATE) AS d, count(*) AS n FROM admissions
        WHERE org_id NOT IN (SELECT org_id FROM nc) AND lower(trim(status_cd)) NOT IN ('cancelled', 'nullified')
          AND admission_dttm >= TIMESTAMP '2026-03-01' AND admission_dttm < TIMESTAMP '2026-04-01' GROUP BY 1),
fct AS (SELECT CAST(admission_dttm AS DATE) AS d, count(*) AS n FROM ({INPATIENT_STATUS_SQL})
        WHERE admission_dttm >= TIMESTAMP '2026-03-01' AND admission_dttm < TIMESTAMP '2026-04-01' GROUP BY 1)
SELECT coalesce(src.d, fct.d) AS admission_date, coalesce(src.n, 0) AS source_count, coalesce(fct.n, 0) AS fact_count,
       CASE WHEN coalesce(src.n, 0) <> coalesce(fct.n, 0) THEN 1 ELSE 0 END AS mismatch
FROM src FULL JOIN fct ON src.d = fct.d
"""


def latest_visits_with_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient's visits at their latest admission time (ties kept)."""
    adm = Tables(spark, base_dir).admissions
    latest = top_rank(adm, ["patient_id"], [F.col("admission_dttm").desc()])
    return latest.select("patient_id", "admission_id", "admission_dttm", "org_id")


LATEST_VISITS_WITH_TIES_SQL = """
SELECT patient_id, admission_id, admission_dttm, org_id FROM admissions a
WHERE admission_dttm = (SELECT max(admission_dttm) FROM admissions b WHERE b.patient_id = a.patient_id)
"""
