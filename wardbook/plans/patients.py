"""Patient master-data jobs: the type-2 patient dimension and its publication,
the cleansed dimension, snapshot diffs and type-1 merges, load reports,
duplicate-registration clusters, and patient-derived admission attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.scalar import collapse_blanks, missing_text, ts_lit, valid_nik, digits_only
from wardbook.operators.graph import connected_components
from wardbook.operators import quality
from wardbook.operators.load import (INSERTED, MODIFIED, UNCHANGED, assign_surrogate_keys, diff, upsert,
                                     versions_from_history)
from wardbook.operators.relational import asof_join, broadcast_small
from wardbook.plans.common import PATIENT_TRACKED, latest_patient_rows, non_clinical_units, reuse
from wardbook.sources.tables import Tables

DIMENSION_COLUMNS = ["sk", "patient_id", "medical_no", "patient_nm", "nik", "address", "phone_no", "status_cd",
                     "valid_from", "valid_to", "is_current"]
SNAPSHOT_CUTOFF = "2026-03-01 00:00:00"
LAST_PUBLICATION = "2026-03-01 00:00:00"
UPSERT_RUN_TS = "2026-04-01 00:00:00"

# ---------------------------------------------------------------- type-2 dimension


def patient_versions(feed: DataFrame) -> DataFrame:
    """All type-2 versions of every patient with consecutive surrogate keys."""
    return reuse("patient_versions", feed, _patient_versions)


def _patient_versions(feed: DataFrame) -> DataFrame:
    versions = versions_from_history(feed, ["patient_id"], PATIENT_TRACKED, "updated_dttm")
    return assign_surrogate_keys(versions, ["valid_from", "patient_id", *PATIENT_TRACKED], sk="sk")


def patient_dimension_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 patient dimension built from the change feed: one version per change of tracked values."""
    return patient_versions(Tables(spark, base_dir).patient_feed).select(*DIMENSION_COLUMNS)


_T = PATIENT_TRACKED
_ORDER_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in _T)
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _T)
_LAGS = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _T)

PATIENT_VERSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT patient_id, {", ".join(_T)}, updated_dttm FROM patient_feed),
o AS (SELECT r.*, row_number() OVER w AS rn, {_LAGS}
      FROM r WINDOW w AS (PARTITION BY patient_id ORDER BY updated_dttm ASC, {_ORDER_ASC})),
v AS (SELECT * FROM o WHERE rn = 1 OR {_CHANGED})
SELECT row_number() OVER (ORDER BY updated_dttm ASC, patient_id ASC, {_ORDER_ASC}) AS sk,
       patient_id, {", ".join(_T)}, updated_dttm AS valid_from,
       lead(updated_dttm) OVER (PARTITION BY patient_id ORDER BY updated_dttm ASC, {_ORDER_ASC}) AS valid_to,
       CASE WHEN lead(updated_dttm) OVER (PARTITION BY patient_id ORDER BY updated_dttm ASC, {_ORDER_ASC}) IS NULL
            THEN 1 ELSE 0 END AS is_current
FROM v
"""

PATIENT_DIMENSION_SCD2_SQL = f"SELECT {', '.join(DIMENSION_COLUMNS)} FROM ({PATIENT_VERSIONS_SQL})"

LATEST_PATIENT_SQL = f"""
SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY patient_id ORDER BY updated_dttm DESC,
        {", ".join(f"{c} DESC NULLS LAST" for c in _T)}) AS rn_latest FROM patient_feed f) WHERE rn_latest = 1
"""


def patient_dimension_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension versions opened or closed since the last publication, to copy by surrogate key."""
    dim = patient_versions(Tables(spark, base_dir).patient_feed)
    pub = ts_lit(LAST_PUBLICATION)
    action = (F.when(F.col("valid_from") >= pub, "open")
              .when((F.col("valid_from") < pub) & (F.col("valid_to") >= pub), "close"))
    return (dim.select("sk", "patient_id", "valid_from", "valid_to", "is_current", action.alias("action"))
            .where(F.col("action").isNotNull()))


PATIENT_DIMENSION_PUBLISH_SQL = f"""
SELECT sk, patient_id, valid_from, valid_to, is_current,
       CASE WHEN valid_from >= TIMESTAMP '2026-03-01 00:00:00' THEN 'open' ELSE 'close' END AS action
FROM ({PATIENT_VERSIONS_SQL})
WHERE valid_from >= TIMESTAMP '2026-03-01 00:00:00' OR valid_to >= TIMESTAMP '2026-03-01 00:00:00'
"""

# ---------------------------------------------------------------- cleansed dimension


def _clean_name(c: str):
    t = F.upper(collapse_blanks(c))
    return F.when((t != "") & (t != "-") & ~t.rlike("[0-9]"), t)


def cleanse_patients(current: DataFrame) -> DataFrame:
    """Null out invalid demographics of current patient rows; other columns unchanged."""
    email = F.trim("email")
    address = F.trim("address")
    gender = F.upper(F.trim("gender_cd"))
    return current.select(
        "patient_id", "medical_no", _clean_name("patient_nm").alias("patient_nm"),
        _clean_name("mother_nm").alias("mother_nm"), valid_nik("nik").alias("nik"),
        F.when(gender.isin("M", "F"), gender).alias("gender_cd"),
        F.when(F.col("birth_dttm") >= ts_lit("1900-01-01 00:00:00"), F.col("birth_dttm")).alias("birth_dttm"),
        F.when(F.col("religion_id") != 0, F.col("religion_id")).alias("religion_id"),
        F.when(email.contains("@") & (F.lower(email) != "none"), email).alias("email"),
        F.when((address != "") & (address != "-"), address).alias("address"),
        "status_cd", "death_dttm")


def patient_dimension_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleansed demographic row per patient from its current version."""
    return cleanse_patients(latest_patient_rows(Tables(spark, base_dir).patient_feed))


def _sql_name(c):
    t = f"upper(regexp_replace(trim({c}), ' +', ' ', 'g'))"
    return f"CASE WHEN {t} <> '' AND {t} <> '-' AND NOT regexp_matches({t}, '[0-9]') THEN {t} END"


CLEANSED_PATIENTS_SQL = f"""
SELECT patient_id, medical_no, {_sql_name('patient_nm')} AS patient_nm, {_sql_name('mother_nm')} AS mother_nm,
       CASE WHEN regexp_full_match(trim(nik), '[0-9]{{16}}') AND trim(nik) <> '0000000000000000' THEN trim(nik) END AS nik,
       CASE WHEN upper(trim(gender_cd)) IN ('M', 'F') THEN upper(trim(gender_cd)) END AS gender_cd,
       CASE WHEN birth_dttm >= TIMESTAMP '1900-01-01' THEN birth_dttm END AS birth_dttm,
       CASE WHEN religion_id <> 0 THEN religion_id END AS religion_id,
       CASE WHEN contains(trim(email), '@') AND lower(trim(email)) <> 'none' THEN trim(email) END AS email,
       CASE WHEN trim(address) NOT IN ('', '-') THEN trim(address) END AS address,
       status_cd, death_dttm
FROM ({LATEST_PATIENT_SQL})
"""
PATIENT_DIMENSION_CLEANSE_SQL = CLEANSED_PATIENTS_SQL

# ---------------------------------------------------------------- snapshot diff and type-1 merge


def snapshot_and_extract(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Earlier warehouse snapshot and new extract, each the latest row per patient of its period."""
    cut = ts_lit(SNAPSHOT_CUTOFF)
    cols = ["patient_id", *PATIENT_TRACKED]
    target = latest_patient_rows(feed.where(F.col("updated_dttm") < cut)).select(*cols)
    source = latest_patient_rows(feed.where(F.col("updated_dttm") >= cut)).select(*cols)
    return target, source


def snapshot_diff_frame(feed: DataFrame) -> DataFrame:
    target, source = snapshot_and_extract(feed)
    return diff(source, target, ["patient_id"], PATIENT_TRACKED)


def patient_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each patient of the new extract classified inserted, modified or unchanged against the snapshot."""
    return snapshot_diff_frame(Tables(spark, base_dir).patient_feed).select("patient_id", "change_type")


_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in _T)
_LATEST_BEFORE = LATEST_PATIENT_SQL.replace(
    "FROM patient_feed f", "FROM patient_feed f WHERE updated_dttm < TIMESTAMP '2026-03-01 00:00:00'")
_LATEST_AFTER = LATEST_PATIENT_SQL.replace(
    "FROM patient_feed f", "FROM patient_feed f WHERE updated_dttm >= TIMESTAMP '2026-03-01 00:00:00'")

PATIENT_SNAPSHOT_DIFF_SQL = f"""
SELECT s.patient_id, CASE WHEN t.patient_id IS NULL THEN 'inserted' WHEN {_SAME} THEN 'unchanged'
                          ELSE 'modified' END AS change_type
FROM ({_LATEST_AFTER}) s LEFT JOIN ({_LATEST_BEFORE}) t ON s.patient_id = t.patient_id
"""

UPSERT_VALUES = ["medical_no", "patient_nm", "nik", "address", "phone_no", "status_cd"]


def patient_upsert_type1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-1 merge of the new extract into the snapshot, stamping inserted and updated rows only."""
    target, source = snapshot_and_extract(Tables(spark, base_dir).patient_feed)
    target = (target.withColumn("inserted_ts", ts_lit(SNAPSHOT_CUTOFF))
              .withColumn("updated_ts", F.lit(None).cast("timestamp_ntz")))
    merged = upsert(target, source, ["patient_id"], compare=PATIENT_TRACKED,
                    audit=("inserted_ts", "updated_ts"), run_ts=ts_lit(UPSERT_RUN_TS))
    return merged.select("patient_id", *UPSERT_VALUES, "inserted_ts", "updated_ts")


PATIENT_UPSERT_TYPE1_SQL = f"""
WITH s AS ({_LATEST_AFTER}), t AS ({_LATEST_BEFORE})
SELECT coalesce(s.patient_id, t.patient_id) AS patient_id,
       {", ".join(f"CASE WHEN s.patient_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in UPSERT_VALUES)},
       CASE WHEN t.patient_id IS NULL THEN TIMESTAMP '2026-04-01 00:00:00'
            ELSE TIMESTAMP '2026-03-01 00:00:00' END AS inserted_ts,
       CASE WHEN t.patient_id IS NOT NULL AND s.patient_id IS NOT NULL AND NOT ({_SAME})
            THEN TIMESTAMP '2026-04-01 00:00:00' END AS updated_ts
FROM s FULL JOIN t ON s.patient_id = t.patient_id
"""


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of inserted, modified and unchanged patients of one load (all three always reported)."""
    d = snapshot_diff_frame(Tables(spark, base_dir).patient_feed)
    return quality.load_summary(d, [INSERTED, MODIFIED, UNCHANGED])


LOAD_SUMMARY_SQL = f"""
SELECT k.change_type, coalesce(n, 0) AS total
FROM (VALUES ('inserted'), ('modified'), ('unchanged')) k(change_type)
LEFT JOIN (SELECT change_type, count(*) AS n FROM ({PATIENT_SNAPSHOT_DIFF_SQL}) GROUP BY 1) c USING (change_type)
"""


def column_diff_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """For patients classified modified: how many differ in each tracked column."""
    target, source = snapshot_and_extract(Tables(spark, base_dir).patient_feed)
    return quality.column_diff(source, target, ["patient_id"], PATIENT_TRACKED)


COLUMN_DIFF_PROFILE_SQL = f"""
WITH s AS ({_LATEST_AFTER}), t AS ({_LATEST_BEFORE})
SELECT column_name, count(*) AS diff_count FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name FROM s JOIN t USING (patient_id) WHERE s.{c} IS DISTINCT FROM t.{c}" for c in _T)}
) GROUP BY column_name
"""


def change_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five smallest modified and inserted patient ids of a load, for review."""
    d = snapshot_diff_frame(Tables(spark, base_dir).patient_feed).where(
        F.col("change_type").isin(MODIFIED, INSERTED))
    w = Window.partitionBy("change_type").orderBy("patient_id")
    return (d.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= 5)
            .select("change_type", "rank_no", "patient_id"))


CHANGE_SAMPLE_SQL = f"""
SELECT change_type, rank_no, patient_id FROM (
  SELECT change_type, patient_id, CAST(row_number() OVER (PARTITION BY change_type ORDER BY patient_id) AS INT) AS rank_no
  FROM ({PATIENT_SNAPSHOT_DIFF_SQL}) WHERE change_type IN ('modified', 'inserted')) WHERE rank_no <= 5
"""

# ---------------------------------------------------------------- duplicate registrations


def mpi_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient ids linked, however transitively, by a shared national id or phone number."""
    feed = Tables(spark, base_dir).patient_feed
    nik = valid_nik("nik")
    phone = digits_only("phone_no")
    tokens = feed.select("patient_id", F.concat(F.lit("n:"), nik).alias("token")).unionByName(
        feed.select("patient_id", F.when(F.length(phone) >= 10, F.concat(F.lit("p:"), phone)).alias("token")))
    comp = connected_components(tokens.where(F.col("token").isNotNull()), "patient_id", "token")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("patient_id", F.col("component").alias("cluster_id"), "cluster_size"))


# ---------------------------------------------------------------- patient-derived admission attributes


def test_patient_exclusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits without those of test patients (patients seen at non-clinical units); unknown numbers kept."""
    t = Tables(spark, base_dir)
    numbers = latest_patient_rows(t.patient_feed).select("patient_id", F.trim("medical_no").alias("medical_no"))
    units = broadcast_small(non_clinical_units(t.org_units).withColumn("_test_unit", F.lit(True)))
    visits = (t.admissions.select("admission_id", "patient_id", "org_id").join(numbers, "patient_id", "left")
              .join(units, "org_id", "left"))
    # a medical number is blocked when any visit carrying it was at a non-clinical unit; one pass
    # over the visits, grouped by number (a number belongs to few patients)
    blocked = F.max(F.coalesce("_test_unit", F.lit(False))).over(Window.partitionBy("medical_no"))
    return (visits.withColumn("_blocked", blocked)
            .where(F.col("medical_no").isNull() | ~F.col("_blocked"))
            .select("admission_id", "patient_id", "medical_no"))


TEST_PATIENT_EXCLUSION_SQL = f"""
WITH nc AS (SELECT org_id FROM org_units WHERE org_id IN (687, 1872, 2418) OR parent_id IN (687, 1872, 2418)),
num AS (SELECT patient_id, trim(medical_no) AS medical_no FROM ({LATEST_PATIENT_SQL})),
v AS (SELECT a.admission_id, a.patient_id, a.org_id, n.medical_no FROM admissions a LEFT JOIN num n USING (patient_id)),
bl AS (SELECT DISTINCT medical_no FROM v WHERE org_id IN (SELECT org_id FROM nc) AND medical_no IS NOT NULL)
SELECT admission_id, patient_id, medical_no FROM v
WHERE medical_no IS NULL OR medical_no NOT IN (SELECT medical_no FROM bl)
"""


def patient_card_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insurance card per visit, missing ones filled from the patient's first known card."""
    adm = Tables(spark, base_dir).admissions
    card = F.when(~missing_text("card_no"), F.trim("card_no"))
    visits = adm.select("admission_id", "patient_id", "admission_dttm", card.alias("card"))
    first = (visits.where(F.col("card").isNotNull()).groupBy("patient_id")
             .agg(F.min_by("card", F.struct("admission_dttm", "admission_id")).alias("_first")))
    return visits.join(first, "patient_id", "left").select(
        "admission_id", "patient_id", F.coalesce("card", "_first").alias("filled_card_no"))


PATIENT_CARD_FILL_SQL = """
WITH v AS (SELECT admission_id, patient_id, admission_dttm,
                  CASE WHEN card_no IS NULL OR trim(card_no) IN ('', '-') THEN NULL ELSE trim(card_no) END AS card
           FROM admissions),
f AS (SELECT patient_id, arg_min(card, (admission_dttm, admission_id)) AS first_card FROM v
      WHERE card IS NOT NULL GROUP BY patient_id)
SELECT admission_id, patient_id, coalesce(card, first_card) AS filled_card_no FROM v LEFT JOIN f USING (patient_id)
"""


def admission_dimension_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each admission with the patient version valid at admission time and the current version."""
    t = Tables(spark, base_dir)
    dim = patient_versions(t.patient_feed).select("sk", "patient_id", "valid_from", "valid_to", "is_current")
    # among versions opened at the same instant only the last one has a non-empty validity range
    starts = dim.groupBy("patient_id", "valid_from").agg(F.max("sk").alias("sk_at_admission"))
    adm = t.admissions.select("admission_id", "patient_id", "admission_dttm")
    at = asof_join(adm, starts, ["patient_id"], "admission_dttm", "valid_from", ["sk_at_admission"])
    cur = dim.where(F.col("is_current") == 1).select("patient_id", F.col("sk").alias("sk_current"))
    return at.join(cur, "patient_id", "left").select("admission_id", "patient_id", "sk_at_admission", "sk_current")


ADMISSION_DIMENSION_KEYS_SQL = f"""
WITH d AS ({PATIENT_VERSIONS_SQL})
SELECT a.admission_id, a.patient_id,
       (SELECT max(sk) FROM d WHERE d.patient_id = a.patient_id AND d.valid_from <= a.admission_dttm
          AND (d.valid_to IS NULL OR a.admission_dttm < d.valid_to)) AS sk_at_admission,
       (SELECT max(sk) FROM d WHERE d.patient_id = a.patient_id AND d.is_current = 1) AS sk_current
FROM admissions a
"""


MPI_DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE tok AS (
  SELECT patient_id, 'n:' || trim(nik) AS token FROM patient_feed
  WHERE regexp_full_match(trim(nik), '[0-9]{16}') AND trim(nik) <> '0000000000000000'
  UNION
  SELECT patient_id, 'p:' || regexp_replace(phone_no, '[^0-9]', '', 'g') FROM patient_feed
  WHERE length(regexp_replace(phone_no, '[^0-9]', '', 'g')) >= 10),
e AS (SELECT DISTINCT a.patient_id AS p, b.patient_id AS q FROM tok a JOIN tok b USING (token)),
reach(p, q) AS (SELECT p, q FROM e UNION SELECT reach.p, e.q FROM reach JOIN e ON reach.q = e.p)
SELECT p AS patient_id, min(q) AS cluster_id, count(DISTINCT q) AS cluster_size
FROM reach GROUP BY p HAVING count(DISTINCT q) >= 2
"""
