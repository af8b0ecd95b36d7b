"""One stay fact that all stay jobs load into, and the history of its flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import ts_lit
from wardbook.plans import stays
from wardbook.plans.common import clinical_admissions
from wardbook.session import scratch_path
from wardbook.sources.stored import StoredTable
from wardbook.sources.tables import Tables

#: The jobs in the order in which they load; a job's place is the number of its version.
JOBS = ["initial", "guarded", "recheck", "orphans", "second_system"]


def stay_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, "admission_id bigint, stay_ind string", F.pmod(F.xxhash64("admission_id"), F.lit(16)))


def stay_flags(spark: SparkSession, base_dir: str, job: str, loaded: DataFrame) -> DataFrame:
    """``(admission_id, stay_ind)`` as one job gives them; some only for admissions that the first job ``loaded``."""
    if job == "initial":
        t = Tables(spark, base_dir)
        rows = clinical_admissions(t.admissions, t.org_units).where(F.col("admission_dttm") < ts_lit(stays.ORPHAN_CUTOFF))
    elif job == "guarded":
        rows = stays.inpatient_status_guarded_load(spark, base_dir).withColumnRenamed("loaded_ind", "stay_ind")
    elif job == "recheck":
        rows = stays.stay_regression_recheck(spark, base_dir).withColumnRenamed("accepted_ind", "stay_ind")
    elif job == "orphans":
        rows = stays.stay_orphan_repair(spark, base_dir)
    else:
        rows = stays.second_system_stay_status(spark, base_dir)
    if job in ("guarded", "recheck"):
        rows = rows.join(loaded.select("admission_id"), "admission_id", "left_semi")
    return rows.select("admission_id", "stay_ind").distinct()


def load_stays(fact: StoredTable, base_dir: str, job: str) -> dict[str, int] | None:
    """Load one job into the stored stay fact; returns its totals, or None if it was done before."""
    return fact.merge(stay_flags(fact.spark, base_dir, job, fact.read(before=1)), ["admission_id"], JOBS.index(job), moving=False)


def flag_history(fact: StoredTable) -> DataFrame:
    """Each flag that a job added or changed: up to any job, an admission's last ``new_ind`` is the fact's state after it."""
    step = F.col("version").cast("int")
    return fact.changes().select(
        step.alias("step_no"), F.get(F.array(*map(F.lit, JOBS)), step).alias("job"), "after.admission_id",
        F.col("before.stay_ind").alias("old_ind"), F.col("after.stay_ind").alias("new_ind"))


def stay_fact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of the stay fact after all jobs loaded into it."""
    fact = stay_table(spark, scratch_path(spark, "stay-fact"))
    for job in JOBS:
        load_stays(fact, base_dir, job)
    return flag_history(fact)


STAY_FACT_HISTORY_SQL = f"""
WITH s0 AS (SELECT admission_id, stay_ind_admission AS ind FROM ({stays.INPATIENT_STATUS_SQL})
            WHERE admission_dttm < TIMESTAMP '2026-03-15 00:00:00'),
loads AS (SELECT 0 AS step_no, 'initial' AS job, admission_id, ind FROM s0
  UNION ALL SELECT 1, 'guarded', admission_id, loaded_ind FROM ({stays.INPATIENT_STATUS_GUARDED_LOAD_SQL}) JOIN s0 USING (admission_id)
  UNION ALL SELECT 2, 'recheck', admission_id, accepted_ind FROM ({stays.STAY_REGRESSION_RECHECK_SQL}) JOIN s0 USING (admission_id)
  UNION ALL SELECT 3, 'orphans', admission_id, stay_ind FROM ({stays.STAY_ORPHAN_REPAIR_SQL})
  UNION ALL SELECT 4, 'second_system', admission_id, stay_ind FROM ({stays.SECOND_SYSTEM_STAY_STATUS_SQL})),
seen AS (SELECT *, lag(ind) OVER w AS old_ind, row_number() OVER w AS n FROM loads WINDOW w AS (PARTITION BY admission_id ORDER BY step_no))
SELECT step_no, job, admission_id, old_ind, ind AS new_ind FROM seen WHERE n = 1 OR ind IS DISTINCT FROM old_ind
"""
