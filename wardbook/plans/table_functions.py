"""Parts of the warehouse that SQL can ask for as of any date, and reports written with them.

``register`` makes two table functions known to a session, for use by analysts:

    SELECT * FROM active_staff(DATE '2026-02-28');
    SELECT * FROM ward_census(DATE '2026-02-28');
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.tables import Tables

MONTH_ENDS = ("2026-01-31", "2026-02-28", "2026-03-31")

ACTIVE_STAFF = """
CREATE OR REPLACE TEMPORARY FUNCTION active_staff(as_of DATE COMMENT 'hired by then and still active')
RETURNS TABLE (employee_id BIGINT, profession_cd STRING, org_id BIGINT)
RETURN SELECT employee_id, profession_cd, org_id FROM hospital_staff
       WHERE lower(trim(status_cd)) = 'active' AND hired_date <= as_of
"""
WARD_CENSUS = """
CREATE OR REPLACE TEMPORARY FUNCTION ward_census(day DATE COMMENT 'inpatients at its end, or admitted and discharged within it')
RETURNS TABLE (org_id BIGINT, patient_count BIGINT)
RETURN SELECT org_id, count(DISTINCT admission_id) FROM hospital_admissions
       WHERE admission_type = 'IP' AND lower(trim(status_cd)) NOT IN ('cancelled', 'nullified')
         AND (admission_dttm < CAST(date_add(day, 1) AS TIMESTAMP_NTZ)
              AND (discharge_dttm IS NULL OR discharge_dttm >= CAST(date_add(day, 1) AS TIMESTAMP_NTZ))
              OR admission_dttm >= CAST(day AS TIMESTAMP_NTZ) AND discharge_dttm < CAST(date_add(day, 1) AS TIMESTAMP_NTZ))
       GROUP BY org_id
"""


def register(spark: SparkSession, base_dir: str) -> None:
    """Make ``active_staff`` and ``ward_census`` callable from SQL, over the sources in ``base_dir``."""
    t = Tables(spark, base_dir)
    for name in ("staff", "admissions", "org_units"):
        getattr(t, name).createOrReplaceTempView(f"hospital_{name}")
    spark.sql(ACTIVE_STAFF)
    spark.sql(WARD_CENSUS)


def ward_nurse_ratio(spark: SparkSession, base_dir: str, dates: tuple[str, ...] = MONTH_ENDS) -> DataFrame:
    """Patients per nurse on each ward at the given dates; NULL where a ward has no nurses."""
    register(spark, base_dir)
    return spark.sql(" UNION ALL ".join(f"""
SELECT DATE '{day}' AS report_date, w.org_id, coalesce(n.nurses, 0) AS nurses, coalesce(c.patient_count, 0) AS patients,
       CAST(coalesce(c.patient_count, 0) AS DOUBLE) / nullif(n.nurses, 0) AS patients_per_nurse
FROM hospital_org_units w
LEFT JOIN (SELECT org_id, count(*) AS nurses FROM active_staff(DATE '{day}')
           WHERE profession_cd IN ('NURSE', 'MIDWIFE') GROUP BY org_id) n ON n.org_id = w.org_id
LEFT JOIN ward_census(DATE '{day}') c ON c.org_id = w.org_id
WHERE w.org_type = 'ward'""" for day in dates))


WARD_NURSE_RATIO_SQL = """
WITH d AS (SELECT unnest([DATE '2026-01-31', DATE '2026-02-28', DATE '2026-03-31']) AS report_date),
k AS (SELECT report_date, org_id,
        (SELECT count(*) FROM staff s WHERE s.org_id = w.org_id AND lower(trim(status_cd)) = 'active' AND hired_date <= report_date
           AND profession_cd IN ('NURSE', 'MIDWIFE')) AS nurses,
        (SELECT count(DISTINCT admission_id) FROM admissions a WHERE a.org_id = w.org_id AND admission_type = 'IP'
           AND lower(trim(status_cd)) NOT IN ('cancelled', 'nullified')
           AND (CAST(admission_dttm AS DATE) <= report_date AND (discharge_dttm IS NULL OR CAST(discharge_dttm AS DATE) > report_date)
                OR CAST(admission_dttm AS DATE) >= report_date AND CAST(discharge_dttm AS DATE) <= report_date)) AS patients
      FROM d, org_units w WHERE org_type = 'ward')
SELECT *, CASE WHEN nurses > 0 THEN patients / nurses END AS patients_per_nurse FROM k
"""
