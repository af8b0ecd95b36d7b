"""Staff jobs: daily attendance from two time clocks, active headcount per
profession group, and the stacked per-profession staffing mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, date_lit, hms, seconds_between
from wardbook.sources.tables import Tables

HEADCOUNT_AS_OF = "2026-03-31"
# Profession codes in their fixed reporting order (the mart's source numbers 1..13).
PROFESSIONS = ["DR_SPEC", "DR_GEN", "DENTIST", "NURSE", "MIDWIFE", "PHARMACIST", "LAB_TECH", "RADIOGRAPHER",
               "NUTRITIONIST", "PHYSIO", "SANITARIAN", "OTHER_HEALTH", "NON_MEDICAL"]
# Profession code to reporting group; any other code, or none, is 'unknown'.
PROFESSION_GROUPS = {
    "DR_SPEC": "medical", "DR_GEN": "medical", "DENTIST": "medical",
    "NURSE": "nursing", "MIDWIFE": "nursing",
    "PHARMACIST": "allied_health", "LAB_TECH": "allied_health", "RADIOGRAPHER": "allied_health",
    "NUTRITIONIST": "allied_health", "PHYSIO": "allied_health", "SANITARIAN": "allied_health",
    "OTHER_HEALTH": "allied_health",
    "NON_MEDICAL": "non_medical",
}
GROUPS = ["medical", "nursing", "allied_health", "non_medical", "unknown"]


def _midnight_missing(c):
    return F.when(F.date_format(c, "HH:mm:ss") != "00:00:00", c)


def attendance_frame(punches: DataFrame, staff: DataFrame) -> DataFrame:
    a = (punches.where(F.col("device_cd") == "A").groupBy("employee_id", "work_date")
         .agg(F.min("clock_in").alias("a_in"), F.max("clock_out").alias("a_out")))
    nip = F.regexp_replace("nip", r"\s", "")
    b_raw = punches.where(F.col("device_cd") == "B").withColumn("nip", nip).where(F.col("nip") != "")
    ids = staff.select("nip", "employee_id")
    b = (b_raw.drop("employee_id").join(ids, "nip").groupBy("employee_id", "work_date")
         .agg(F.min("clock_in").alias("b_in"), F.min("clock_out").alias("b_out")))
    j = a.join(b, ["employee_id", "work_date"], "full")
    a_in, a_out, b_in, b_out = [_midnight_missing(F.col(c)) for c in ("a_in", "a_out", "b_in", "b_out")]
    start = F.least(a_in, b_in)
    stop = F.greatest(a_out, b_out)
    start_src = F.when(a_in.isNotNull() & (b_in.isNull() | (a_in <= b_in)), "A").when(b_in.isNotNull(), "B")
    stop_src = F.when(a_out.isNotNull() & (b_out.isNull() | (a_out >= b_out)), "A").when(b_out.isNotNull(), "B")
    out = j.select("employee_id", "work_date", start.alias("start_time"), stop.alias("stop_time"),
                   start_src.alias("start_source"), stop_src.alias("stop_source"))
    same = (F.col("start_source") == F.col("stop_source")) & (F.col("start_time") == F.col("stop_time"))
    out = (out.withColumn("_same", F.coalesce(same, F.lit(False)))
           .withColumn("stop_time", F.when(~F.col("_same"), F.col("stop_time")))
           .withColumn("stop_source", F.when(~F.col("_same"), F.col("stop_source"))).drop("_same"))
    secs = seconds_between("start_time", "stop_time")
    hours = F.when(secs > 0, hms(secs)).otherwise("00:00:00")
    return (out.withColumn("work_hours", hours)
            .where(F.col("start_time").isNotNull() | F.col("stop_time").isNotNull()))


def staff_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily attendance per employee from both clocks: earliest start, latest stop, sources and hours."""
    t = Tables(spark, base_dir)
    return attendance_frame(t.attendance_punches, t.staff)


STAFF_ATTENDANCE_SQL = """
WITH a AS (SELECT employee_id, work_date, min(clock_in) AS a_in, max(clock_out) AS a_out
           FROM attendance_punches WHERE device_cd = 'A' GROUP BY 1, 2),
b AS (SELECT s.employee_id, p.work_date, min(p.clock_in) AS b_in, min(p.clock_out) AS b_out
      FROM attendance_punches p JOIN staff s ON s.nip = regexp_replace(p.nip, '\\s', '', 'g')
      WHERE p.device_cd = 'B' AND regexp_replace(p.nip, '\\s', '', 'g') <> '' GROUP BY 1, 2),
j AS (SELECT coalesce(a.employee_id, b.employee_id) AS employee_id, coalesce(a.work_date, b.work_date) AS work_date,
        CASE WHEN strftime(a_in, '%H:%M:%S') <> '00:00:00' THEN a_in END AS ai,
        CASE WHEN strftime(a_out, '%H:%M:%S') <> '00:00:00' THEN a_out END AS ao,
        CASE WHEN strftime(b_in, '%H:%M:%S') <> '00:00:00' THEN b_in END AS bi,
        CASE WHEN strftime(b_out, '%H:%M:%S') <> '00:00:00' THEN b_out END AS bo
      FROM a FULL JOIN b ON a.employee_id = b.employee_id AND a.work_date = b.work_date),
k AS (SELECT employee_id, work_date, least(ai, bi) AS st, greatest(ao, bo) AS sp,
        CASE WHEN ai IS NOT NULL AND (bi IS NULL OR ai <= bi) THEN 'A' WHEN bi IS NOT NULL THEN 'B' END AS ss,
        CASE WHEN ao IS NOT NULL AND (bo IS NULL OR ao >= bo) THEN 'A' WHEN bo IS NOT NULL THEN 'B' END AS ps FROM j),
m AS (SELECT employee_id, work_date, st AS start_time,
        CASE WHEN ss = ps AND st = sp THEN NULL ELSE sp END AS stop_time, ss AS start_source,
        CASE WHEN ss = ps AND st = sp THEN NULL ELSE ps END AS stop_source FROM k)
SELECT *, CASE WHEN start_time IS NOT NULL AND stop_time IS NOT NULL AND stop_time > start_time THEN
   printf('%02d:%02d:%02d', ((epoch_us(stop_time) - epoch_us(start_time)) // 1000000) // 3600,
          (((epoch_us(stop_time) - epoch_us(start_time)) // 1000000) % 3600) // 60,
          ((epoch_us(stop_time) - epoch_us(start_time)) // 1000000) % 60) ELSE '00:00:00' END AS work_hours
FROM m WHERE start_time IS NOT NULL OR stop_time IS NOT NULL
"""


def active_staff(staff: DataFrame, as_of: str = HEADCOUNT_AS_OF) -> DataFrame:
    return staff.where((clean_lower("status_cd") == "active") & (F.col("hired_date") <= date_lit(as_of)))


def staff_headcount(spark: SparkSession, base_dir: str, as_of: str = HEADCOUNT_AS_OF) -> DataFrame:
    """Active staff on the report date per profession group, every group reported (0 allowed)."""
    staff = active_staff(Tables(spark, base_dir).staff, as_of)
    mapping = F.create_map(*[F.lit(x) for kv in PROFESSION_GROUPS.items() for x in kv])
    group = F.coalesce(F.try_element_at(mapping, F.col("profession_cd")), F.lit("unknown"))
    counts = staff.groupBy(group.alias("employee_group")).agg(F.count(F.lit(1)).alias("total"))
    groups = spark.createDataFrame([(g,) for g in GROUPS], "employee_group string")
    return groups.join(counts, "employee_group", "left").select(
        date_lit(as_of).alias("report_date"), "employee_group",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"))


STAFF_HEADCOUNT_SQL = f"""
WITH s AS (SELECT CASE {" ".join(f"WHEN profession_cd = '{k}' THEN '{v}'" for k, v in PROFESSION_GROUPS.items())}
                  ELSE 'unknown' END AS g FROM staff
           WHERE lower(trim(status_cd)) = 'active' AND hired_date <= DATE '2026-03-31')
SELECT DATE '2026-03-31' AS report_date, k.g AS employee_group, count(s.g) AS total
FROM (VALUES {", ".join(f"('{g}')" for g in GROUPS)}) k(g) LEFT JOIN s ON s.g = k.g GROUP BY k.g
"""


def staffing_mart(spark: SparkSession, base_dir: str, as_of: str = HEADCOUNT_AS_OF) -> DataFrame:
    """Per-profession active staff counts stacked into one mart, tagged with their list position.

    One aggregation over the staff table is joined to the fixed profession
    list, instead of one query per profession view.
    """
    staff = active_staff(Tables(spark, base_dir).staff, as_of)
    counts = staff.groupBy("profession_cd").agg(F.count(F.lit(1)).alias("total"))
    listed = spark.createDataFrame([(i + 1, p) for i, p in enumerate(PROFESSIONS)],
                                   "source_no int, profession_cd string")
    return listed.join(counts, "profession_cd", "left").select(
        date_lit(as_of).alias("report_date"), "source_no", "profession_cd",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"))


STAFFING_MART_SQL = f"""
SELECT DATE '2026-03-31' AS report_date, CAST(k.n AS INT) AS source_no, k.p AS profession_cd, count(s.profession_cd) AS total
FROM (VALUES {", ".join(f"({i + 1}, '{p}')" for i, p in enumerate(PROFESSIONS))}) k(n, p)
LEFT JOIN (SELECT profession_cd FROM staff WHERE lower(trim(status_cd)) = 'active' AND hired_date <= DATE '2026-03-31') s
  ON s.profession_cd = k.p GROUP BY k.n, k.p
"""
