"""Reporting marts: daily service indicators, the ten-day lab count mart with
its sent flag, ward-visit time bands, outpatient visits per clinic, range
backfills of daily counts and approximate distinct-patient counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, collapse_blanks, date_lit, ts_lit
from wardbook.operators.extract import backfill
from wardbook.operators.load import upsert
from wardbook.plans.common import DEAD_STATUSES, done_order_rows, with_order_time
from wardbook.operators.relational import broadcast_small
from wardbook.plans.orders import CURRENT_ORDER_ROWS_SQL
from wardbook.plans.stays import CENSUS_SQL, census_frame
from wardbook.sources.tables import Tables

KPI_START, KPI_END = "2026-01-01", "2026-03-31"
LAB_UNITS = [1400, 1401]
RADIOLOGY_UNIT = 1410
FORENSIC_UNIT = 1600
SURGERY_SERVICES = ["SV030", "SV031"]
PUBLIC_INSURANCE = 71
KPI_INDICATORS = ["lab", "radiology", "surgery", "forensic", "outpatient", "emergency", "insured", "uninsured",
                  "inpatient", "pharmacy"]


def done_orders(order_roles: DataFrame) -> DataFrame:
    """Per done order: its date (earliest order_dttm of all its rows) and indicator flags.

    An order counts for an indicator if any of its final/verified current rows matches.
    """
    done = done_order_rows(with_order_time(order_roles), "admission_id", "ordered_dttm", "org_id", "service_cd", "service_nm")
    return done.groupBy("order_id").agg(
        F.to_date(F.min("ordered_dttm")).alias("report_date"),
        F.min("ordered_dttm").alias("order_time"),
        F.min("admission_id").alias("admission_id"),
        F.max(F.col("org_id").isin(LAB_UNITS)).alias("lab"),
        F.max(F.col("org_id") == RADIOLOGY_UNIT).alias("radiology"),
        F.max(F.col("service_cd").isin(SURGERY_SERVICES)).alias("surgery"),
        F.max(F.col("org_id") == FORENSIC_UNIT).alias("forensic"),
        F.max(F.lower("service_nm").contains("visit")).alias("visit"))


def _daily_flags(df: DataFrame, flags: list[str]) -> DataFrame:
    """(report_date, indicator, total): one aggregation counting every flag, then unpivoted."""
    wide = df.groupBy("report_date").agg(*[F.count_if(F.col(f)).alias(f) for f in flags])
    return wide.unpivot("report_date", flags, "indicator", "total")


def daily_kpi_frame(t: Tables, start: str = KPI_START, end: str = KPI_END) -> DataFrame:
    order_counts = _daily_flags(done_orders(t.order_roles), ["lab", "radiology", "surgery", "forensic"])
    live = t.admissions.where(~clean_lower("status_cd").isin(DEAD_STATUSES)).select(
        F.to_date("admission_dttm").alias("report_date"),
        (F.col("admission_type") == "OP").alias("outpatient"), (F.col("admission_type") == "ER").alias("emergency"),
        (F.col("payplan_id") == PUBLIC_INSURANCE).alias("insured"),
        (F.col("payplan_id") != PUBLIC_INSURANCE).alias("uninsured"))
    adm_counts = _daily_flags(live, ["outpatient", "emergency", "insured", "uninsured"])
    # admission ids are unique and each admission has one ward, so the census has one row per
    # (day, admission): the day's total over wards is a plain count
    census = (census_frame(t.admissions, start, end).groupBy(F.col("census_date").alias("report_date"))
              .agg(F.count(F.lit(1)).alias("total"))
              .select("report_date", F.lit("inpatient").alias("indicator"), "total"))
    dispensed = (t.dispense_lines.where((F.col("line_type") == "dispense") & (clean_lower("status_cd") == "final"))
                 .groupBy("prescription_id").agg(F.to_date(F.min("dispense_dttm")).alias("report_date"))
                 .groupBy("report_date").agg(F.count(F.lit(1)).alias("total"))
                 .select("report_date", F.lit("pharmacy").alias("indicator"), "total"))
    counts = order_counts.unionByName(adm_counts).unionByName(census).unionByName(dispensed)
    # every (date, indicator) of the window, zeros included: one generated row per day and indicator
    grid = t.spark.createDataFrame([(i,) for i in KPI_INDICATORS], "indicator string").select(
        "indicator", F.explode(F.sequence(date_lit(start), date_lit(end))).alias("report_date"))
    return grid.join(counts, ["report_date", "indicator"], "left").select(
        "report_date", "indicator", F.coalesce("total", F.lit(0)).cast("long").alias("total"))


def daily_kpi_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of services and visits per indicator for the national reporting mart."""
    return daily_kpi_frame(Tables(spark, base_dir))


DONE_ORDERS_SQL = """
WITH c AS (SELECT * EXCLUDE (rn_cur) FROM (
  SELECT o.*, row_number() OVER (PARTITION BY order_id, role_no ORDER BY updated_dttm DESC, status_cd ASC,
      patient_id, admission_id, order_dttm, org_id, service_cd, service_nm, price, role_cd, employee_id, account_cd,
      tarif_amount, discount, payplan_id, bill_id, invoice_no, paid_dttm) AS rn_cur,
      min(order_dttm) OVER (PARTITION BY order_id) AS ordered_dttm
  FROM order_roles o) WHERE rn_cur = 1 AND lower(trim(status_cd)) IN ('final', 'verified'))
SELECT order_id, CAST(min(ordered_dttm) AS DATE) AS report_date, min(ordered_dttm) AS order_time,
       min(admission_id) AS admission_id,
       bool_or(org_id IN (1400, 1401)) AS lab, bool_or(org_id = 1410) AS radiology,
       bool_or(service_cd IN ('SV030', 'SV031')) AS surgery, bool_or(org_id = 1600) AS forensic,
       bool_or(contains(lower(service_nm), 'visit')) AS visit
FROM c GROUP BY order_id
"""

DAILY_KPI_MART_SQL = f"""
WITH o AS ({DONE_ORDERS_SQL}),
l AS (SELECT CAST(admission_dttm AS DATE) AS d, admission_type, payplan_id FROM admissions
      WHERE lower(trim(status_cd)) NOT IN ('cancelled', 'nullified')),
cen AS (SELECT CAST(d.d AS DATE) AS d, a.admission_id
        FROM admissions a, range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) d(d)
        WHERE a.admission_type = 'IP' AND lower(trim(a.status_cd)) NOT IN ('cancelled', 'nullified')
          AND ((a.admission_dttm < d.d + INTERVAL 1 DAY AND (a.discharge_dttm IS NULL OR a.discharge_dttm >= d.d + INTERVAL 1 DAY))
               OR (a.admission_dttm >= d.d AND a.discharge_dttm < d.d + INTERVAL 1 DAY))),
ph AS (SELECT prescription_id, CAST(min(dispense_dttm) AS DATE) AS d FROM dispense_lines
       WHERE line_type = 'dispense' AND lower(trim(status_cd)) = 'final' GROUP BY 1),
x AS (SELECT report_date AS d, 'lab' AS i FROM o WHERE lab
      UNION ALL SELECT report_date, 'radiology' FROM o WHERE radiology
      UNION ALL SELECT report_date, 'surgery' FROM o WHERE surgery
      UNION ALL SELECT report_date, 'forensic' FROM o WHERE forensic
      UNION ALL SELECT d, 'outpatient' FROM l WHERE admission_type = 'OP'
      UNION ALL SELECT d, 'emergency' FROM l WHERE admission_type = 'ER'
      UNION ALL SELECT d, 'insured' FROM l WHERE payplan_id = 71
      UNION ALL SELECT d, 'uninsured' FROM l WHERE payplan_id <> 71
      UNION ALL SELECT d, 'inpatient' FROM cen
      UNION ALL SELECT d, 'pharmacy' FROM ph),
g AS (SELECT CAST(d.d AS DATE) AS report_date, i.indicator
      FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) d(d),
           (VALUES {", ".join(f"('{i}')" for i in KPI_INDICATORS)}) i(indicator))
SELECT g.report_date, g.indicator, count(x.d) AS total FROM g LEFT JOIN x ON x.d = g.report_date AND x.i = g.indicator
GROUP BY 1, 2
"""

def inpatients_by_ward_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily inpatients per ward class; '-' stands for units without one."""
    t = Tables(spark, base_dir)
    wards = census_frame(t.admissions).groupBy("census_date", "org_id").agg(F.count("*").alias("patients"))
    classes = broadcast_small(t.org_units.select("org_id", F.nullif(F.trim("class_cd"), F.lit("")).alias("class_cd")))
    return wards.join(classes, "org_id", "left").groupBy(
        F.col("census_date").alias("report_date"), F.coalesce("class_cd", F.lit("-")).alias("class_cd")).agg(
        F.sum("patients").alias("total"))


INPATIENTS_BY_WARD_CLASS_SQL = f"""
SELECT census_date AS report_date, coalesce(nullif(trim(class_cd), ''), '-') AS class_cd, count(*) AS total
FROM ({CENSUS_SQL}) LEFT JOIN org_units USING (org_id) GROUP BY 1, 2
"""


def lab_services_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily number of done laboratory orders per service, on the day of the order's earliest row."""
    rows = done_order_rows(with_order_time(Tables(spark, base_dir).order_roles), "org_id", "service_nm", "ordered_dttm")
    lab = rows.where(F.col("org_id").isin(LAB_UNITS)).select(
        "order_id", F.to_date("ordered_dttm").alias("report_date"), F.trim("service_nm").alias("service_nm"))
    return lab.distinct().groupBy("report_date", "service_nm").agg(F.count("*").alias("total"))


LAB_SERVICES_DAILY_SQL = f"""
WITH d AS (SELECT order_id, CAST(min(order_dttm) AS DATE) AS report_date FROM order_roles GROUP BY 1)
SELECT report_date, trim(service_nm) AS service_nm, count(DISTINCT order_id) AS total
FROM ({CURRENT_ORDER_ROWS_SQL}) JOIN d USING (order_id)
WHERE lower(trim(status_cd)) IN ('final', 'verified') AND org_id IN (1400, 1401) GROUP BY 1, 2
"""

LAB_WINDOW = ("2026-03-22", "2026-03-31")
LAB_SNAPSHOT = "2026-03-27 00:00:00"
LAB_RUN_TS = "2026-04-01 00:00:00"


def _lab_counts(order_roles: DataFrame) -> DataFrame:
    lo, hi = date_lit(LAB_WINDOW[0]), date_lit(LAB_WINDOW[1])
    o = done_orders(order_roles)
    return (o.where(F.col("lab") & (F.col("report_date") >= lo) & (F.col("report_date") <= hi))
            .groupBy("report_date").agg(F.count(F.lit(1)).alias("total")))


def lab_daily_count_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-day lab count mart merged over its earlier state; changed days are re-sent and stamped."""
    rows = Tables(spark, base_dir).order_roles
    previous = (_lab_counts(rows.where(F.col("updated_dttm") < ts_lit(LAB_SNAPSHOT)))
                .withColumn("is_sent", F.lit(1)).withColumn("update_ts", ts_lit(LAB_SNAPSHOT)))
    fresh = _lab_counts(rows)
    return upsert(previous, fresh, ["report_date"], reset={"is_sent": 0, "update_ts": ts_lit(LAB_RUN_TS)}).select(
        "report_date", "total", "is_sent", "update_ts")


def _sql_lab_counts(where: str) -> str:
    src = DONE_ORDERS_SQL.replace("FROM order_roles o)", f"FROM order_roles o {where})")
    return (f"SELECT report_date, count(*) AS total FROM ({src}) WHERE lab AND report_date BETWEEN "
            f"DATE '2026-03-22' AND DATE '2026-03-31' GROUP BY 1")


LAB_DAILY_COUNT_MART_SQL = f"""
WITH p AS ({_sql_lab_counts("WHERE updated_dttm < TIMESTAMP '2026-03-27 00:00:00'")}),
n AS ({_sql_lab_counts("")})
SELECT coalesce(n.report_date, p.report_date) AS report_date, coalesce(n.total, p.total) AS total,
       CASE WHEN n.report_date IS NOT NULL AND (p.report_date IS NULL OR p.total <> n.total) THEN 0 ELSE 1 END AS is_sent,
       CASE WHEN n.report_date IS NOT NULL AND (p.report_date IS NULL OR p.total <> n.total)
            THEN TIMESTAMP '2026-04-01 00:00:00' ELSE TIMESTAMP '2026-03-27 00:00:00' END AS update_ts
FROM n FULL JOIN p ON n.report_date = p.report_date
"""


def ward_visit_time_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily doctor visits to inpatients by time band, and first visits per admission."""
    t = Tables(spark, base_dir)
    inpatient = t.admissions.where(F.col("admission_type") == "IP").select("admission_id")
    visits = done_orders(t.order_roles).where("visit").join(inpatient, "admission_id", "left_semi")
    # the admission's first visit order, by a window over its visit orders (few per admission)
    first = F.row_number().over(Window.partitionBy("admission_id").orderBy("order_time", "order_id")) == 1
    visits = visits.withColumn("_first", first)
    secs = F.hour("order_time") * 3600 + F.minute("order_time") * 60 + F.second("order_time")
    return visits.groupBy(F.col("report_date").alias("visit_date")).agg(
        F.count(F.when(secs < 36000, 1)).alias("before_10"),
        F.count(F.when((secs >= 36000) & (secs < 43200), 1)).alias("from_10_to_12"),
        F.count(F.when(secs >= 43200, 1)).alias("from_12"),
        F.count(F.when(F.col("_first"), 1)).alias("first_visits"))


WARD_VISIT_TIME_BANDS_SQL = f"""
WITH v AS (SELECT o.* FROM ({DONE_ORDERS_SQL}) o
           WHERE visit AND admission_id IN (SELECT admission_id FROM admissions WHERE admission_type = 'IP')),
f AS (SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY order_time, order_id) AS rk FROM v)
SELECT report_date AS visit_date,
       count(*) FILTER (WHERE CAST(order_time AS TIME) < TIME '10:00:00') AS before_10,
       count(*) FILTER (WHERE CAST(order_time AS TIME) >= TIME '10:00:00' AND CAST(order_time AS TIME) < TIME '12:00:00') AS from_10_to_12,
       count(*) FILTER (WHERE CAST(order_time AS TIME) >= TIME '12:00:00') AS from_12,
       count(*) FILTER (WHERE rk = 1) AS first_visits
FROM f GROUP BY 1
"""


def outpatient_visits_by_clinic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily outpatient visits and distinct patients per clinic."""
    t = Tables(spark, base_dir)
    clinics = t.org_units.where(F.col("org_type") == "clinic").select("org_id", collapse_blanks("org_nm").alias("clinic_nm"))
    live = t.admissions.where(~clean_lower("status_cd").isin(DEAD_STATUSES) & (F.col("admission_type") == "OP"))
    return (live.join(F.broadcast(clinics), "org_id")
            .groupBy(F.to_date("admission_dttm").alias("visit_date"), "org_id", "clinic_nm")
            .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("patient_id").alias("patients")))


OUTPATIENT_VISITS_BY_CLINIC_SQL = """
SELECT CAST(a.admission_dttm AS DATE) AS visit_date, a.org_id, regexp_replace(trim(u.org_nm), ' +', ' ', 'g') AS clinic_nm,
       count(*) AS visits, count(DISTINCT a.patient_id) AS patients
FROM admissions a JOIN org_units u ON a.org_id = u.org_id
WHERE u.org_type = 'clinic' AND lower(trim(a.status_cd)) NOT IN ('cancelled', 'nullified') AND a.admission_type = 'OP'
GROUP BY 1, 2, 3
"""

BACKFILL_SNAPSHOT = "2026-02-15 00:00:00"
BACKFILL_RANGE = ("2026-02-01", "2026-02-10")


def daily_lab_fills(observations: DataFrame) -> DataFrame:
    """Per day of obs_dttm, distinct lab form fills (panel 940, any status)."""
    return (observations.where(F.col("panel_id") == 940)
            .select(F.to_date("obs_dttm").alias("count_date"), "order_id").distinct()
            .groupBy("count_date").agg(F.count(F.lit(1)).alias("fill_count")))


def backfill_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily lab-fill counts with a past date range reloaded from the source; other days kept."""
    obs = Tables(spark, base_dir).observations
    existing = daily_lab_fills(obs.where(F.col("updated_dttm") < ts_lit(BACKFILL_SNAPSHOT)))
    lo, hi = date_lit(BACKFILL_RANGE[0]), date_lit(BACKFILL_RANGE[1])
    reloaded = daily_lab_fills(obs.where((F.to_date("obs_dttm") >= lo) & (F.to_date("obs_dttm") <= hi)))
    return backfill(existing, reloaded, "count_date", *BACKFILL_RANGE)


BACKFILL_DAILY_COUNTS_SQL = """
WITH e AS (SELECT CAST(obs_dttm AS DATE) AS count_date, count(DISTINCT order_id) AS fill_count FROM observations
           WHERE panel_id = 940 AND updated_dttm < TIMESTAMP '2026-02-15' GROUP BY 1),
r AS (SELECT CAST(obs_dttm AS DATE) AS count_date, count(DISTINCT order_id) AS fill_count FROM observations
      WHERE panel_id = 940 GROUP BY 1)
SELECT * FROM e WHERE count_date NOT BETWEEN DATE '2026-02-01' AND DATE '2026-02-10'
UNION ALL SELECT * FROM r WHERE count_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-10'
"""


def approx_daily_distinct_patients(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per day and unit (HyperLogLog++, mergeable across partitions)."""
    adm = Tables(spark, base_dir).admissions
    return adm.groupBy(F.to_date("admission_dttm").alias("visit_date"), "org_id").agg(
        F.greatest(F.approx_count_distinct("patient_id", rsd), F.lit(1)).cast("long").alias("patients"))
