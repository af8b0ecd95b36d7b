"""Pathology form register: the four pathology form types (by specimen:
biopsy, excision, cytology, frozen section) in one table, with the billing of
each form.

A form is one fill of the pathology panel.  Its billing is the latest done
order of the pathology unit on the same admission, taken from the first
system; where the first system has none, the second system's order fills the
gap (a fallback, so a form is billed at most once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.forms import build_codebook
from wardbook.operators.keys import latest_per_key
from wardbook.operators.relational import broadcast_small
from wardbook.plans.common import current_answers, done_order_rows
from wardbook.sources.tables import Tables

PATHOLOGY_PANEL = 930
PATHOLOGY_UNIT = 1420
SPECIMEN_QUESTION = 5301
BILL_COLUMNS = ["billing_order_id", "bill_id", "price", "bill_source"]


def unit_billing(orders: DataFrame) -> DataFrame:
    """Per (admission, system): the latest done pathology-unit order with its bill and price.

    Both systems in one pass; the system is read from the order id prefix.
    """
    rows = orders.where(F.col("org_id") == PATHOLOGY_UNIT)
    per_order = rows.groupBy("order_id").agg(
        F.min("admission_id").alias("admission_id"), F.max("price").alias("price"),
        F.max("bill_id").alias("bill_id"), F.max("order_dttm").alias("order_dttm"))
    per_order = per_order.withColumn(
        "bill_source", F.when(F.col("order_id").startswith("00"), "system1").otherwise("system2"))
    latest = latest_per_key(per_order, ["admission_id", "bill_source"],
                            [F.col("order_dttm").desc(), F.col("order_id").desc()])
    return latest.select("admission_id", "bill_source", F.col("order_id").alias("billing_order_id"), "bill_id",
                         "price")


def pathology_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pathology forms of all four types with billing, falling back to the other system."""
    t = Tables(spark, base_dir)
    # forms are read from pathology-panel answer rows only, so the panel filter reaches the scan
    answers = current_answers(t.observations.where(F.col("panel_id") == PATHOLOGY_PANEL))
    forms = answers.groupBy("order_id").agg(
        F.min("admission_id").alias("admission_id"), F.min("patient_id").alias("patient_id"),
        F.min("obs_dttm").alias("form_dttm"),
        F.max(F.when(F.col("obj_id") == SPECIMEN_QUESTION,
                     F.trim(F.substring_index("answer_text", "^", 1)))).alias("_specimen"))
    labels = broadcast_small(build_codebook(t.form_variables).where(F.col("obj_id") == SPECIMEN_QUESTION)
                             .select(F.col("code").alias("_specimen"), F.col("label").alias("form_type")))
    forms = forms.join(labels, "_specimen", "left").drop("_specimen")
    # one row per admission holding both systems' billing; that of the system which recorded the
    # visit comes first, the other fills in where it has none
    billing = unit_billing(done_order_rows(
        t.order_roles, "admission_id", "order_dttm", "org_id", "price", "bill_id"))
    both = billing.groupBy("admission_id").agg(*[
        F.max(F.when(F.col("bill_source") == src, F.struct(*BILL_COLUMNS))).alias(src)
        for src in ("system1", "system2")])
    visits = t.admissions.select("admission_id", "source_flag")
    chosen = (F.when(F.col("source_flag") == 2, F.coalesce("system2", "system1"))
              .otherwise(F.coalesce("system1", "system2")))
    return forms.join(both, "admission_id", "left").join(visits, "admission_id", "left").select(
        "order_id", "admission_id", "patient_id", "form_type", "form_dttm",
        *[chosen[c].alias(c) for c in BILL_COLUMNS])


def _billing_sql(prefix_test: str, source: str) -> str:
    return f"""
SELECT admission_id, order_id AS billing_order_id, bill_id, price, '{source}' AS bill_source FROM (
  SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY order_dttm DESC, order_id DESC) AS rn FROM (
    SELECT order_id, min(admission_id) AS admission_id, max(price) AS price, max(bill_id) AS bill_id,
           max(order_dttm) AS order_dttm
    FROM ({_DONE_SQL}) WHERE org_id = 1420 AND {prefix_test} GROUP BY order_id)) WHERE rn = 1"""


_DONE_SQL = """
SELECT * FROM (SELECT o.*, row_number() OVER (PARTITION BY order_id, role_no ORDER BY updated_dttm DESC, status_cd ASC,
      patient_id, admission_id, order_dttm, org_id, service_cd, service_nm, price, role_cd, employee_id, account_cd,
      tarif_amount, discount, payplan_id, bill_id, invoice_no, paid_dttm) AS rn_cur FROM order_roles o)
WHERE rn_cur = 1 AND lower(trim(status_cd)) IN ('final', 'verified')"""

PATHOLOGY_FORMS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN obs_value_long_ind = 'y' THEN obs_value_long ELSE obs_value END AS answer_text FROM (
  SELECT o.*, row_number() OVER (PARTITION BY order_id, obj_id ORDER BY updated_dttm DESC, obs_value DESC NULLS LAST,
      patient_id, admission_id, panel_id, obs_dttm, obs_value_long_ind, obs_value_long, request_ref, status_cd) AS rn_cur
  FROM observations o WHERE panel_id = 930) WHERE rn_cur = 1 AND lower(trim(status_cd)) <> 'cancelled'),
cb AS (SELECT code, arg_max(label, pos) AS label FROM (
  SELECT unnest(regexp_extract_all(param_script, '\\$VAL_OPTION\\["([^"]*)"\\]\\s*=\\s*"([^"]*)";', 1)) AS code,
         unnest(regexp_extract_all(param_script, '\\$VAL_OPTION\\["([^"]*)"\\]\\s*=\\s*"([^"]*)";', 2)) AS label,
         unnest(range(len(regexp_extract_all(param_script, '\\$VAL_OPTION\\["([^"]*)"\\]\\s*=\\s*"([^"]*)";', 1)))) AS pos
  FROM form_variables WHERE obj_id = 5301) GROUP BY code),
f AS (SELECT order_id, min(admission_id) AS admission_id, min(patient_id) AS patient_id, min(obs_dttm) AS form_dttm,
             max(CASE WHEN obj_id = 5301 THEN trim(split_part(answer_text, '^', 1)) END) AS specimen
      FROM a GROUP BY order_id),
b1 AS ({_billing_sql("starts_with(order_id, '00')", "system1")}),
b2 AS ({_billing_sql("NOT starts_with(order_id, '00')", "system2")})
SELECT f.order_id, f.admission_id, f.patient_id, cb.label AS form_type, f.form_dttm,
       b.billing_order_id, b.bill_id, b.price, b.bill_source
FROM f LEFT JOIN cb ON cb.code = f.specimen LEFT JOIN (
  SELECT b.*, row_number() OVER (PARTITION BY admission_id ORDER BY
           (bill_source = 'system2') = coalesce(a.source_flag = 2, false) DESC) AS place
  FROM (SELECT * FROM b1 UNION ALL SELECT * FROM b2) b LEFT JOIN admissions a USING (admission_id)) b
  ON b.admission_id = f.admission_id AND b.place = 1
"""
