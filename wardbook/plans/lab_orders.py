"""Lab request lines: every requested lab item with its test, the patient's
current dimension key and the ordering, destination and approving units'
surrogate keys.

Requests are read from the lab answers' composite request reference
(order, form, item).  A request whose order did not exist yet at the last
load was loaded as a draft without an order; when the order appears it is
matched on the request's own key (admission, form, item, question) and
acquires the order id, while requests that already had an order only match
with the same order.  A request line is one answered lab item of one form
fill (the fill id and the question).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import ts_lit
from wardbook.operators.forms import WHOLE_NUMBER, map_terminology
from wardbook.operators.load import upsert_by_state
from wardbook.operators.relational import broadcast_small
from wardbook.plans.common import current_answers, unit_keys
from wardbook.plans.patients import patient_versions
from wardbook.session import checkpoint_dir
from wardbook.sources.tables import Tables

LAB_PANEL = 940
LAST_LOAD = "2026-03-01 00:00:00"
# A request line is one answered lab item of one form fill.
REQUEST_KEY = ["fill_id", "obj_id"]


def request_lines(answers: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Request lines of lab answers; ``order_id`` is the referenced order when it is known, else NULL
    (a draft request).  References without a whole-number form and item name no request line and
    are left out."""
    parts = F.split("request_ref", "\\^")

    def whole(i):
        p = F.try_element_at(parts, F.lit(i))
        return F.when(p.rlike(WHOLE_NUMBER), p.try_cast("int"))
    lines = (answers.where(F.col("request_ref").isNotNull())
             .select(F.col("order_id").alias("fill_id"), "obj_id", "admission_id", "patient_id",
                     whole(2).alias("form_no"), whole(3).alias("item_no"),
                     F.substring_index("request_ref", "^", 1).alias("request_order_id"), "obs_dttm")
             .where(F.col("form_no").isNotNull() & F.col("item_no").isNotNull())
             .dropDuplicates([*REQUEST_KEY, "request_order_id"]))
    known = known_orders.select(F.col("order_id").alias("request_order_id"), F.lit(True).alias("_known")).distinct()
    lines = lines.join(known, "request_order_id", "left")
    return lines.select(*REQUEST_KEY, "admission_id", "form_no", "item_no", "patient_id", "obs_dttm",
                        F.when(F.col("_known"), F.col("request_order_id")).alias("order_id"),
                        F.when(F.col("_known"), "ordered").otherwise("new").alias("request_state"))


def lab_order_forms(spark: SparkSession, base_dir: str, given_keys: DataFrame | None = None) -> DataFrame:
    """Lab request lines with test, patient key and unit keys; drafts matched to orders made later.

    Units keep the keys in ``given_keys``.
    """
    t = Tables(spark, base_dir)
    cut = ts_lit(LAST_LOAD)
    # request lines come from lab-panel answer rows only, so the panel filter reaches the scan
    lab_rows = t.observations.where(F.col("panel_id") == LAB_PANEL)
    answers = current_answers(lab_rows)
    earlier_answers = current_answers(lab_rows.where(F.col("updated_dttm") < cut))
    orders = t.order_roles
    # both sides are read twice by the state-aware merge (matched and unseen rows): materialise
    # them once in the shared checkpoint folder
    checkpoint_dir(spark)
    loaded = request_lines(earlier_answers, orders.where(F.col("order_dttm") < cut).select("order_id")).checkpoint()
    fresh = request_lines(answers, orders.select("order_id")).checkpoint()
    lines = upsert_by_state(loaded, fresh, REQUEST_KEY, "order_id", F.col("t.request_state") == "new")
    tests = t.form_variables.where(F.col("panel_id") == LAB_PANEL).select(
        "obj_id", F.col("var_nm").alias("test_name"), "unit_cd")
    lines = map_terminology(map_terminology(lines, tests, ["obj_id"], "test_name"), tests, ["obj_id"], "unit_cd")
    codes = t.lab_test_map.select("obj_id", F.nullif(F.trim("loinc_code"), F.lit("")).alias("test_code"))
    lines = map_terminology(lines, codes, ["obj_id"], "test_code")
    patient = patient_versions(t.patient_feed).where(F.col("is_current") == 1).select(
        "patient_id", F.col("sk").alias("patient_sk"))
    units = broadcast_small(t.org_units.select("org_id", "parent_id").join(unit_keys(t.org_units, given_keys), "org_id"))
    order_unit = orders.groupBy("order_id").agg(F.min("org_id").alias("dest_org"))
    adm_unit = t.admissions.select("admission_id", F.col("org_id").alias("ordering_org"))
    out = lines.join(patient, "patient_id", "left").join(order_unit, "order_id", "left").join(
        adm_unit, "admission_id", "left")
    u = units.select(F.col("org_id").alias("ordering_org"), F.col("unit_sk").alias("ordering_unit_sk"))
    d = units.select(F.col("org_id").alias("dest_org"), F.col("unit_sk").alias("destination_unit_sk"),
                     F.col("parent_id").alias("approving_org"))
    a = units.select(F.col("org_id").alias("approving_org"), F.col("unit_sk").alias("approving_unit_sk"))
    out = out.join(u, "ordering_org", "left").join(d, "dest_org", "left").join(a, "approving_org", "left")
    return out.select(*REQUEST_KEY, "admission_id", "form_no", "item_no", "order_id", "request_state", "test_code", "test_name",
                      "unit_cd", "patient_id", "patient_sk",
                      "ordering_unit_sk", "destination_unit_sk", "approving_unit_sk")
