"""How each job's result is loaded into its warehouse table.

Tables are versioned folders (``wardbook.sources.sinks.write_version``): a
load reads the newest version below the one it writes, computes the next
state and appends it as the new version, so a table is never overwritten
while it is read, a failed load leaves the previous version intact, and a
restarted load that finds its version written keeps it.

Load methods:

* ``upsert``  - type-1 merge keyed on the table key; new rows get an insert
  stamp, changed rows an update stamp, and tables with a sent flag reset it to
  0 for new or changed rows (the outbox of the reporting marts).
* ``replace`` - the period the job computes replaces the same period of the
  table (rows of other periods are kept); keyless facts are loaded this way so
  a rerun never duplicates.
* ``insert``  - insert-only: keys already loaded keep their first values.
* ``append``  - log tables: the rows are appended with the run time.  Rows of a check
  that call for action (``ALERTS``) also go to ``<warehouse>/_alerts``.
* ``full``    - the whole table is replaced by the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import date_lit
from wardbook.operators.load import insert_new, upsert
from wardbook.sources.sinks import latest_version, write_version

INSERTED_TS, UPDATED_TS, SENT, RUN_TS = "inserted_ts", "updated_ts", "is_sent", "run_ts"

# job -> (method, key or period columns, has a sent flag)
LOAD_SPECS: dict[str, tuple[str, list[str], bool]] = {
    "patient_dimension_scd2": ("full", [], False),
    "patient_dimension_publish": ("upsert", ["sk"], False),
    "patient_dimension_cleanse": ("upsert", ["patient_id"], False),
    "patient_upsert_type1": ("full", [], False),
    "bed_dimension": ("full", [], False),
    "lab_order_forms": ("full", [], False),
    "drug_cost_vs_billing": ("full", [], False),
    "inpatient_status": ("upsert", ["patient_id", "admission_id", "source_flag"], False),
    "inpatient_status_by_duration": ("upsert", ["admission_id"], False),
    "inpatient_status_guarded_load": ("upsert", ["admission_id"], False),
    "stay_regression_recheck": ("upsert", ["admission_id"], False),
    "stay_orphan_repair": ("insert", ["admission_id"], False),
    "source_scoped_upsert": ("full", [], False),
    "changed_admissions_extract": ("upsert", ["admission_id"], False),
    "admission_daily_volume": ("upsert", ["visit_date", "source_flag", "stay_ind"], False),
    "appointment_queue": ("upsert", ["admission_id", "appointment_id"], True),
    "upcoming_appointments": ("upsert", ["appointment_id"], False),
    "clinic_queue_facts": ("upsert", ["appointment_id"], False),
    "service_fees": ("upsert", ["order_id", "role_no"], False),
    "order_roles_staging": ("upsert", ["order_id", "role_no"], False),
    "clinician_remuneration": ("replace", ["period"], False),
    "verified_procedures": ("full", [], False),
    "procedure_tariffs": ("insert", ["order_id", "service_cd", "role_no"], False),
    "revenue_segments": ("upsert", ["bill_id"], False),
    "invoice_status": ("upsert", ["bill_id"], False),
    "forensic_orders": ("upsert", ["order_id"], False),
    "prescription_lines": ("upsert", ["prescription_id", "order_id", "sequence_id"], False),
    "dispense_lines_fact": ("upsert", ["prescription_id", "order_id", "sequence_id"], False),
    "dispense_headers": ("upsert", ["prescription_id", "order_id", "patient_id", "admission_id"], False),
    "pharmacy_turnaround": ("upsert", ["prescription_id"], False),
    "radiotherapy_answers": ("upsert", ["order_id", "obj_id", "sequence_no"], False),
    "urology_answers": ("upsert", ["order_id", "obj_id", "sequence_no"], False),
    "pathology_results": ("upsert", ["order_id", "obj_id"], False),
    "lab_results": ("upsert", ["order_id", "obj_id"], False),
    "latest_bmi": ("upsert", ["admission_id"], False),
    "staff_attendance": ("upsert", ["employee_id", "work_date"], False),
    "staff_headcount": ("upsert", ["report_date", "employee_group"], True),
    "staffing_mart": ("replace", ["report_date"], False),
    "daily_kpi_mart": ("upsert", ["report_date", "indicator"], True),
    "ward_visit_time_bands": ("upsert", ["visit_date"], True),
    "outpatient_visits_by_clinic": ("upsert", ["visit_date", "org_id"], True),
    "inpatients_by_ward_class": ("upsert", ["report_date", "class_cd"], True),
    "lab_services_daily": ("upsert", ["report_date", "service_nm"], True),
    "ward_bed_occupancy": ("upsert", ["month_start", "org_id"], False),
    "stay_fact": ("upsert", ["patient_id", "admission_id", "source_flag"], False),
    "readmissions_by_person": ("upsert", ["admission_id"], False),
    "radiology_turnaround": ("upsert", ["order_id"], False),
    "inpatient_daily_charges": ("replace", ["day"], False),
    "table_row_counts": ("append", [], False),
    "admission_count_reconciliation": ("append", [], False),
    "load_summary": ("append", [], False),
}


#: Checks whose rows call for action when this holds.
ALERTS = {"admission_count_reconciliation": "mismatch = 1"}


def next_state(previous: DataFrame | None, result: DataFrame, method: str, keys: list[str], sent: bool,
               run_ts) -> DataFrame:
    """The table's next version after loading ``result`` over ``previous`` (None before the first load)."""
    ts_type = "timestamp_ntz"
    if method == "upsert":
        target = previous
        if target is None:
            target = result.limit(0).withColumn(INSERTED_TS, F.lit(None).cast(ts_type)) \
                .withColumn(UPDATED_TS, F.lit(None).cast(ts_type))
            if sent:
                target = target.withColumn(SENT, F.lit(None).cast("int"))
        reset = {SENT: 0} if sent else None
        return upsert(target, result, keys, audit=(INSERTED_TS, UPDATED_TS), run_ts=run_ts, reset=reset)
    if method == "insert":
        return result if previous is None else insert_new(previous, result.select(*previous.columns), keys)
    if method == "replace":
        if previous is None:
            return result
        periods = result.select(*keys).distinct()
        return previous.join(periods, keys, "left_anti").unionByName(result)
    if method == "append":
        stamped = result.withColumn(RUN_TS, run_ts)
        return stamped if previous is None else previous.unionByName(stamped)
    return result


def load(spark: SparkSession, name: str, result: DataFrame, table_dir: str, version: int, run_ts,
         period: Mapping[str, str] | None = None) -> int:
    """Load a job's result into its table as ``version``; returns the number of rows of the new version.

    ``period`` holds the dates that the job was run for, for tables that are replaced by them.
    """
    method, keys, sent = LOAD_SPECS.get(name, ("full", [], False))
    for column, date in (period or {}).items():
        if method == "replace" and column in keys and column not in result.columns:
            result = result.withColumn(column, date_lit(date))
    previous = latest_version(spark, table_dir, before=version)
    state = next_state(previous, result, method, keys, sent, run_ts)
    write_version(state, table_dir, version)
    return latest_version(spark, table_dir, before=version + 1).count()


def raise_alerts(spark: SparkSession, name: str, warehouse_dir: str, version: int, run_ts) -> None:
    """Write the rows of a check's run that call for action, as ``(job, run_ts, details)``, to the alert table."""
    if name not in ALERTS:
        return
    rows = latest_version(spark, f"{warehouse_dir}/{name}", before=version + 1).where((F.col(RUN_TS) == run_ts) & F.expr(ALERTS[name]))
    details = F.to_json(F.struct(*[c for c in rows.columns if c != RUN_TS]))
    write_version(rows.select(F.lit(name).alias("job"), RUN_TS, details.alias("details")), f"{warehouse_dir}/_alerts/{name}", version)
