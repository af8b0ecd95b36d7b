"""Nightly loads of the stored tables that read only what changed since their last run."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardbook.plans.balances import fee_balances, update_balances
from wardbook.plans.fact_loads import fee_fact, load_fees
from wardbook.plans.patient_loads import load_patients, patient_dimension
from wardbook.sources.tables import Tables


def load_fee_fact(spark: SparkSession, source_dir: str, warehouse_dir: str, run_date: str) -> dict[str, int] | None:
    t = Tables(spark, source_dir)
    return load_fees(fee_fact(spark, f"{warehouse_dir}/fee_fact"), t.order_roles, t.org_units, run_date)


def load_fee_balances(spark: SparkSession, source_dir: str, warehouse_dir: str, run_date: str) -> dict[str, int]:
    return update_balances(fee_balances(spark, f"{warehouse_dir}/fee_balances"), fee_fact(spark, f"{warehouse_dir}/fee_fact"))


def load_patient_dimension(spark: SparkSession, source_dir: str, warehouse_dir: str, run_date: str) -> dict[str, int] | None:
    """Feed rows count as arrived when they were last updated."""
    return load_patients(patient_dimension(spark, f"{warehouse_dir}/patient_dimension"), Tables(spark, source_dir).patient_feed,
                         run_date, arrived="updated_dttm")


#: In order: a later load may read what an earlier one stored.
INCREMENTAL = {"fee_fact": load_fee_fact, "fee_balances": load_fee_balances, "patient_dimension": load_patient_dimension}
#: Of these, the loads that read what others stored and so wait for them.
DEPENDENT = {"fee_balances"}
