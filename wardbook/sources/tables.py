"""Declared schemas of the operational source tables and their reader.

Each source is one Parquet dataset ``<base_dir>/<name>.parquet``.  Reading with
the declared schema (instead of inferring it) makes a file whose column types
drifted fail the job at scan time, and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Activity tables in load order; table_row_counts numbers them 1..12 in this order.
SOURCE_TABLES = [
    "org_units", "form_variables", "staff", "patient_feed", "admissions", "stay_segments",
    "appointments", "order_roles", "dispense_lines", "drug_purchases", "observations",
    "attendance_punches",
]

SCHEMAS_DDL = {
    "org_units": "org_id BIGINT, parent_id BIGINT, org_nm STRING, org_type STRING, "
                 "census_ind STRING, class_cd STRING",
    "form_variables": "obj_id BIGINT, panel_id BIGINT, var_nm STRING, var_type STRING, "
                      "param_script STRING, unit_cd STRING",
    "staff": "employee_id BIGINT, nip STRING, staff_nm STRING, profession_cd STRING, org_id BIGINT, "
             "status_cd STRING, hired_date DATE, updated_dttm TIMESTAMP_NTZ",
    "patient_feed": "patient_id BIGINT, medical_no STRING, patient_nm STRING, birth_dttm TIMESTAMP_NTZ, "
                    "gender_cd STRING, marital_cd STRING, religion_id BIGINT, regional_cd STRING, "
                    "nik STRING, address STRING, phone_no STRING, email STRING, mother_nm STRING, "
                    "occupation_cd STRING, status_cd STRING, death_dttm TIMESTAMP_NTZ, "
                    "created_dttm TIMESTAMP_NTZ, updated_dttm TIMESTAMP_NTZ",
    "admissions": "admission_id BIGINT, patient_id BIGINT, admission_dttm TIMESTAMP_NTZ, "
                  "discharge_dttm TIMESTAMP_NTZ, org_id BIGINT, admission_type STRING, payplan_id INT, "
                  "company_type STRING, card_no STRING, claim_no STRING, stay_ind STRING, status_cd STRING, "
                  "source_flag INT, updated_dttm TIMESTAMP_NTZ",
    "stay_segments": "admission_id BIGINT, patient_id BIGINT, location_id STRING, in_org_id BIGINT, "
                     "start_dttm TIMESTAMP_NTZ, stop_dttm TIMESTAMP_NTZ, status_cd STRING, "
                     "created_dttm TIMESTAMP_NTZ, updated_dttm TIMESTAMP_NTZ",
    "appointments": "appointment_id BIGINT, medical_no STRING, method_cd STRING, employee_id BIGINT, "
                    "appointment_dttm TIMESTAMP_NTZ, org_id BIGINT, slot_id BIGINT, queue_no INT, "
                    "payplan_id INT, status_cd STRING, created_dttm TIMESTAMP_NTZ, updated_dttm TIMESTAMP_NTZ",
    "order_roles": "order_id STRING, role_no INT, patient_id BIGINT, admission_id BIGINT, "
                   "order_dttm TIMESTAMP_NTZ, org_id BIGINT, service_cd STRING, service_nm STRING, "
                   "price DECIMAL(15,2), role_cd STRING, employee_id BIGINT, account_cd STRING, "
                   "tarif_amount DECIMAL(15,2), discount DECIMAL(15,2), payplan_id INT, status_cd STRING, "
                   "bill_id STRING, invoice_no STRING, paid_dttm TIMESTAMP_NTZ, updated_dttm TIMESTAMP_NTZ",
    "dispense_lines": "prescription_id STRING, order_id STRING, sequence_id INT, patient_id BIGINT, "
                      "admission_id BIGINT, drug_id STRING, drug_nm STRING, freq_cd STRING, quantity DOUBLE, "
                      "unit_price DECIMAL(30,4), total_price DECIMAL(30,4), payer_share DECIMAL(30,4), "
                      "patient_share DECIMAL(30,4), payplan_id INT, line_type STRING, status_cd STRING, "
                      "compounded_ind STRING, dispense_dttm TIMESTAMP_NTZ, prepared_dttm TIMESTAMP_NTZ, "
                      "checked_dttm TIMESTAMP_NTZ, finished_dttm TIMESTAMP_NTZ, given_dttm TIMESTAMP_NTZ, "
                      "updated_dttm TIMESTAMP_NTZ",
    "drug_purchases": "purchase_letter_id STRING, drug_id STRING, delivered_dttm TIMESTAMP_NTZ, "
                      "unit_cost DECIMAL(15,4), quantity INT, supplier_nm STRING",
    "observations": "order_id BIGINT, obj_id BIGINT, patient_id BIGINT, admission_id BIGINT, panel_id BIGINT, "
                    "obs_dttm TIMESTAMP_NTZ, obs_value STRING, obs_value_long_ind STRING, obs_value_long STRING, "
                    "request_ref STRING, status_cd STRING, updated_dttm TIMESTAMP_NTZ",
    "attendance_punches": "device_cd STRING, employee_id BIGINT, nip STRING, work_date DATE, "
                          "clock_in TIMESTAMP_NTZ, clock_out TIMESTAMP_NTZ, recorded_dttm TIMESTAMP_NTZ",
    "beds": "bed_id BIGINT, source_flag INT, bed_cd STRING, bed_nm STRING, location_id STRING, org_id BIGINT, "
            "condition_cd STRING, status_cd STRING, updated_dttm TIMESTAMP_NTZ",
    "terminology_map": "obj_id BIGINT, label STRING, snomed_code STRING",
    "lab_test_map": "obj_id BIGINT, loinc_code STRING",
    "radiology_reports": "report_id BIGINT, medical_no STRING, accession_no STRING, service_cd STRING, "
                         "service_nm STRING, order_dttm TIMESTAMP_NTZ, observation_dttm TIMESTAMP_NTZ, "
                         "report_text STRING, observer_id BIGINT, observer_nm STRING, addendum_text STRING, "
                         "addendum_observer_id BIGINT, addendum_observer_nm STRING",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a source table."""
    return StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the source tables of one folder: ``Tables(spark, d).admissions``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS_DDL:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
