"""The job catalogue: every warehouse job by name, grouped by load layer.

Layers run in this order: ``staging`` jobs read only the operational
sources; ``warehouse`` jobs build facts and dimensions (several recompute
staging logic they share, so they do not read staging output); ``mart`` jobs
aggregate for reporting; ``check`` jobs reconcile and report.
"""

from __future__ import annotations

from wardbook.plans import (appointments, beds, encounters, forms, lab_orders, marts, orders, org, pathology,
                            patients, pharmacy, radiology, readmissions, staff, stays, terminology)

STAGING = {
    "codebook_build": forms.codebook_build,
    "observation_ingest_quarantine": forms.observation_ingest_quarantine,
    "incremental_window_scan": orders.incremental_window_scan,
    "order_roles_staging": orders.order_roles_staging,
    "changed_admissions_extract": stays.changed_admissions_extract,
    "patient_dimension_scd2": patients.patient_dimension_scd2,
    "patient_snapshot_diff": patients.patient_snapshot_diff,
    "patient_upsert_type1": patients.patient_upsert_type1,
    "prescription_lines": pharmacy.prescription_lines,
    "dispense_lines_fact": pharmacy.dispense_lines_fact,
    "org_hierarchy_closure": org.org_hierarchy_closure,
}

WAREHOUSE = {
    "patient_dimension_publish": patients.patient_dimension_publish,
    "patient_dimension_cleanse": patients.patient_dimension_cleanse,
    "admission_dimension_keys": patients.admission_dimension_keys,
    "mpi_duplicate_clusters": patients.mpi_duplicate_clusters,
    "test_patient_exclusion": patients.test_patient_exclusion,
    "patient_card_fill": patients.patient_card_fill,
    "inpatient_status": stays.inpatient_status,
    "inpatient_status_by_duration": stays.inpatient_status_by_duration,
    "inpatient_status_guarded_load": stays.inpatient_status_guarded_load,
    "stay_regression_recheck": stays.stay_regression_recheck,
    "stay_orphan_repair": stays.stay_orphan_repair,
    "source_scoped_upsert": stays.source_scoped_upsert,
    "target_slice": stays.target_slice,
    "admission_location_path": stays.admission_location_path,
    "stay_duration_total": stays.stay_duration_total,
    "latest_visits_with_ties": stays.latest_visits_with_ties,
    "appointment_queue": appointments.appointment_queue,
    "upcoming_appointments": appointments.upcoming_appointments,
    "clinic_queue_facts": appointments.clinic_queue_facts,
    "service_fees": orders.service_fees,
    "clinician_remuneration": orders.clinician_remuneration,
    "verified_procedures": orders.verified_procedures,
    "procedure_tariffs": orders.procedure_tariffs,
    "revenue_segments": orders.revenue_segments,
    "invoice_status": orders.invoice_status,
    "forensic_orders": orders.forensic_orders,
    "dispense_headers": pharmacy.dispense_headers,
    "drug_cost_vs_billing": pharmacy.drug_cost_vs_billing,
    "pharmacy_turnaround": pharmacy.pharmacy_turnaround,
    "drug_dimension": pharmacy.drug_dimension,
    "radiotherapy_answers": forms.radiotherapy_answers,
    "urology_answers": forms.urology_answers,
    "pathology_results": forms.pathology_results,
    "pathology_forms": pathology.pathology_forms,
    "bed_dimension": beds.bed_dimension,
    "lab_results": forms.lab_results,
    "lab_order_forms": lab_orders.lab_order_forms,
    "vital_sign_integers": forms.vital_sign_integers,
    "vitals_form_pivot": forms.vitals_form_pivot,
    "latest_bmi": forms.latest_bmi,
    "staff_attendance": staff.staff_attendance,
    "encounter_summary": encounters.encounter_summary,
    "second_system_stay_status": stays.second_system_stay_status,
    "stay_fact": stays.stay_fact,
    "readmissions_by_person": readmissions.readmissions_by_person,
    "radiology_reports": radiology.radiology_reports,
    "radiology_turnaround": radiology.radiology_turnaround,
    "terminology_mapping": terminology.terminology_mapping,
}

MART = {
    "inpatient_census_daily": stays.inpatient_census_daily,
    "inpatient_daily_charges": stays.inpatient_daily_charges,
    "daily_kpi_mart": marts.daily_kpi_mart,
    "lab_daily_count_mart": marts.lab_daily_count_mart,
    "ward_visit_time_bands": marts.ward_visit_time_bands,
    "outpatient_visits_by_clinic": marts.outpatient_visits_by_clinic,
    "backfill_daily_counts": marts.backfill_daily_counts,
    "approx_daily_distinct_patients": marts.approx_daily_distinct_patients,
    "pharmacy_turnaround_percentiles": pharmacy.pharmacy_turnaround_percentiles,
    "staff_headcount": staff.staff_headcount,
    "staffing_mart": staff.staffing_mart,
    "inpatients_by_ward_class": marts.inpatients_by_ward_class,
    "lab_services_daily": marts.lab_services_daily,
    "ward_bed_occupancy": beds.ward_bed_occupancy,
}

CHECK = {
    "table_row_counts": org.table_row_counts,
    "admission_daily_volume": stays.admission_daily_volume,
    "admission_count_reconciliation": stays.admission_count_reconciliation,
    "whole_row_difference": stays.whole_row_difference,
    "load_summary": patients.load_summary,
    "column_diff_profile": patients.column_diff_profile,
    "change_sample": patients.change_sample,
    "orders_missing_incentive": orders.orders_missing_incentive,
}

LAYERS = [("staging", STAGING), ("warehouse", WAREHOUSE), ("mart", MART), ("check", CHECK)]


def all_jobs() -> dict:
    jobs = {}
    for _, layer in LAYERS:
        jobs.update(layer)
    return jobs
