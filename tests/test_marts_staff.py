import pytest

from tests.oracle import assert_same, duckdb_rows
from wardbook.plans import appointments as ap
from wardbook.plans import encounters as en
from wardbook.plans import marts as m
from wardbook.plans import org
from wardbook.plans import staff as st

CASES = [
    (st.staff_attendance, st.STAFF_ATTENDANCE_SQL),
    (st.staff_headcount, st.STAFF_HEADCOUNT_SQL),
    (st.staffing_mart, st.STAFFING_MART_SQL),
    (m.daily_kpi_mart, m.DAILY_KPI_MART_SQL),
    (m.lab_daily_count_mart, m.LAB_DAILY_COUNT_MART_SQL),
    (m.ward_visit_time_bands, m.WARD_VISIT_TIME_BANDS_SQL),
    (m.outpatient_visits_by_clinic, m.OUTPATIENT_VISITS_BY_CLINIC_SQL),
    (m.backfill_daily_counts, m.BACKFILL_DAILY_COUNTS_SQL),
    (org.org_hierarchy_closure, org.ORG_HIERARCHY_CLOSURE_SQL),
    (org.table_row_counts, org.TABLE_ROW_COUNTS_SQL),
    (ap.appointment_queue, ap.APPOINTMENT_QUEUE_SQL),
    (ap.upcoming_appointments, ap.UPCOMING_APPOINTMENTS_SQL),
    (en.encounter_summary, en.ENCOUNTER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {(r.visit_date, r.org_id): r.patients for r in m.approx_daily_distinct_patients(spark, base).collect()}
    _, rows = duckdb_rows(base, "SELECT CAST(admission_dttm AS DATE), org_id, count(DISTINCT patient_id) "
                                "FROM admissions GROUP BY 1, 2")
    exact = {(d, o): n for d, o, n in rows}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1
        assert n * 0.95 - 1 <= got[k] <= n * 1.05 + 1, (k, n, got[k])
