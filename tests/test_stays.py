import pytest

from tests.oracle import assert_same
from wardbook.plans import stays

CASES = [
    (stays.inpatient_status, stays.INPATIENT_STATUS_SQL),
    (stays.inpatient_status_by_duration, stays.INPATIENT_STATUS_BY_DURATION_SQL),
    (stays.inpatient_status_guarded_load, stays.INPATIENT_STATUS_GUARDED_LOAD_SQL),
    (stays.stay_regression_recheck, stays.STAY_REGRESSION_RECHECK_SQL),
    (stays.stay_orphan_repair, stays.STAY_ORPHAN_REPAIR_SQL),
    (stays.admission_location_path, stays.ADMISSION_LOCATION_PATH_SQL),
    (stays.stay_duration_total, stays.STAY_DURATION_TOTAL_SQL),
    (stays.inpatient_census_daily, stays.INPATIENT_CENSUS_DAILY_SQL),
    (stays.inpatient_daily_charges, stays.INPATIENT_DAILY_CHARGES_SQL),
    (stays.admission_daily_volume, stays.ADMISSION_DAILY_VOLUME_SQL),
    (stays.changed_admissions_extract, stays.CHANGED_ADMISSIONS_EXTRACT_SQL),
    (stays.target_slice, stays.TARGET_SLICE_SQL),
    (stays.source_scoped_upsert, stays.SOURCE_SCOPED_UPSERT_SQL),
    (stays.whole_row_difference, stays.WHOLE_ROW_DIFFERENCE_SQL),
    (stays.admission_count_reconciliation, stays.ADMISSION_COUNT_RECONCILIATION_SQL),
    (stays.latest_visits_with_ties, stays.LATEST_VISITS_WITH_TIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)
