import datetime as dt

import pytest

from tests.oracle import assert_same
from wardbook.plans import beds, marts, radiology, readmissions, stays, terminology
from wardbook.sources.tables import Tables

CASES = [
    (stays.second_system_stay_status, stays.SECOND_SYSTEM_STAY_STATUS_SQL),
    (marts.inpatients_by_ward_class, marts.INPATIENTS_BY_WARD_CLASS_SQL),
    (marts.lab_services_daily, marts.LAB_SERVICES_DAILY_SQL),
    (beds.ward_bed_occupancy, beds.WARD_BED_OCCUPANCY_SQL),
    (radiology.radiology_turnaround, radiology.RADIOLOGY_TURNAROUND_SQL),
    (readmissions.readmissions_by_person, readmissions.READMISSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_readmission_rules_by_hand(spark):
    day = lambda d, h=0: dt.datetime(2026, 1, 1, h) + dt.timedelta(days=d)
    rows = [(1, 7, 70, day(0), day(2)), (2, 7, 71, day(2), day(2)), (3, 7, 70, day(32), None), (4, 7, 70, day(32), day(40)),
            (5, 8, 80, day(1), day(3)), (6, 8, 80, day(33, 1), day(34)), (7, 9, 90, day(5), day(5))]
    stays_ = spark.createDataFrame(rows, "admission_id long, person_id long, patient_id long, "
                                         "admission_dttm timestamp_ntz, discharge_dttm timestamp_ntz")
    got = {r.admission_id: (r.readmission_id, r.days_after, r.other_registration)
           for r in readmissions.readmissions_frame(stays_).collect()}
    assert got == {1: (2, 0, 1), 2: (3, 30, 1), 4: (None, None, None), 5: (None, None, None), 6: (None, None, None),
                   7: (None, None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_answers_with_notes_get_their_code(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    known = {(r.obj_id, r.label): r.snomed_code or "-" for r in Tables(spark, base).terminology_map.collect()}
    got = terminology.terminology_mapping(spark, base).where("code_kind = 'answer'").collect()
    assert all(r.term_code == known.get((r.obj_id, r.label), "-") for r in got)
    assert any(r.note and r.term_code != "-" for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_sent_again_count_once(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = radiology.radiology_reports(spark, base).toPandas()
    assert got.report_id.is_unique
    assert not got.drop(columns="report_id").duplicated().any()
    assert set(got.order_id.dropna().str.fullmatch("[0-9]+")) == {True}
