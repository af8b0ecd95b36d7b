import pytest

from tests.oracle import assert_same
from wardbook.plans import patients as p

CASES = [
    (p.patient_dimension_scd2, p.PATIENT_DIMENSION_SCD2_SQL),
    (p.patient_dimension_publish, p.PATIENT_DIMENSION_PUBLISH_SQL),
    (p.patient_dimension_cleanse, p.PATIENT_DIMENSION_CLEANSE_SQL),
    (p.patient_snapshot_diff, p.PATIENT_SNAPSHOT_DIFF_SQL),
    (p.patient_upsert_type1, p.PATIENT_UPSERT_TYPE1_SQL),
    (p.load_summary, p.LOAD_SUMMARY_SQL),
    (p.column_diff_profile, p.COLUMN_DIFF_PROFILE_SQL),
    (p.change_sample, p.CHANGE_SAMPLE_SQL),
    (p.mpi_duplicate_clusters, p.MPI_DUPLICATE_CLUSTERS_SQL),
    (p.test_patient_exclusion, p.TEST_PATIENT_EXCLUSION_SQL),
    (p.patient_card_fill, p.PATIENT_CARD_FILL_SQL),
    (p.admission_dimension_keys, p.ADMISSION_DIMENSION_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)
