import pytest

from tests.oracle import assert_same
from wardbook.plans import claims, marts, org, registry

CASES = [(claims.monthly_claim_batch, claims.MONTHLY_CLAIM_BATCH_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_a_months_claims_replace_what_was_there(spark, sf001, tmp_path):
    folder = str(tmp_path)
    first = claims.load_claims(spark, sf001, folder, "2026-02")
    january = claims.load_claims(spark, sf001, folder, "2026-01").count()
    tables = claims.claim_tables(spark, folder)
    done = [t.versions() for t in tables]
    again = claims.load_claims(spark, sf001, folder, "2026-02")
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    assert [t.versions() for t in tables] == done
    assert sum(t.read().count() for t in tables) == first.count() + january
    some = tables[0].read(parts=["2026-02"]).limit(1).collect()
    counts = tables[0].replace(spark.createDataFrame(some, tables[0].schema), ["admission_id"], ["2026-02"])
    assert counts["removed"] > 0 and tables[0].read(parts=["2026-02"]).count() == 1
    assert tables[0].replace(tables[0].read().limit(0), ["admission_id"], ["2026-02"])["removed"] == 1
    assert tables[0].read(parts=["2026-02"]).count() == 0
