import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wardbook.operators.compare import copy_differences
from wardbook.plans import balances, copies, stay_history, table_functions
from wardbook.plans.fact_loads import FEE_KEY, fee_fact, run_version
from wardbook.streaming import patient_versions as pv


@pytest.mark.parametrize("job,sql", [(stay_history.stay_fact_history, stay_history.STAY_FACT_HISTORY_SQL),
                                     (copies.warehouse_copy_differences, copies.WAREHOUSE_COPY_DIFFERENCES_SQL),
                                     (table_functions.ward_nurse_ratio, table_functions.WARD_NURSE_RATIO_SQL)],
                         ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_any_state_of_the_stay_fact_follows_from_its_history(spark, sf001, tmp_path):
    fact = stay_history.stay_table(spark, str(tmp_path))
    for job in stay_history.JOBS:
        stay_history.load_stays(fact, sf001, job)
    history = stay_history.flag_history(fact)
    for step in range(len(stay_history.JOBS)):
        rebuilt = history.where(F.col("step_no") <= step).groupBy("admission_id").agg(F.max_by("new_ind", "step_no").alias("stay_ind"))
        state = fact.read(before=step + 1)
        assert rebuilt.exceptAll(state).count() == state.exceptAll(rebuilt).count() == 0
    last = stay_history.stay_flags(spark, sf001, stay_history.JOBS[-1], fact.read(before=1))
    assert fact.merge(last, ["admission_id"], 5, moving=False) == {"inserted": 0, "modified": 0, "removed": 0}


def test_totals_follow_changes_of_status_clinician_and_amount(spark, tmp_path):
    fact, totals = fee_fact(spark, str(tmp_path / "f")), balances.fee_balances(spark, str(tmp_path / "b"))
    # made-up fees: (order, clinician, fee, payer, status)
    runs = {"2026-03-17": [("A", 1, 5, "x", "final"), ("B", 1, 7, "x", "new"), ("C", 2, None, "x", " Verified"), ("D", 3, 1, "x", "final")],
            "2026-03-18": [("A", 2, 5, "x", "final"), ("B", 1, 7, "x", "final")],
            "2026-03-19": [("D", 3, 1, "x", "cancelled"), ("C", 2, None, "y", "verified")],
            "2026-03-20": [("A", 2, 9, "x", "final"), ("A2", 2, -4, "x", "final")]}
    want = {}
    for n, (day, rows) in enumerate(runs.items()):
        source = spark.createDataFrame(rows, "order_id string, employee_id long, fee int, payer_class string, status_cd string").select(
            "*", F.lit(1).alias("role_no"), F.lit(dt.date(2026, 3, 1)).alias("fact_date"), F.lit(None).cast("string").alias("category"),
            F.lit(None).cast("decimal(25,2)").alias("facility_fee")).withColumn("fee", F.col("fee").cast("decimal(16,2)"))
        fact.merge(source, FEE_KEY, run_version(day))
        if n != 1:  # the second run of the totals was missed, and the third makes up for it
            balances.update_balances(totals, fact)
            balances.update_balances(totals, fact)
        counted = fact.read().where("lower(trim(status_cd)) in ('final', 'verified')").groupBy("employee_id", "payer_class").agg(
            F.count("*").alias("n"), F.coalesce(F.sum("fee"), F.lit(0)).alias("total"))
        now = {(r.employee_id, r.payer_class): (r.n, int(r.total)) for r in counted.collect()}
        for key in want.keys() | now.keys():
            if now.get(key, (0, 0)) != want.get(key, (None,))[:2]:
                want[key] = (*now.get(key, (0, 0)), dt.date.fromisoformat(day))
    got = {(r.employee_id, r.payer_class): (r.fee_count, int(r.fee_total), r.changed_on) for r in totals.read().collect()}
    assert got == want


def test_copies_are_compared_by_range(spark):
    first = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("a"), F.lit(None).cast("string").alias("b"))
    second = first.where("id != 5").withColumn("b", F.when(F.col("id") == 9, "x")).withColumn("a", F.when(F.col("id") != 11, F.col("a"))).union(
        spark.createDataFrame([(None, 1, "new")], "id long, a long, b string"))
    found, totals = copy_differences(first, second, ["id"])
    assert {tuple(r) for r in found.collect()} == {(5, "missing", None), (9, "changed", "b"), (11, "changed", "a"), (None, "extra", None)}
    assert {tuple(r) for r in totals.collect()} == {("first", 3000), ("second", 3000)}
    swapped, _ = copy_differences(second, first, ["id"])
    assert {tuple(r) for r in swapped.collect()} == {(5, "extra", None), (9, "changed", "b"), (11, "changed", "a"), (None, "missing", None)}
    assert copy_differences(first, first, ["id"])[0].count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_versions_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(pv.stream_patient_versions(spark, base), base, pv.STREAM_PATIENT_VERSIONS_SQL)


def test_streamed_versions_do_not_depend_on_order_and_restarts(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    feed = spark.read.parquet(f"{base}/patient_feed.parquet")
    source, table = str(tmp_path / "in"), pv.version_table(spark, str(tmp_path / "t"))
    split = F.pmod(F.xxhash64("updated_dttm"), F.lit(3))
    for part in (2, 0, 1, 0):  # late changes, a restart for each part, and one part twice
        feed.where(split == part).coalesce(1).write.mode("append").parquet(source)
        pv.run_patient_version_stream(spark, source, table, str(tmp_path / "c"))
    assert_same(table.read().select("patient_id", "medical_no", "patient_nm", "nik", "address", "phone_no", "status_cd", "valid_from",
                                    "valid_to", "is_current"), base, pv.STREAM_PATIENT_VERSIONS_SQL)
