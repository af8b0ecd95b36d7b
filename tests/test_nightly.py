import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from wardbook.plans import nightly
from wardbook.plans.balances import fee_balances
from wardbook.plans.common import reuse, staged_intermediates, unit_keys
from wardbook.plans.fact_loads import fee_fact


def test_units_keep_their_keys_when_one_is_added(spark):
    units = lambda ids: spark.createDataFrame([(i,) for i in ids], "org_id long")
    keys = lambda df: {r.org_id: r.unit_sk for r in df.collect()}
    first = unit_keys(units([5, 9, 7, 7]))
    assert keys(first) == {5: 1, 7: 2, 9: 3}
    assert keys(unit_keys(units([9, 6, 5, 1]), first)) == {5: 1, 7: 2, 9: 3, 1: 4, 6: 5}


def test_loads_run_side_by_side_and_an_error_leaves_the_others_logged(spark):
    both, finished = threading.Barrier(2, timeout=30), []

    def load(name, error=None):
        both.wait()  # is passed only while two loads are under way
        if error:
            raise error
        return name, spark.range(3).count()

    nightly.run_side_by_side(spark, [lambda: load("a"), lambda: load("b")], finished.append)
    assert sorted(finished) == [("a", 3), ("b", 3)]
    with pytest.raises(ValueError, match="broken"):
        nightly.run_side_by_side(spark, [lambda: load("c"), lambda: load("d", ValueError("broken"))], finished.append)
    assert finished[2:] == [("c", 3)]


def test_a_shared_intermediate_is_computed_once_for_loads_side_by_side(spark, tmp_path):
    calls, found = [], []

    def compute(rows):
        calls.append(1)
        time.sleep(0.5)  # long enough for the other load to ask for it as well
        return rows.withColumn("twice", F.col("id") * 2)

    def load():
        return (reuse("doubled", spark.range(5), compute).agg(F.sum("twice")).first()[0],)

    with staged_intermediates(str(tmp_path / "staging")):
        nightly.run_side_by_side(spark, [load, load, load], found.append)
    assert found == [(20,)] * 3 and len(calls) == 1
