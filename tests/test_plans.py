"""Physical plans of every job: no Cartesian products or nested-loop joins, no row-at-a-time
row-at-a-time UDFs, and every single-partition exchange sits on top of a pre-aggregation."""

import pytest

from wardbook.plans.catalog import all_jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]
JOBS = all_jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    plan = "\n".join(lines)
    assert not [f for f in FORBIDDEN if f in plan], plan
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1], "\n".join(lines[i:i + 3])
