import datetime as dt
import os
from decimal import Decimal

import pytest
from wardbook.plans import fact_loads
from wardbook.sources.tables import schema_of

SCHEMA = "id int, part_no int, day string, v string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_nightly_fee_runs_by_hand(spark, tmp_path):
    at = lambda s: dt.datetime.fromisoformat(s)
    row = lambda order, amount, status, changed: (order, 1, 1, 1, at("2026-03-15"), 5, "S", "Konsul", 10, "DPJP", 9, "JM",
                                                  amount, 0, 71, status, None, None, None, at(changed))
    data = [row("A", 4, "new", "2026-03-16"), row("A", 6, "final", "2026-03-18 10:00:00"), row("B", 3, "final", "2026-03-16"),
            row("C", 2, "final", "2026-03-19 23:00:00")]
    data = [tuple(Decimal(v) if i in (8, 12, 13) else v for i, v in enumerate(r)) for r in data]
    orders = spark.createDataFrame(data, schema_of("order_roles"))
    units = spark.createDataFrame([(5, 0, "Clinic", "clinic", None, None)], schema_of("org_units"))
    fact = fact_loads.fee_fact(spark, str(tmp_path))
    for day in ("2026-03-17", "2026-03-18", "2026-03-19", "2026-03-20", "2026-03-20", "2026-03-21"):
        fact_loads.load_fees(fact, orders, units, day)
    got = {r.order_id: (int(r.fee), r.insert_ts.day, r.update_ts and r.update_ts.day) for r in fact.read().collect()}
    assert got == {"A": (6, 17, 19), "B": (3, 17, None), "C": (2, 20, None)}
