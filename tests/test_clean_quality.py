"""Cleansing and data-quality operators on small frames built here."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators import clean, quality
from wardbook.operators.extract import backfill, changed_entities, incremental_scan, target_slice


def test_conform_renames_casts_and_fills(spark):
    df = spark.createDataFrame([("1", "x", "2026-01-02"), ("bad", "y", None)], "a string, b string, d string")
    schema = StructType.fromDDL("id bigint, d date, src string, extra int")
    out = clean.conform(df, schema, renames={"a": "id"}, constants={"src": "EHR"}).collect()
    assert [tuple(r) for r in out] == [(1, dt.date(2026, 1, 2), "EHR", None), (None, None, "EHR", None)]


def test_sentinels_map_codes_classify(spark):
    df = spark.createDataFrame([(None, "", 0, "3x1"), ("a", "-", 5, "zz")], "s string, t string, n int, f string")
    filled = clean.fill_sentinels(df, {"s": "-", "t": "-", "n": 0}).collect()
    assert [(r.s, r.t) for r in filled] == [("-", "-"), ("a", "-")]
    nulled = clean.null_sentinels(df, {"t": ["-", ""], "n": [0]}).collect()
    assert [(r.t, r.n) for r in nulled] == [(None, None), (None, 5)]
    got = df.select(clean.map_codes(F.col("f"), {"3x1": "three"}).alias("m"),
                    clean.classify([(F.col("n") > 3, "big"), (F.col("n") >= 0, "small")], "none").alias("c"),
                    clean.route_by_prefix(F.lit("00123"), [("00", "system1")], "system2").alias("r")).collect()
    assert [(r.m, r.c, r.r) for r in got] == [("three", "small", "system1"), ("zz", "big", "system1")]


def test_coerce_numeric_and_reversal(spark):
    df = spark.createDataFrame([("2.5",), ("3.5",), ("x",), (" 10.49 ",)], "v string")
    assert [r.v for r in clean.coerce_numeric(df, "v").collect()] == [2, 4, 10]
    lines = spark.createDataFrame([(True, 2.0, 5.0), (False, 1.0, 3.0)], "ret boolean, qty double, price double")
    out = clean.as_reversal(lines, F.col("ret"), ["price"]).collect()
    assert [(r.qty, r.price) for r in out] == [(2.0, -5.0), (1.0, 3.0)]


def test_quality_operators(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    b = spark.createDataFrame([(1,)], "k int")
    counts = quality.table_counts([("a", a), ("b", b)]).orderBy("id").collect()
    assert [(r.id, r.table_name, r.row_total) for r in counts] == [(1, "a", 3), (2, "b", 1)]
    rec = quality.reconcile_counts(a, b, F.col("k"), "k").orderBy("k").collect()
    assert [(r.k, r.source_count, r.fact_count, r.mismatch) for r in rec] == [(1, 1, 1, 0), (2, 2, 0, 1)]
    ch = spark.createDataFrame([("modified",), ("modified",)], "change_type string")
    summ = {r.change_type: r.total for r in quality.load_summary(ch, ["inserted", "modified"]).collect()}
    assert summ == {"inserted": 0, "modified": 2}


def test_extract_operators(spark):
    t = dt.datetime
    rows = spark.createDataFrame([(1, t(2026, 3, 17, 23)), (2, t(2026, 3, 18)), (3, t(2026, 3, 20))],
                                 "id int, ts timestamp_ntz")
    got = [r.id for r in incremental_scan(rows, {"ts": (2, 0)}, "2026-03-20 00:00:00").collect()]
    assert got == [2]
    parent = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "id int, touched int")
    child = spark.createDataFrame([(2, 1), (2, 0), (1, 0)], "id int, touched int")
    p, (c,) = changed_entities(parent, [child], ["id"], lambda f: f["touched"] == 1)
    assert sorted(r.id for r in p.collect()) == [2, 3]
    assert sorted(r.id for r in c.collect()) == [2, 2]
    tgt = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "a int, b int")
    src = spark.createDataFrame([(1, 2), (2, 2)], "a int, b int")
    assert [tuple(r) for r in target_slice(tgt, src, ["a", "b"]).collect()] == [(1, 2)]
    old = spark.createDataFrame([(dt.date(2026, 2, 1), 1), (dt.date(2026, 2, 20), 2)], "d date, n int")
    new = spark.createDataFrame([(dt.date(2026, 2, 1), 9), (dt.date(2026, 2, 20), 9)], "d date, n int")
    got = sorted(tuple(r) for r in backfill(old, new, "d", "2026-02-01", "2026-02-10").collect())
    assert got == [(dt.date(2026, 2, 1), 9), (dt.date(2026, 2, 20), 2)]
