"""Edge cases and properties of the building blocks, on small frames built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wardbook.functions.scalar import hms, hour_slot, is_decimal_text, valid_nik
from wardbook.operators import forms
from wardbook.operators.graph import ancestor_closure, connected_components
from wardbook.operators.keys import survivors, top_rank
from wardbook.operators.load import (assign_surrogate_keys, diff, insert_new, rows_not_in, scd2_merge,
                                     upsert, versions_from_history)
from wardbook.operators.relational import asof_join, exclude_keys, fill_from, union_by_priority

T = dt.datetime


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_diff_is_null_safe_and_ignores_target_only(spark):
    target = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (4, "d", None)], "k int, v string, w string")
    source = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", None)], "k int, v string, w string")
    got = rows(diff(source, target, ["k"]), "k", "change_type")
    assert got == [(1, "unchanged"), (2, "modified"), (3, "inserted")]


def test_upsert_stamps_resets_and_is_idempotent(spark):
    run = F.lit(T(2026, 4, 1)).cast("timestamp_ntz")
    target = spark.createDataFrame(
        [(1, "a", T(2026, 1, 1), None, 1), (2, "b", T(2026, 1, 1), None, 1), (9, "z", T(2026, 1, 1), None, 1)],
        "k int, v string, ins timestamp_ntz, upd timestamp_ntz, sent int")
    source = spark.createDataFrame([(1, "a"), (2, "B"), (3, "c")], "k int, v string")
    nxt = upsert(target, source, ["k"], audit=("ins", "upd"), run_ts=run, reset={"sent": 0})
    got = {r.k: r for r in nxt.collect()}
    assert (got[1].v, got[1].upd, got[1].sent) == ("a", None, 1)
    assert (got[2].v, got[2].ins, got[2].upd, got[2].sent) == ("B", T(2026, 1, 1), T(2026, 4, 1), 0)
    assert (got[3].ins, got[3].upd, got[3].sent) == (T(2026, 4, 1), None, 0)
    assert got[9].v == "z"
    again = upsert(nxt, source, ["k"], audit=("ins", "upd"), run_ts=F.lit(T(2026, 5, 1)).cast("timestamp_ntz"),
                   reset={"sent": 0})
    assert rows(again) == rows(nxt)


def test_upsert_scope_and_guard(spark):
    target = spark.createDataFrame([(1, 1, "y"), (1, 2, "y"), (2, 1, "n")], "k int, src int, v string")
    source = spark.createDataFrame([(1, 1, "n"), (2, 1, "y")], "k int, src int, v string")
    guard = ~((F.col("t.v") == "y") & (F.col("s.v") == "n"))
    got = rows(upsert(target, source, ["k", "src"], scope={"src": 1}, guard=guard))
    assert got == [(1, 1, "y"), (1, 2, "y"), (2, 1, "y")]


def test_insert_new_keeps_first_value(spark):
    target = spark.createDataFrame([(1, 10)], "k int, v int")
    source = spark.createDataFrame([(1, 99), (2, 20)], "k int, v int")
    assert rows(insert_new(target, source, ["k"])) == [(1, 10), (2, 20)]


def test_rows_not_in_keeps_repeats_and_matches_nulls(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "x"), (3, "y")], "a int, b string")
    right = spark.createDataFrame([(1, None), (3, "y"), (3, "y")], "a int, b string")
    assert rows(rows_not_in(left, right)) == [(2, "x"), (2, "x")]


def test_surrogate_keys_are_consecutive_in_order(spark):
    rnd = random.Random(3)
    data = [(rnd.randint(0, 50), rnd.random()) for _ in range(997)]
    df = spark.createDataFrame(data, "g int, x double").repartition(5)
    keyed = assign_surrogate_keys(df, ["g", "x"], sk="sk", start=101, partitions=7)
    got = [(r.g, r.x) for r in keyed.orderBy("sk").collect()]
    assert got == sorted(data)
    assert [r.sk for r in keyed.orderBy("sk").collect()] == list(range(101, 101 + len(data)))


def test_versions_revert_and_copies(spark):
    hist = spark.createDataFrame([
        (1, "A", T(2026, 1, 1)), (1, "A", T(2026, 1, 1)), (1, "B", T(2026, 1, 2)), (1, "B", T(2026, 1, 3)),
        (1, "A", T(2026, 1, 4)), (2, None, T(2026, 1, 1)), (2, None, T(2026, 1, 5))],
        "id int, v string, ts timestamp_ntz")
    got = rows(versions_from_history(hist, ["id"], ["v"], "ts"), "id", "v", "valid_from", "valid_to", "is_current")
    assert got == [(1, "A", T(2026, 1, 1), T(2026, 1, 2), 0), (1, "A", T(2026, 1, 4), None, 1),
                   (1, "B", T(2026, 1, 2), T(2026, 1, 4), 0), (2, None, T(2026, 1, 1), None, 1)]


def test_scd2_merge_closes_opens_and_reruns_clean(spark):
    dim = spark.createDataFrame([(1, 1, "A", T(2026, 1, 1), None, 1), (2, 2, "B", T(2026, 1, 1), None, 1)],
                                "sk long, id int, v string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                "is_current int")
    src = spark.createDataFrame([(1, "A2"), (2, "B"), (3, "C")], "id int, v string")
    run = F.lit(T(2026, 2, 1)).cast("timestamp_ntz")
    nxt = scd2_merge(dim, src, ["id"], ["v"], run)
    got = rows(nxt, "sk", "id", "v", "valid_to", "is_current")
    assert got == [(1, 1, "A", T(2026, 2, 1), 0), (2, 2, "B", None, 1), (3, 1, "A2", None, 1), (4, 3, "C", None, 1)]
    again = scd2_merge(nxt, src, ["id"], ["v"], F.lit(T(2026, 3, 1)).cast("timestamp_ntz"))
    assert rows(again) == rows(nxt)
    assert again.where("is_current = 1").groupBy("id").count().where("count > 1").count() == 0


def test_asof_join_ties_and_unmatched(spark):
    left = spark.createDataFrame([("d", T(2026, 1, 1, 0)), ("d", T(2026, 1, 5, 12)), ("d", T(2026, 1, 7)),
                                  ("e", T(2026, 1, 7)), (None, T(2026, 1, 7))], "k string, t timestamp_ntz")
    right = spark.createDataFrame([("d", T(2026, 1, 1, 6), "p1"), ("d", T(2026, 1, 5, 8), "p2"),
                                   ("d", T(2026, 1, 5, 8), "p3"), ("d", T(2026, 1, 9), "p4")],
                                  "k string, rt timestamp_ntz, name string")
    got = asof_join(left, right, ["k"], "t", "rt", ["name"]).select("k", "t", "name").collect()
    got = [tuple(r) for r in got]
    expected = [("d", T(2026, 1, 1, 0), None), ("d", T(2026, 1, 5, 12), "p2"), ("d", T(2026, 1, 5, 12), "p3"),
                ("d", T(2026, 1, 7), "p2"), ("d", T(2026, 1, 7), "p3"), ("e", T(2026, 1, 7), None),
                (None, T(2026, 1, 7), None)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(11)
    base = T(2026, 1, 1)
    lefts = [(rnd.choice("abc"), base + dt.timedelta(hours=rnd.randint(0, 24 * 20))) for _ in range(300)]
    rights = [(rnd.choice("abc"), base + dt.timedelta(hours=rnd.randint(0, 24 * 20)), i) for i in range(120)]
    got = asof_join(spark.createDataFrame(lefts, "k string, t timestamp_ntz"),
                    spark.createDataFrame(rights, "k string, rt timestamp_ntz, i int"), ["k"], "t", "rt", ["i"])
    expected = []
    for k, t in lefts:
        cands = [r for r in rights if r[0] == k and r[1] <= t]
        best = max((r[1] for r in cands), default=None)
        hits = [r[2] for r in cands if r[1] == best]
        expected += [(k, t, i) for i in hits] or [(k, t, None)]
    got = [tuple(r) for r in got.select("k", "t", "i").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_connected_components_long_chain_and_brute_force(spark):
    chain = [(i, f"t{i}") for i in range(40)] + [(i + 1, f"t{i}") for i in range(40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "node int, token string"),
                                                             "node", "token").collect()}
    assert set(got.values()) == {0} and len(got) == 41
    rnd = random.Random(5)
    edges = [(rnd.randint(0, 60), f"x{rnd.randint(0, 45)}") for _ in range(80)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node int, token string"),
                                                             "node", "token").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for n, t in edges:
        a, b = find(("n", n)), find(("t", t))
        if a != b:
            parent[a] = b
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(("n", n)), set()).add(n)
    for members in groups.values():
        assert {got[m] for m in members} == {min(members)}


def test_ancestor_closure_with_cycle_and_missing_parent(spark):
    nodes = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5)], "id long, parent long")
    got = rows(ancestor_closure(nodes, "id", "parent"))
    assert (1, 3, 2) in got and (2, 3, 1) in got and (3, 3, 0) in got and (4, 4, 0) in got
    assert (6, 5, 1) in got and (5, 6, 1) in got and (5, 5, 0) in got
    assert len(got) == len(set((a, d) for a, d, _ in got))


def test_top_rank_keeps_ties_and_survivors_can_empty_a_group(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 5, 2), (1, 3, 3), (2, 1, 8), (2, 2, 9)], "g int, a int, b int")
    assert rows(top_rank(df, ["g"], [F.col("a").desc()]), "g", "b") == [(1, 1), (1, 2), (2, 9)]
    kept = survivors(df, [(["g"], [F.col("a").asc()]), (["g"], [F.col("b").asc()])])
    assert rows(kept, "g", "b") == [(2, 8)]


def test_exclude_keys_null_policy(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, m string")
    bl = spark.createDataFrame([("a",), (None,)], "m string")
    assert rows(exclude_keys(df, bl, "m"), "id") == [(2,), (3,)]
    assert rows(exclude_keys(df, bl, "m", keep_null=False), "id") == [(3,)]


def test_fill_from_and_priority_union(spark):
    df = spark.createDataFrame([(1, None), (2, "-"), (3, "x")], "k int, v string")
    fb = spark.createDataFrame([(1, "f1"), (2, "f2"), (3, "f3")], "k int, v string")
    got = rows(fill_from(df, fb, ["k"], ["v"], missing=lambda c: c.isNull() | (c == "-")))
    assert got == [(1, "f1"), (2, "f2"), (3, "x")]
    a = spark.createDataFrame([(1, "a")], "k int, v string")
    b = spark.createDataFrame([(1, "b"), (2, "b")], "k int, v string")
    assert rows(union_by_priority([a, b], ["k"])) == [(1, "a"), (2, "b")]


def test_form_decoders(spark):
    script = '// comment\n$VAL_OPTION["0"] = "left";$VAL_OPTION["1"]="right";\n$VAL_OPTION["1"] = "right (rev)";'
    vars_ = spark.createDataFrame([(7, script), (8, None), (9, "")], "obj_id long, param_script string")
    cb = rows(forms.build_codebook(vars_))
    assert cb == [(7, "0", "left"), (7, "1", "right (rev)")]
    df = spark.createDataFrame([("1|0|7", "2^note", "0^2|5^3", "3", "x")], "m string, c string, p string, k string, q string")
    opts = F.create_map(F.lit("0"), F.lit("left"), F.lit("1"), F.lit("right"))
    stm = F.array(F.lit("left"), F.lit("right"), F.lit("right (rev)"))
    r = df.select(forms.decode_multi(F.col("m"), opts).alias("m"),
                  forms.decode_choice(F.col("c"), stm).alias("c"),
                  forms.decode_choice(F.col("k"), stm).alias("k"),
                  forms.decode_choice(F.col("q"), stm).alias("q"),
                  forms.decode_pairs(F.col("p"), opts).alias("p"),
                  forms.decode_with_note(F.lit("7^note"), opts).alias("n"),
                  forms.max_code(F.lit("1|9|4^x|3"), F.lit(9)).alias("s"),
                  forms.max_code(F.lit(""), None).alias("z")).first()
    assert r.m == "right, left, 7"
    assert r.c == "right (rev): note" and r.k is None and r.q is None
    assert r.p == "left = 2, 5 = 3"
    assert r.n == "Unknown(7) : note"
    assert r.s == 3 and r.z == 0
    bad = spark.createDataFrame([('{"body":[["Hb","2026-01-0',), ('{"body":[["Hb"," 2026-01-02 ","1"]]}',)], "t string")
    got = bad.select(F.size(forms.json_body_rows(F.col("t"))).alias("n")).collect()
    assert [g.n for g in got] in ([-1, 1], [None, 1])


def test_scalar_functions(spark):
    df = spark.createDataFrame([(0,), (90061,), (450000,)], "s long")
    assert [r[0] for r in df.select(hms("s")).collect()] == ["00:00:00", "25:01:01", "125:00:00"]
    ts = spark.createDataFrame([(T(2026, 1, 1, 8, 40),)], "t timestamp_ntz")
    r = ts.select(hour_slot("t", 30).alias("a"), hour_slot("t", 120).alias("b")).first()
    assert (r.a, r.b) == ("09:00:00", "10:00:00")
    txt = spark.createDataFrame([(" 36.8 ",), ("37,2",), ("-1",), ("abc",), (None,), ("1.",)], "x string")
    assert [r[0] for r in txt.select(is_decimal_text("x")).collect()] == [True, False, True, False, False, False]
    nik = spark.createDataFrame([(" 1234567890123456",), ("0000000000000000",), ("12345",), ("-",)], "n string")
    assert [r[0] for r in nik.select(valid_nik("n")).collect()] == ["1234567890123456", None, None, None]


def test_versions_match_a_plain_ordered_scan(spark):
    """Random histories spread over a few days, with several rows per day and ties in time,
    compared with a direct ordered scan per key."""
    rnd = random.Random(21)
    base = T(2026, 1, 1)
    hist = [(rnd.randint(1, 4), rnd.choice(["A", "B", None]), base + dt.timedelta(hours=rnd.randint(0, 96)))
            for _ in range(200)]
    got = [tuple(r) for r in versions_from_history(
        spark.createDataFrame(hist, "id int, v string, ts timestamp_ntz"), ["id"], ["v"], "ts")
        .select("id", "v", "valid_from", "valid_to", "is_current").collect()]
    expected = []
    for key in {h[0] for h in hist}:
        seq = sorted({(ts, v) for k, v, ts in hist if k == key}, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
        opened, prev = [], object()
        for ts, v in seq:
            if v != prev:
                opened.append((ts, v))
            prev = v
        for i, (ts, v) in enumerate(opened):
            nxt = opened[i + 1][0] if i + 1 < len(opened) else None
            expected.append((key, v, ts, nxt, 0 if nxt else 1))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_versions_do_not_depend_on_the_bucket_size(spark):
    rnd = random.Random(8)
    base = T(2026, 1, 1)
    hist = [(rnd.randint(1, 3), rnd.choice(["A", "B"]), base + dt.timedelta(minutes=rnd.randint(0, 4000)))
            for _ in range(150)]
    df = spark.createDataFrame(hist, "id int, v string, ts timestamp_ntz")
    by_day = rows(versions_from_history(df, ["id"], ["v"], "ts"))
    by_hour = rows(versions_from_history(df, ["id"], ["v"], "ts", bucket="hour"))
    assert by_day == by_hour
