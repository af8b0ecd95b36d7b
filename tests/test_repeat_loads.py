from pyspark.sql import functions as F

from wardbook.operators.forms import decode_choice, json_body_rows
from wardbook.operators.load import insert_new, upsert


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_loading_the_same_rows_again_changes_nothing(spark):
    source = spark.createDataFrame([(1, 1, "a"), (1, None, "b"), (2, None, "c")], "order_id int, role_no int, v string")
    keys = ["order_id", "role_no"]
    assert rows(upsert(source, source, keys)) == rows(source)
    assert rows(insert_new(source, source, keys)) == rows(source)


def test_rows_without_a_source_tag_survive_a_scoped_load(spark):
    target = spark.createDataFrame([(1, "x", None), (2, "x", 1)], "id int, v string, tag int")
    source = spark.createDataFrame([(2, "y", 1)], "id int, v string, tag int")
    assert rows(upsert(target, source, ["id"], scope={"tag": 1})) == [(1, "x", None), (2, "y", 1)]


def test_odd_answers(spark):
    df = spark.createDataFrame([("2147483647",), ("1^n^m",), ("1\n",)], "t string")
    labels = F.array(F.lit("a"), F.lit("b"))
    assert [r[0] for r in df.select(decode_choice(F.col("t"), labels)).collect()] == [None, "b: n^m", None]
    df = spark.createDataFrame([('{"body":[["a"]]}',), ('{"body":[["a"]]} x',), ('{"body":[["a"]]}{}',)], "t string")
    assert [r[0] for r in df.select(json_body_rows(F.col("t"))).collect()] == [[["a"]], None, None]
