import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wardbook.plans import beds, pathology
from wardbook.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pathology_forms_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(pathology.pathology_forms(spark, base), base, pathology.PATHOLOGY_FORMS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bed_dimension_properties(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    dim = beds.bed_dimension(spark, base).cache()
    sks = sorted(r.bed_sk for r in dim.select("bed_sk").collect())
    assert sks == list(range(1, len(sks) + 1))
    assert dim.where("is_current = 1").groupBy("bed_id").count().where("count <> 1").count() == 0
    assert dim.where("is_current = 0 and (valid_to is null or valid_to < valid_from)").count() == 0
    assert dim.where(F.col("valid_to") == dt.datetime(2026, 4, 1)).count() > 0
    rows = beds.clean_beds(Tables(spark, base).beds)
    last = rows.groupBy("bed_id").agg(F.max("updated_dttm").alias("updated_dttm"))
    now = rows.join(last, ["bed_id", "updated_dttm"]).select("bed_id", *beds.BED_TRACKED).distinct()
    cur = dim.where("is_current = 1").select("bed_id", *beds.BED_TRACKED)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, cur.collect()), key=key) == sorted(map(tuple, now.collect()), key=key)
    rerun = dim.where("is_current = 1").count()
    assert rerun == now.select("bed_id").distinct().count()
    dim.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lab_order_forms_properties(spark, data_root, folder):
    from wardbook.plans import lab_orders
    base = f"{data_root}/{folder}"
    df = lab_orders.lab_order_forms(spark, base).cache()
    assert df.groupBy(*lab_orders.REQUEST_KEY).count().where("count > 1").count() == 0
    orders = Tables(spark, base).order_roles.select("order_id").distinct()
    ordered = df.where("request_state = 'ordered'")
    assert ordered.where(F.col("order_id").isNull()).count() == 0
    assert ordered.join(orders, "order_id", "left_anti").count() == 0
    assert df.where("request_state = 'new' AND order_id IS NOT NULL").count() == 0
    # every request naming an existing order is matched to it, drafts included
    answers = Tables(spark, base).observations.where("panel_id = 940 AND request_ref IS NOT NULL")
    named = answers.select(F.substring_index("request_ref", "^", 1).alias("order_id")).distinct()
    assert ordered.select("order_id").distinct().join(named, "order_id", "left_anti").count() == 0
    df.unpersist()
