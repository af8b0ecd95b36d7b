import pytest


def test_panel_answers_without_a_question_stay_on_both_paths(spark, monkeypatch):
    from wardbook.plans import common
    rows = spark.sql("""select order_id, obj_id, timestamp_ntz'2026-01-01' updated_dttm, 'a' obs_value, 'n' obs_value_long_ind,
        cast(null as string) obs_value_long, 'done' status_cd, 7 panel_id from values (1, 5), (2, null) as t(order_id, obj_id)""")
    for most in (1000, 0):
        monkeypatch.setattr(common, "MOST_QUESTIONS", most)
        assert sorted(r.order_id for r in common.panel_answers(rows, 7).collect()) == [1, 2]
