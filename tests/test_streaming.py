import datetime as dt
import os
import shutil
import tempfile

import pytest

from tests.oracle import assert_same
from wardbook.sources.tables import schema_of
from wardbook.streaming import daily_counts, patient_versions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_count_stream_equals_batch(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(daily_counts.stream_daily_lab_counts(spark, base), base, daily_counts.STREAM_DAILY_LAB_COUNTS_SQL)


def write_files(spark, folder, table, files):
    """One file for each list of rows (made up for the test) in ``files``; columns that a row leaves out are null."""
    for rows in files:
        schema = schema_of(table)
        full = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)


def day(n, month=3):
    return dt.datetime(2026, month, n)


def test_daily_counts_write_each_day_once_a_run(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    fill = lambda i, n, late=0: {"order_id": i, "panel_id": 940, "obs_dttm": day(n), "updated_dttm": day(n + late)}
    write_files(spark, source, "observations", [[fill(1, 2), fill(2, 3)], [fill(1, 2), fill(3, 2)], [fill(4, 3), fill(5, 3, 11)]])
    mart = daily_counts.run_daily_count_stream(spark, source, state)
    counts = lambda: {r.count_date.day: r.fill_count for r in daily_counts.latest_version(spark, mart).collect()}
    folders = lambda: [f for f, _, _ in os.walk(state) if "=2026-" in f]
    assert counts() == {2: 2, 3: 2} and len(folders()) == 2
    write_files(spark, source, "observations", [[fill(6, 3), fill(4, 3)], [fill(7, 4)]])
    daily_counts.run_daily_count_stream(spark, source, state)
    assert counts() == {2: 2, 3: 3, 4: 1} and len(folders()) == 4


def test_patient_versions_are_merged_once_a_run_and_after_a_stop(spark, tmp_path, monkeypatch):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "checkpoint")
    table = patient_versions.version_table(spark, str(tmp_path / "table"))
    change = lambda i, n, name: {"patient_id": i, "updated_dttm": day(n), "patient_nm": name}
    found = lambda: sorted((r.patient_id, r.valid_from.day, r.patient_nm, r.valid_to and r.valid_to.day) for r in table.read().collect())
    write_files(spark, source, "patient_feed", [[change(1, 5, "b"), change(2, 1, "x")], [change(1, 3, "a")], [change(1, 5, "b")]])
    patient_versions.run_patient_version_stream(spark, source, table, checkpoint)
    assert len(table.versions()) == 1
    assert found() == [(1, 3, "a", 5), (1, 5, "b", None), (2, 1, "x", None)]
    write_files(spark, source, "patient_feed", [[change(1, 4, "b")], [change(1, 7, "c")]])
    with monkeypatch.context() as stopped:  # a run that ends before its merge
        stopped.setattr(patient_versions, "merge_batches", lambda *a: None)
        patient_versions.run_patient_version_stream(spark, source, table, checkpoint)
    patient_versions.run_patient_version_stream(spark, source, table, checkpoint)
    assert len(table.versions()) == 2
    assert found() == [(1, 3, "a", 4), (1, 4, "b", 7), (1, 7, "c", None), (2, 1, "x", None)]
