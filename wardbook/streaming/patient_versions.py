"""Patient versions kept current from the stream of patient changes, in whatever order the changes arrive.

Spark's state store holds the changes that are known, so that one from a copy or a repeated batch adds nothing.  The new
ones of each batch are kept (``streaming.batches``).  At the end of a run, the versions of all patients with new changes,
however late, are worked out from all their changes and merged into the stored versions once, so that the
result depends neither on the order of arrival nor on how the stream is cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.operators.load import versions_from_history
from wardbook.plans.common import PATIENT_TRACKED
from wardbook.plans.patient_loads import IDENTITY, PARTITIONS, version_fields
from wardbook.plans.patients import PATIENT_DIMENSION_SCD2_SQL
from wardbook.session import scratch_path
from wardbook.sources.stored import StoredTable
from wardbook.sources.tables import table_path
from wardbook.streaming.batches import add_batches, new_batches
from wardbook.streaming.order_upsert import stream_reader

#: The state is on disk, and a batch saves only what it changed there.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def version_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, T.StructType(version_fields()), F.pmod(F.xxhash64("patient_id"), F.lit(PARTITIONS)))


def merge_batches(table: StoredTable, batches_dir: str) -> None:
    """Merge the versions of all patients with changes in the batches after the table's latest version."""
    new = new_batches(table.spark, batches_dir, max(table.versions(), default=None))
    if new is None:
        return
    changed = new[0].select(F.col("patient_id").alias("_changed")).distinct()
    history, number = new_batches(table.spark, batches_dir, None)
    history = history.join(changed, F.col("patient_id").eqNullSafe(F.col("_changed")), "left_semi")
    versions = versions_from_history(history, ["patient_id"], PATIENT_TRACKED, "updated_dttm")
    table.merge(versions, IDENTITY, number, moving=False, owners=["patient_id"])


def run_patient_version_stream(spark: SparkSession, source: str, table: StoredTable, checkpoint: str,
                               max_files_per_trigger: int = 1) -> None:
    """Process all available patient changes into ``table``, then stop; progress and state are in ``checkpoint``."""
    batches_dir = os.path.join(table.folder, "_batches")
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
        changes = (stream_reader(spark, source, "patient_feed", max_files_per_trigger)
                   .select("patient_id", "updated_dttm", *PATIENT_TRACKED).dropDuplicates())
        add_batches(changes, batches_dir, checkpoint, lambda batch: batch)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    merge_batches(table, batches_dir)


def stream_patient_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The patient versions after the whole patient feed was read as a stream."""
    state = scratch_path(spark, "patient-versions")
    table = version_table(spark, os.path.join(state, "table"))
    run_patient_version_stream(spark, table_path(base_dir, "patient_feed"), table, os.path.join(state, "checkpoint"))
    return table.read().select("patient_id", "medical_no", "patient_nm", "nik", "address", "phone_no", "status_cd", "valid_from",
                               "valid_to", "is_current")


STREAM_PATIENT_VERSIONS_SQL = f"SELECT * EXCLUDE (sk) FROM ({PATIENT_DIMENSION_SCD2_SQL})"
