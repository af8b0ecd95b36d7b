"""Definitions several jobs share: which admissions are clinical, which rows of
a versioned source are current, and the answer text of a form answer."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower
from wardbook.operators.keys import latest_per_key
from wardbook.operators.load import assign_surrogate_keys
from wardbook.operators.relational import broadcast_small

# Roots of the non-clinical organisation subtrees (training, test and research units).
NON_CLINICAL_ROOTS = [687, 1872, 2418]
# Census ward that only holds patients in transit; its stays do not make an inpatient.
TRANSIT_WARD = 104

# Tracked attributes of the patient dimension, in tie-break order.
PATIENT_TRACKED = [
    "medical_no", "patient_nm", "birth_dttm", "gender_cd", "marital_cd", "religion_id", "regional_cd",
    "nik", "address", "phone_no", "email", "mother_nm", "occupation_cd", "status_cd", "death_dttm",
]

DONE_ORDER_STATUSES = ["final", "verified"]
DEAD_STATUSES = ["cancelled", "nullified"]

# Shared intermediates of a run: while a staging folder is set, each shared
# intermediate (current rows of a versioned source, patient versions) is
# computed once per distinct input plan, written to the folder, and read back
# by every later job of the run instead of being recomputed.
_STAGING: dict = {"folder": None, "tables": {}}


@contextmanager
def staged_intermediates(folder: str):
    """Within the block, shared intermediates are materialised once under ``folder`` and reused."""
    previous = dict(_STAGING)
    _STAGING.update(folder=folder, tables={})
    try:
        yield
    finally:
        _STAGING.clear()
        _STAGING.update(previous)


def reuse(name: str, source: DataFrame, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``compute(source)``, or its materialised copy when a staging folder is active.

    Copies are keyed by the semantic hash of the input plan, so the same
    source read the same way maps to the same copy.  Of jobs that run side by
    side, the first to need a copy writes it and the others wait for it.
    """
    folder = _STAGING["folder"]
    if folder is None:
        return compute(source)
    plan = source._jdf.queryExecution().analyzed().semanticHash()
    copy = _STAGING["tables"].setdefault((name, plan), {"path": None, "lock": threading.Lock()})
    with copy["lock"]:
        if copy["path"] is None:
            path = os.path.join(folder, f"{name}-{plan & 0xFFFFFFFF:08x}")
            compute(source).write.parquet(path)
            copy["path"] = path
    return source.sparkSession.read.parquet(copy["path"])


def non_clinical_units(orgs: DataFrame) -> DataFrame:
    """org_id of the non-clinical roots and their direct children."""
    return orgs.where(F.col("org_id").isin(NON_CLINICAL_ROOTS) | F.col("parent_id").isin(NON_CLINICAL_ROOTS)) \
        .select("org_id")


def clinical_admissions(admissions: DataFrame, orgs: DataFrame) -> DataFrame:
    """Admissions outside the non-clinical subtrees (whatever their status)."""
    blocked = broadcast_small(non_clinical_units(orgs))
    return admissions.join(blocked, "org_id", "left_anti")


def counting_wards(orgs: DataFrame) -> DataFrame:
    """Census wards whose stays make an admission inpatient (the transit ward excluded)."""
    return orgs.where((F.col("census_ind") == "1") & (F.col("org_id") != TRANSIT_WARD)).select(
        F.col("org_id").alias("in_org_id"))


def unit_keys(orgs: DataFrame, given: DataFrame | None = None) -> DataFrame:
    """``(org_id, unit_sk)`` for every unit: the key it was ``given`` before, or the next numbers in id order."""
    new, last = orgs.select("org_id").distinct(), 0
    if given is not None:
        new = new.join(given, "org_id", "left_anti")
        last = given.agg(F.max("unit_sk")).first()[0] or 0
    keyed = assign_surrogate_keys(new, ["org_id"], sk="unit_sk", start=last + 1, partitions=1)  # units are few
    return keyed if given is None else given.select("org_id", "unit_sk").unionByName(keyed.select("org_id", "unit_sk"))


def _pruned(rows: DataFrame, always: list[str], columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with only the columns a job needs, in table order; all of them when none are named.

    While intermediates are staged, all jobs of the run share one full-width copy.
    """
    if not columns or _STAGING["folder"] is not None:
        return rows
    return rows.select(*[c for c in rows.columns if c in always or c in columns])


def live_segments(segments: DataFrame) -> DataFrame:
    """Stay segments that are not nullified or reserved; exact copies once."""
    return segments.where(~clean_lower("status_cd").isin("nullified", "reserved")).distinct()


def current_order_rows(order_roles: DataFrame, *columns: str) -> DataFrame:
    """Per (order_id, role_no), NULL role being one value: the latest version of the row.

    Greatest ``updated_dttm``, ties to the smallest ``status_cd``; exact copies once.
    ``columns`` names what the job needs besides the key, version and status, so that
    nothing else is read and shuffled; these columns complete the order.
    """
    rows = _pruned(order_roles, ["order_id", "role_no", "updated_dttm", "status_cd"], columns)
    return reuse("current_order_rows", rows, _current_order_rows)


def _current_order_rows(order_roles: DataFrame) -> DataFrame:
    rest = [c for c in order_roles.columns if c not in ("order_id", "role_no", "updated_dttm", "status_cd")]
    order = [F.col("updated_dttm").desc(), F.col("status_cd").asc_nulls_last()] + \
            [F.col(c).asc_nulls_last() for c in rest]
    return latest_per_key(order_roles, ["order_id", "role_no"], order)


def with_order_time(order_roles: DataFrame) -> DataFrame:
    """Order rows with ``ordered_dttm``, the earliest time over all rows of their order.

    Current rows taken from the result reuse its partitioning by order.
    """
    return order_roles.withColumn("ordered_dttm", F.min("order_dttm").over(Window.partitionBy("order_id")))


def done_order_rows(order_roles: DataFrame, *columns: str) -> DataFrame:
    """Current order rows whose status is final or verified."""
    return current_order_rows(order_roles, *columns).where(clean_lower("status_cd").isin(DONE_ORDER_STATUSES))


def current_dispense_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Per (prescription_id, order_id, sequence_id) the latest version; exact copies once.

    ``columns`` names what the job needs besides the key, version and status.
    """
    rows = _pruned(lines, ["prescription_id", "order_id", "sequence_id", "updated_dttm", "status_cd"], columns)
    return reuse("current_dispense_lines", rows, _current_dispense_lines)


def _current_dispense_lines(lines: DataFrame) -> DataFrame:
    rest = [c for c in lines.columns
            if c not in ("prescription_id", "order_id", "sequence_id", "updated_dttm", "status_cd")]
    order = [F.col("updated_dttm").desc(), F.col("status_cd").asc_nulls_last()] + \
            [F.col(c).asc_nulls_last() for c in rest]
    return latest_per_key(lines, ["prescription_id", "order_id", "sequence_id"], order)


def current_answers(observations: DataFrame, *columns: str) -> DataFrame:
    """Current form answers with their answer text.

    Per (order_id, obj_id): greatest ``updated_dttm``, ties to the greatest
    ``obs_value`` (NULL lowest); exact copies once; cancelled answers dropped
    afterwards.  ``answer_text`` is the long value when flagged, else the
    short one.  ``columns`` names what the job needs besides these.
    """
    rows = _pruned(observations, ["order_id", "obj_id", "updated_dttm", "obs_value", "obs_value_long_ind",
                                  "obs_value_long", "status_cd"], columns)
    return reuse("current_answers", rows, _current_answers)


MOST_QUESTIONS = 1000


def panel_answers(observations: DataFrame, panel: int, *columns: str) -> DataFrame:
    """Current answers given on one panel.

    The questions that occur on the panel are looked up first, so that the scan leaves
    out all others; a question's versions stay together.  With more than
    ``MOST_QUESTIONS`` of them, all answers are read instead, with the same result.
    """
    rows = observations
    if _STAGING["folder"] is None:
        asked = (observations.where(F.col("panel_id") == panel).select("obj_id").distinct()
                 .limit(MOST_QUESTIONS + 1).collect())
        if len(asked) <= MOST_QUESTIONS:
            wanted = F.col("obj_id").isin([r.obj_id for r in asked if r.obj_id is not None])
            if any(r.obj_id is None for r in asked):
                wanted |= F.col("obj_id").isNull()
            rows = observations.where(wanted)
    return current_answers(rows, "panel_id", *columns).where(F.col("panel_id") == panel)


def _current_answers(observations: DataFrame) -> DataFrame:
    rest = [c for c in observations.columns if c not in ("order_id", "obj_id", "updated_dttm", "obs_value")]
    order = [F.col("updated_dttm").desc(), F.col("obs_value").desc_nulls_last()] + \
            [F.col(c).asc_nulls_last() for c in rest]
    cur = latest_per_key(observations, ["order_id", "obj_id"], order)
    cur = cur.where(clean_lower("status_cd") != "cancelled")
    return cur.withColumn("answer_text", F.when(F.col("obs_value_long_ind") == "y", F.col("obs_value_long"))
                          .otherwise(F.col("obs_value")))


def latest_patient_rows(feed: DataFrame) -> DataFrame:
    """Per patient_id, the latest feed row: greatest ``updated_dttm``, then the
    greatest tracked values (NULL lowest), column by column."""
    return reuse("latest_patient_rows", feed, _latest_patient_rows)


def _latest_patient_rows(feed: DataFrame) -> DataFrame:
    order = [F.col("updated_dttm").desc()] + [F.col(c).desc_nulls_last() for c in PATIENT_TRACKED]
    rest = [c for c in feed.columns if c not in PATIENT_TRACKED and c not in ("patient_id", "updated_dttm")]
    order += [F.col(c).asc_nulls_last() for c in rest]
    return latest_per_key(feed, ["patient_id"], order)
