"""The nightly load: every staging job, then every warehouse, mart and check
job, each loaded into its versioned warehouse table (``plans.loads``).

A run has a version number and a run time.  After each job's table version
is written, a row (version, job, rows) is appended to the run log under
``<warehouse>/_runs``; a restarted run with the same version skips the jobs
already logged and redoes the rest.  Rerunning a version rewrites it from
the previous version, so the result is the same.

The date of the run time is passed to every job that looks back from a date (``as_of``), and the day before it to
those that report a day (``day``).  After these jobs, which compute their whole table, come the loads that
merge only changes into stored tables (``plans.incremental``).  A second warehouse gets the same
prescription lines.

The jobs of a layer do not read one another's tables, so some of them run side by side: a single
load leaves cores idle while its last tasks finish and while its next step is planned.  A layer starts when the one
before it is done.  After a failure no further job starts; those under way are finished and logged.

Within a run, the intermediates many jobs share (current rows of the order,
dispense and answer sources, latest patient rows, patient versions) are
materialised once in the run's staging folder and read back by every job
that needs them.
"""

from __future__ import annotations

import inspect
import os
import threading
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import shift_days, ts_lit
from wardbook.plans.catalog import LAYERS
from wardbook.plans.common import staged_intermediates, unit_keys
from wardbook.plans.incremental import DEPENDENT, INCREMENTAL
from wardbook.plans.loads import load, raise_alerts
from wardbook.session import scratch_path
from wardbook.sources.sinks import latest_version, path_exists, write_version
from wardbook.sources.tables import Tables

#: Tables that both warehouses hold.
SHARED = {"prescription_lines"}
#: How many loads run at the same time.
SIDE_BY_SIDE = 6
RUN_LOG_SCHEMA = "version long, step_no int, layer string, job string, rows_written long, seconds double"


def _done_jobs(spark: SparkSession, log_dir: str, version: int) -> set[str]:
    if not path_exists(spark, log_dir):
        return set()
    done = spark.read.parquet(log_dir).where(F.col("version") == version).select("job").distinct()
    return {r.job for r in done.collect()}


def dates_for(job: Callable, run_ts: str) -> dict[str, str]:
    """The dates that a job takes, for a run at ``run_ts``."""
    dates = {"as_of": run_ts[:10], "day": shift_days(run_ts[:10], -1)[:10]}
    return {k: v for k, v in dates.items() if k in inspect.signature(job).parameters}


def stored_unit_keys(spark: SparkSession, source_dir: str, warehouse_dir: str, version: int) -> DataFrame:
    """The keys of all units, stored in the warehouse so that each unit keeps its own; new units are added."""
    folder = os.path.join(warehouse_dir, "_unit_keys")
    write_version(unit_keys(Tables(spark, source_dir).org_units, latest_version(spark, folder, before=version)), folder, version)
    return latest_version(spark, folder, before=version + 1)


def run_side_by_side(spark: SparkSession, loads: list[Callable[[], tuple]], finished: Callable[[tuple], None]) -> None:
    """Run ``loads``, some at a time, and pass the result of each to ``finished`` in the calling thread.

    The first error is raised once the loads under way have ended; the others are not started.
    """
    def call(load: Callable[[], tuple]) -> tuple:
        # planning takes its settings from the session that is active in the thread
        SparkSession._get_j_spark_session_class(spark._jvm).setActiveSession(spark._jsparkSession)
        return load()

    error = None
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        # wrapped one by one, so that each load has local properties of its own
        running = [pool.submit(inheritable_thread_target(spark)(call), load) for load in loads]
        for load in as_completed(running):
            if load.cancelled():
                continue
            if load.exception() is None:
                finished(load.result())
                continue
            error = error or load.exception()
            for other in running:
                other.cancel()
    if error is not None:
        raise error


def run_nightly(spark: SparkSession, source_dir: str, warehouse_dir: str, version: int, run_ts: str,
                only: set[str] | None = None, second_warehouse: str | None = None) -> DataFrame:
    """Run (or resume) one nightly load; returns the run log of this version."""
    log_dir = os.path.join(warehouse_dir, "_runs")
    done = _done_jobs(spark, log_dir, version)
    stamp = ts_lit(run_ts)
    staging = os.path.join(warehouse_dir, "_staging", f"v{version}-{os.getpid()}-{int(time.time())}")
    unit_key_lock = threading.Lock()

    def full(name: str, job: Callable) -> int:
        dates = dates_for(job, run_ts)
        keys = {}
        if "given_keys" in inspect.signature(job).parameters:
            with unit_key_lock:
                keys["given_keys"] = stored_unit_keys(spark, source_dir, warehouse_dir, version)
        rows = load(spark, name, job(spark, source_dir, **dates, **keys), os.path.join(warehouse_dir, name), version, stamp, dates)
        raise_alerts(spark, name, warehouse_dir, version, stamp)
        if second_warehouse and name in SHARED:
            write_version(latest_version(spark, os.path.join(warehouse_dir, name), before=version + 1),
                          os.path.join(second_warehouse, name), version)
        return rows

    def changes(name: str, job: Callable) -> int:
        return sum((job(spark, source_dir, warehouse_dir, run_ts[:10]) or {}).values())

    def step(number: int, layer: str, name: str, job: Callable) -> tuple:
        start = time.time()
        rows = (changes if layer == "incremental" else full)(name, job)
        return version, number, layer, name, rows, round(time.time() - start, 3)

    def log(row: tuple) -> None:
        spark.createDataFrame([row], RUN_LOG_SCHEMA).write.mode("append").parquet(log_dir)

    def run(layer: str, names: Iterable[str]) -> None:
        run_side_by_side(spark, [partial(step, *steps[layer, name]) for name in names if (layer, name) in steps], log)

    layers = [*LAYERS, ("incremental", INCREMENTAL)]
    chosen = [(layer, name, job) for layer, jobs in layers for name, job in jobs.items() if only is None or name in only]
    steps = {(layer, name): (number, layer, name, job) for number, (layer, name, job) in enumerate(chosen, 1) if name not in done}
    with staged_intermediates(staging):
        for layer, jobs in LAYERS:
            run(layer, jobs)
    run("incremental", [name for name in INCREMENTAL if name not in DEPENDENT])
    run("incremental", [name for name in INCREMENTAL if name in DEPENDENT])
    return spark.read.parquet(log_dir).where(F.col("version") == version)


def nightly_load_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every load in dependency order into a fresh warehouse folder and return the run log."""
    warehouse = scratch_path(spark, "nightly-warehouse")
    return run_nightly(spark, base_dir, warehouse, 1, "2026-04-01 00:00:00")
