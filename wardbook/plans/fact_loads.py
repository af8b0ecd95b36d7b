"""Incremental loads of stored facts: the nightly fee load and reloads of a past date range."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import date_lit, shift_days, ts_lit
from wardbook.operators.load import INSERTED, MODIFIED, UNCHANGED
from wardbook.plans.forms import lab_results_frame
from wardbook.plans.orders import SERVICE_FEES_SQL, service_fees_frame
from wardbook.plans.pharmacy import dispense_lines_frame
from wardbook.session import checkpoint_dir, scratch_path
from wardbook.sources.stored import StoredTable
from wardbook.sources.tables import Tables

FEE_KEY = ["order_id", "role_no"]
FEE_COLUMNS = ["order_id", "role_no", "employee_id", "fee", "facility_fee", "category", "payer_class", "status_cd"]
FEE_STAMPS = ("insert_ts", "update_ts")
FEE_FACT = ("order_id string, role_no int, employee_id bigint, fee decimal(16,2), facility_fee decimal(25,2), category string, "
            "payer_class string, status_cd string, fact_date date, insert_ts timestamp_ntz, update_ts timestamp_ntz")
FIRST_LOAD, LAST_RUN = "2026-03-17", "2026-03-31"
LOOKBACK_DAYS = 2


def days(first: str, last: str) -> list[str]:
    """All dates from ``first`` to ``last``."""
    start = dt.date.fromisoformat(first)
    return [(start + dt.timedelta(days=k)).isoformat() for k in range((dt.date.fromisoformat(last) - start).days + 1)]


def run_version(run_date: str) -> int:
    """The version number of the load of a date, such as 20260331."""
    return int(run_date.replace("-", ""))


def fee_fact(spark: SparkSession, folder: str) -> StoredTable:
    """The stored fee fact, with one partition for each day of orders."""
    return StoredTable(spark, folder, FEE_FACT, F.col("fact_date"))


def dated_fees(order_roles: DataFrame, orgs: DataFrame) -> DataFrame:
    """Service fees with the day of their order's earliest row as ``fact_date``."""
    ordered = order_roles.groupBy("order_id").agg(F.to_date(F.min("order_dttm")).alias("fact_date"))
    return service_fees_frame(order_roles, orgs).join(ordered, "order_id")


def load_fees(fact: StoredTable, order_roles: DataFrame, orgs: DataFrame, run_date: str,
              lookback_days: int = LOOKBACK_DAYS) -> dict[str, int] | None:
    """Merge the run of ``run_date`` into the stored fee fact; returns its totals, or None if it was done before.

    The first load takes all rows known on its date.  Later ones recompute, from all their rows, the orders that were
    ordered or changed in the whole days before the run date; the scan for them reads three columns.  New keys are added,
    changed rows take the new values and an update stamp, and all others stay.  Only the days
    that these orders belong to are written.
    """
    end, start = ts_lit(run_date), ts_lit(shift_days(run_date, -lookback_days))
    known = order_roles.where(F.col("updated_dttm") < end)
    if any(v < run_version(run_date) for v in fact.versions()):
        recent = reduce(lambda a, b: a | b, [(F.col(c) >= start) & (F.col(c) < end) for c in ("order_dttm", "updated_dttm")])
        known = known.join(known.where(recent).select("order_id").distinct(), "order_id", "left_semi")
    return fact.merge(dated_fees(known, orgs), FEE_KEY, run_version(run_date), compare=FEE_COLUMNS, audit=FEE_STAMPS, run_ts=end)


def load_fee_days(fact: StoredTable, t: Tables, first_load: str = FIRST_LOAD, last_run: str = LAST_RUN) -> None:
    """A first load and one run for each day after it; runs that were done before are left out."""
    for day in days(first_load, last_run):
        load_fees(fact, t.order_roles, t.org_units, day)


def fee_fact_nightly_loads(spark: SparkSession, base_dir: str, first_load: str = FIRST_LOAD,
                           last_run: str = LAST_RUN, folder: str | None = None) -> DataFrame:
    """The fee fact stored in ``folder``, by default a new one, after a first load and one run for each day after it."""
    fact = fee_fact(spark, folder or scratch_path(spark, "fee-fact"))
    load_fee_days(fact, Tables(spark, base_dir), first_load, last_run)
    return fact.read().select(*FEE_COLUMNS, *FEE_STAMPS)


RELOAD_RANGE = ("2026-02-01", "2026-02-10")


def in_range(rows: DataFrame, first: str, last: str) -> DataFrame:
    return rows.where(F.col("fact_date").between(date_lit(first), date_lit(last)))


def facts_with_dates(t: Tables, before: str | None = None) -> dict[str, DataFrame]:
    """The fee, dispense and lab result facts, each row with its ``fact_date``, from rows changed before a time."""
    def rows(name: str) -> DataFrame:
        table = getattr(t, name)
        return table if before is None else table.where(F.col("updated_dttm") < ts_lit(before))

    orders = rows("order_roles")
    return {
        "service_fees": dated_fees(orders, t.org_units),
        "dispense_lines_fact": dispense_lines_frame(rows("dispense_lines")).withColumn("fact_date", F.to_date("dispense_dttm")),
        "lab_results": lab_results_frame(rows("observations"), orders).withColumn("fact_date", F.to_date("obs_dttm")),
    }


FACT_KEYS = {"service_fees": FEE_KEY, "dispense_lines_fact": ["prescription_id", "order_id", "sequence_id"],
             "lab_results": ["order_id", "obj_id"]}


def reload_range(fact: StoredTable, current: DataFrame, keys: list[str], first: str, last: str, version: int) -> DataFrame:
    """Merge the rows of ``current`` dated in the range into a stored fact; all other stored rows stay as they are.

    Returns ``(fact_date, inserted, modified, unchanged)`` for each day with reloaded rows.
    """
    checkpoint_dir(fact.spark)
    rows = in_range(current, first, last).checkpoint()
    fact.merge(rows, keys, version, compare=[c for c in rows.columns if c != "fact_date"])
    changes = fact.changes(after=version - 1, upto=version).groupBy(F.col("after.fact_date").alias("fact_date")).agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in (INSERTED, MODIFIED)])
    return rows.groupBy("fact_date").agg(F.count("*").alias("n")).join(changes, "fact_date", "left").select(
        "fact_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in (INSERTED, MODIFIED)],
        (F.col("n") - F.coalesce(INSERTED, F.lit(0)) - F.coalesce(MODIFIED, F.lit(0))).alias(UNCHANGED))


def fact_range_backfill(spark: SparkSession, base_dir: str, first: str = RELOAD_RANGE[0], last: str = RELOAD_RANGE[1],
                        folder: str | None = None) -> DataFrame:
    """What a reload of a past date range adds to and corrects in the fee, dispense and lab result facts.

    The facts are stored in ``folder``.  Where they are not, they are first loaded from what was known after the range.
    """
    t, folder = Tables(spark, base_dir), folder or scratch_path(spark, "facts")
    earlier, current = facts_with_dates(t, shift_days(last, 1)), facts_with_dates(t)
    counts = []
    for name, keys in FACT_KEYS.items():
        fact = StoredTable(spark, f"{folder}/{name}", earlier[name].schema, F.col("fact_date"))
        if not fact.versions():
            fact.merge(earlier[name], keys, 1, moving=False)
        counts.append(reload_range(fact, current[name], keys, first, last, fact.versions()[-1] + 1).select(
            F.lit(name).alias("fact_nm"), "fact_date", INSERTED, MODIFIED, UNCHANGED))
    return reduce(DataFrame.unionByName, counts)


def _as_of(sql: str, before: str) -> str:
    """The same result computed only from source rows changed before a time."""
    for table in ("order_roles", "dispense_lines", "observations"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE updated_dttm < TIMESTAMP '{before}')")
    return sql


def _changes_sql(name: str, sql: str, dates: str, keys: list[str], values: list[str]) -> str:
    key = " AND ".join(f"n.{k} IS NOT DISTINCT FROM o.{k}" for k in keys)
    same = " AND ".join(f"n.{v} IS NOT DISTINCT FROM o.{v}" for v in values)
    return f"""
SELECT '{name}' AS fact_nm, fact_date, count(*) FILTER (NOT coalesce(found, false)) AS inserted,
       count(*) FILTER (found AND NOT same) AS modified, count(*) FILTER (found AND same) AS unchanged
FROM (SELECT d.fact_date, o.found, {same} AS same FROM ({sql}) n JOIN ({dates}) d USING ({keys[0]})
      LEFT JOIN (SELECT *, true AS found FROM ({_as_of(sql, "2026-02-11")})) o ON {key})
WHERE fact_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-10' GROUP BY fact_date"""


FEE_RELOAD_SQL = _changes_sql(
    "service_fees", SERVICE_FEES_SQL, "SELECT order_id, CAST(min(order_dttm) AS DATE) AS fact_date FROM order_roles GROUP BY 1",
    FEE_KEY, ["employee_id", "fee", "facility_fee", "category", "payer_class", "status_cd"])
