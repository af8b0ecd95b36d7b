"""Fee totals of clinicians, kept current from the changes of the fee fact."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.scalar import clean_lower, date_lit
from wardbook.plans.common import DONE_ORDER_STATUSES
from wardbook.plans.fact_loads import FIRST_LOAD, LAST_RUN, fee_fact, load_fee_days
from wardbook.session import scratch_path
from wardbook.sources.stored import StoredTable
from wardbook.sources.tables import Tables

BALANCE_KEY = ["employee_id", "payer_class"]
BALANCES = "employee_id bigint, payer_class string, fee_count bigint, fee_total decimal(26,2), changed_on date"


def fee_balances(spark: SparkSession, folder: str) -> StoredTable:
    """The stored totals, a row for each clinician and payer class."""
    return StoredTable(spark, folder, BALANCES, F.pmod("employee_id", F.lit(16)))


def signed_totals(changes: DataFrame) -> DataFrame:
    """What changed fact rows add to each total: their new values count up, those from before count down."""
    signed = [changes.select(F.lit(sign).alias("sign"), f"{side}.*") for side, sign in (("after", 1), ("before", -1))]
    counting = signed[0].unionByName(signed[1]).where(clean_lower("status_cd").isin(DONE_ORDER_STATUSES))
    sums = counting.groupBy(*BALANCE_KEY).agg(
        F.sum("sign").alias("more"), F.coalesce(F.sum(F.col("sign") * F.col("fee")), F.lit(0)).alias("worth"))
    return sums.where("more != 0 or worth != 0")


def update_balances(balances: StoredTable, fact: StoredTable) -> dict[str, int]:
    """Bring the totals to the newest version of the fee fact, reading only what changed since they were last brought up to date.

    The totals after a load of the fact are stored under the number of that load, which is
    also how far the fact has been read: a run that broke off neither misses nor repeats a change.
    Returns how many totals were added and changed.
    """
    done, counts = max(balances.versions(), default=None), Counter()
    for version in fact.versions():
        if done is not None and version <= done:
            continue
        sums = signed_totals(fact.changes(after=version - 1, upto=version))
        held = balances.read(before=version).withColumnsRenamed({"fee_count": "held_count", "fee_total": "held_total"}).drop("changed_on")
        run_date = dt.datetime.strptime(str(version), "%Y%m%d").date().isoformat()
        totals = sums.join(held, BALANCE_KEY, "left").select(
            *BALANCE_KEY, (F.coalesce("held_count", F.lit(0)) + F.col("more")).alias("fee_count"),
            (F.coalesce("held_total", F.lit(0)) + F.col("worth")).cast("decimal(26,2)").alias("fee_total"),
            date_lit(run_date).alias("changed_on"))
        counts.update(balances.merge(totals, BALANCE_KEY, version, moving=False))
    return dict(counts)


def clinician_fee_balances(spark: SparkSession, base_dir: str, first_load: str = FIRST_LOAD, last_run: str = LAST_RUN) -> DataFrame:
    """The totals after the fee fact was loaded for each day."""
    folder = scratch_path(spark, "fee-balances")
    fact, balances = fee_fact(spark, f"{folder}/fees"), fee_balances(spark, f"{folder}/balances")
    load_fee_days(fact, Tables(spark, base_dir), first_load, last_run)
    update_balances(balances, fact)
    return balances.read()
