"""Change capture and loading: diff, type-1 upsert, insert-only load, type-2
dimensions and gap-free surrogate keys.

Every function returns the *next state* (or the change set) as a DataFrame;
writing it is left to a sink (``wardbook.sources.sinks``).  Plain Parquet has no
``MERGE``, so a load computes the whole next table version and writes it to a
new location instead of updating rows in place.

Comparisons are null-safe (``<=>``) and column by column; rows are never
compared through a hash, since hashes of different rows can collide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERTED, MODIFIED, UNCHANGED, REMOVED = "inserted", "modified", "unchanged", "removed"


def same_values(cols: Sequence[str], left: str = "s", right: str = "t") -> Column:
    """Null-safe equality of every listed column between two aliases."""
    conds = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _key_join(keys: Sequence[str], left: str = "s", right: str = "t") -> Column:
    """Plain equality on the keys: a NULL key never matches."""
    conds = [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in keys]
    return reduce(lambda a, b: a & b, conds)


def row_match(keys: Sequence[str], left: str = "s", right: str = "t") -> Column:
    """Key equality for loads: part of a key may be NULL on both sides, but a wholly NULL key never matches."""
    return same_values(keys, left, right) & reduce(lambda a, b: a | b, [F.col(f"{left}.{k}").isNotNull() for k in keys])


def diff(source: DataFrame, target: DataFrame, keys: Sequence[str],
         compare: Sequence[str] | None = None, change_col: str = "change_type",
         null_keys: bool = False) -> DataFrame:
    """Classify each source row against the target.

    ``unchanged`` when a target row with the same key has equal compared
    values, ``modified`` when the key exists with any difference, ``inserted``
    when the key is absent.  Target-only keys are not reported (deletes are
    not detected).  One left join on the keys; the target side is reduced to
    the key and compared columns before the shuffle.  With ``null_keys``, part of a
    key may be NULL on both sides.
    """
    compare = [c for c in (compare or source.columns) if c not in keys]
    t = target.select(*keys, *compare).withColumn("_present", F.lit(True)).alias("t")
    s = source.alias("s")
    joined = s.join(t, (row_match if null_keys else _key_join)(keys), "left")
    change = (F.when(F.col("t._present").isNull(), F.lit(INSERTED))
              .when(same_values(compare), F.lit(UNCHANGED))
              .otherwise(F.lit(MODIFIED)))
    return joined.select(*[F.col(f"s.{c}").alias(c) for c in source.columns], change.alias(change_col))


def column_differences(source: DataFrame, target: DataFrame, keys: Sequence[str],
                       compare: Sequence[str]) -> DataFrame:
    """One row per (key, column) whose value differs between source and target.

    Only keys present on both sides are considered.
    """
    s, t = source.alias("s"), target.select(*keys, *compare).alias("t")
    joined = s.join(t, _key_join(keys), "inner")
    names = F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in compare])
    return joined.select(*[F.col(f"s.{k}").alias(k) for k in keys],
                         F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           compare: Sequence[str] | None = None,
           audit: tuple[str, str] | None = None, run_ts: Column | None = None,
           reset: Mapping[str, object] | None = None,
           scope: Mapping[str, object] | None = None,
           guard: Column | None = None,
           change_col: str | None = None, before_col: str | None = None,
           owners: Sequence[str] = (), complete: bool = False) -> DataFrame:
    """Type-1 merge of ``source`` into ``target``; returns the next target state.

    * Modified keys take the source values, new keys are appended, target-only
      keys and unchanged keys keep their target row.
    * ``audit=(insert_col, update_col)`` stamps ``run_ts`` into the insert
      column of new rows and the update column of modified rows only.
    * ``reset={flag: value}`` sets the flag (e.g. a sent flag) on new or
      modified rows; unchanged rows keep theirs.
    * ``scope={col: value}`` restricts matching to target rows tagged with the
      loading system; other rows are carried through untouched.
    * ``guard`` is a predicate over aliases ``s`` (source) and ``t`` (target);
      a modification for which it is false is refused and the target row kept.
    * ``change_col`` adds a column naming what happened to each row.
    * ``before_col`` adds, for changed and removed rows, the target row as it
      was; ``change_col`` is then NULL for unchanged rows.
    * ``owners`` are columns for whose values the source is complete: target
      rows of an owner that the source names, but not this row, are removed.
      They stay in the result, marked ``removed`` in ``change_col``.
      With ``complete``, this holds for all target rows.
    """
    compare = [c for c in (compare or source.columns) if c not in keys]
    value_cols = [c for c in source.columns if c not in keys]
    extra = [c for c in target.columns if c not in source.columns]
    if scope:
        in_scope = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in scope.items()])
        outside = target.where(~in_scope)
        target = target.where(in_scope)
    columns = target.columns
    if owners:
        named = source.select(*[F.col(c).alias(f"_{c}") for c in owners]).distinct().withColumn("_owned", F.lit(True))
        on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in owners])
        target = target.join(named, on, "left").drop(*[f"_{c}" for c in owners])
    # presence markers, since a key column may itself be NULL
    t_present = F.col("t._t_present").isNotNull()
    s_present = F.col("s._s_present").isNotNull()
    joined = target.withColumn("_t_present", F.lit(True)).alias("t").join(
        source.withColumn("_s_present", F.lit(True)).alias("s"), row_match(keys), "full")
    modified = t_present & s_present & ~same_values(compare)
    if guard is not None:
        modified = modified & guard
    inserted = s_present & ~t_present
    take_source = modified | inserted
    out = []
    for k in keys:
        out.append(F.when(t_present, F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k))
    for c in value_cols:
        out.append(F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    for c in extra:
        expr = F.col(f"t.{c}")
        if audit and run_ts is not None and c == audit[0]:
            expr = F.when(inserted, run_ts).otherwise(expr)
        elif audit and run_ts is not None and c == audit[1]:
            expr = F.when(modified, run_ts).when(inserted, F.lit(None)).otherwise(expr)
        elif reset and c in reset:
            expr = F.when(take_source, F.lit(reset[c])).otherwise(expr)
        out.append(expr.alias(c))
    owned = F.coalesce(F.col("t._owned"), F.lit(False)) if owners else F.lit(complete)
    removed = t_present & ~s_present & owned
    if change_col:
        out.append(F.when(inserted, F.lit(INSERTED)).when(modified, F.lit(MODIFIED)).when(removed, F.lit(REMOVED))
                   .otherwise(F.lit(None if before_col else UNCHANGED)).alias(change_col))
    if before_col:
        out.append(F.when(modified | removed, F.struct(*[F.col(f"t.{c}").alias(c) for c in columns])).alias(before_col))
    result = joined.select(*out)
    if scope:
        carried = outside
        if change_col:
            carried = carried.withColumn(change_col, F.lit(UNCHANGED))
        result = result.unionByName(carried.select(*result.columns))
    return result


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only load: append source rows whose key is unseen; existing keys keep their first value."""
    fresh = source.alias("s").join(target.select(*keys).alias("t"), row_match(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def rows_not_in(left: DataFrame, right: DataFrame) -> DataFrame:
    """Whole-row difference: left rows equal (NULL = NULL) to no right row; repeated survivors kept.

    ``exceptAll`` would subtract multiplicities instead; this is an anti join
    on every column with null-safe equality, after reducing the right side to
    its distinct rows.
    """
    cols = left.columns
    r = right.select(*cols).distinct().alias("r")
    cond = reduce(lambda a, b: a & b, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in cols])
    return left.alias("l").join(r, cond, "left_anti").select(*[F.col(f"l.{c}").alias(c) for c in cols])


def assign_surrogate_keys(df: DataFrame, order: Sequence[str], sk: str = "sk",
                          start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Consecutive keys ``start, start+1, ...`` in the total order ``order``.

    No global ``row_number`` and no single-partition window: rows are
    range-partitioned on the order columns and sorted within partitions; the
    position inside a partition comes from the row counter of that partition,
    per-partition counts are summed into offsets (one row per partition, a
    proven bound, so broadcast), and the key is offset + position.  The ranged
    data is checkpointed to the shared checkpoint folder so that recomputing a
    lost task sees the same partitions.  ``order`` must be a total order.
    """
    from wardbook.session import checkpoint_dir

    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the range bounds are sampled from the input before it is shuffled; keep the input for the
    # shuffle so it is computed once, and release it once the numbered rows are checkpointed
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (source.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order]))
    pid = F.spark_partition_id().cast("long")
    ranged = (ranged.withColumn("_pid", pid)
              .withColumn("_pos", F.monotonically_increasing_id() - pid * F.lit(1 << 33)))
    ranged = ranged.checkpoint(eager=True)
    source.unpersist()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = ranged.join(F.broadcast(offsets), "_pid")
    return keyed.withColumn(sk, (start_col + F.col("_off") + F.col("_pos")).cast("long")).drop(
        "_pid", "_pos", "_off")


def versions_from_history(history: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                          ts: str, valid_from: str = "valid_from", valid_to: str = "valid_to",
                          current: str = "is_current", bucket: str = "day") -> DataFrame:
    """Type-2 versions from a change history (one row per change event).

    Exact copies count once.  Per key, rows are ordered by ``ts`` and then by
    the tracked values ascending (NULL first); a row opens a version when its
    tracked values differ from the previous row's.  ``valid_to`` is the next
    version's ``valid_from``; the last version is current.

    The "previous row" and "next version" lookups are split by time bucket
    (``bucket``: a ``date_trunc`` unit, a day by default): windows run per
    (key, bucket), and the row before a bucket's first row comes from a small
    table holding each (key, bucket)'s last row, itself looked up by a window
    per key over buckets.  A key with a huge history is therefore spread over
    its buckets instead of being ordered in a single task.
    """
    rows = history.select(*keys, *tracked, ts).distinct().withColumn("_day", F.date_trunc(bucket, ts))
    order = [F.col(ts).asc()] + [F.col(c).asc_nulls_first() for c in tracked]
    in_day = Window.partitionBy(*keys, "_day").orderBy(*order)
    packed = F.struct(*[F.col(c) for c in [ts, *tracked]])
    # last row of each (key, day), then the last row of the key's previous day with rows
    day_last = rows.groupBy(*keys, "_day").agg(F.max(packed).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_day")
    day_prev = day_last.select(*keys, "_day", F.lag("_last").over(per_key).alias("_prev_day_last"))
    rows = (rows.withColumn("_rn", F.row_number().over(in_day))
            .withColumn("_prev", F.lag(packed).over(in_day))
            .join(day_prev, [*keys, "_day"], "left")
            .withColumn("_prev", F.when(F.col("_rn") == 1, F.col("_prev_day_last")).otherwise(F.col("_prev"))))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_prev.{c}")) for c in tracked])
    opened = rows.where(F.col("_prev").isNull() | ~same).select(*keys, *tracked, ts, "_day")
    # next opening: within the day, else the first opening of the key's next day with openings
    nxt_in_day = F.lead(ts).over(Window.partitionBy(*keys, "_day").orderBy(*order))
    day_first = opened.groupBy(*keys, "_day").agg(F.min(ts).alias("_first"))
    day_next = day_first.select(*keys, "_day", F.lead("_first").over(per_key).alias("_next_day_first"))
    versions = (opened.withColumn(valid_to, nxt_in_day).join(day_next, [*keys, "_day"], "left")
                .withColumn(valid_to, F.coalesce(F.col(valid_to), F.col("_next_day_first"))))
    return (versions.withColumnRenamed(ts, valid_from)
            .withColumn(current, F.when(F.col(valid_to).isNull(), 1).otherwise(0))
            .drop("_day", "_next_day_first"))


def scd2_merge(dim: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               run_ts: Column, sk: str = "sk", valid_from: str = "valid_from",
               valid_to: str = "valid_to", current: str = "is_current") -> DataFrame:
    """Apply a batch to a type-2 dimension; returns the whole next dimension.

    The batch is compared with the *current* versions only (so A -> B -> A is
    seen as two changes).  A changed key closes its current version at
    ``run_ts`` and opens a new one; a new key opens its first version.  New
    versions get consecutive surrogate keys after the existing maximum,
    modified keys first, then new keys, each in key order.
    """
    cur = dim.where(F.col(current) == 1)
    changes = diff(source.select(*keys, *tracked), cur, keys, tracked).where(F.col("change_type") != UNCHANGED)
    closing = changes.where(F.col("change_type") == MODIFIED).select(*keys).withColumn("_close", F.lit(True))
    closed = (dim.join(closing, list(keys), "left")
              .withColumn(valid_to, F.when(F.col("_close") & (F.col(current) == 1), run_ts)
                          .otherwise(F.col(valid_to)))
              .withColumn(current, F.when(F.col("_close") & (F.col(current) == 1), 0)
                          .otherwise(F.col(current)))
              .drop("_close"))
    next_sk = dim.agg(F.coalesce(F.max(sk), F.lit(0)) + 1).first()[0]
    opened = (changes.withColumn("_grp", F.when(F.col("change_type") == MODIFIED, 0).otherwise(1))
              .withColumn(valid_from, run_ts).withColumn(valid_to, F.lit(None).cast(dim.schema[valid_to].dataType))
              .withColumn(current, F.lit(1)))
    opened = assign_surrogate_keys(opened, ["_grp", *keys], sk=sk, start=next_sk)
    return closed.unionByName(opened.select(*closed.columns))


def upsert_by_state(target: DataFrame, source: DataFrame, short_keys: Sequence[str],
                    full_key: str, is_draft: Column) -> DataFrame:
    """Merge where a draft target row matches on the short key alone.

    A target row in draft state (``is_draft`` over alias ``t``) matches a
    source row on ``short_keys`` and can acquire the source's ``full_key``;
    other rows need ``full_key`` to match too.  A source row is inserted only
    if its short key is unseen, so a changed full key on a non-draft row is
    dropped.  Returns the next target state.
    """
    t, s = target.alias("t"), source.alias("s")
    on = _key_join(short_keys) & (is_draft | F.col(f"t.{full_key}").eqNullSafe(F.col(f"s.{full_key}")))
    matched = t.join(s, on, "left")
    cols = target.columns
    src_present = F.col(f"s.{short_keys[0]}").isNotNull()
    updated = matched.select(*[F.when(src_present, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                               if c in source.columns else F.col(f"t.{c}").alias(c) for c in cols])
    unseen = source.join(target.select(*short_keys), list(short_keys), "left_anti")
    for c in cols:
        if c not in unseen.columns:
            unseen = unseen.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return updated.unionByName(unseen.select(*cols))
