"""Type-2 history of a keyed source delivered as full periodic extracts.

Rules, applied extract by extract in date order ``t``:

* exact repeated rows of one key in one extract count once; a key with
  differing rows in one extract is a conflict and is skipped at that step;
* a key with no open version opens one from ``t``;
* a key whose open version differs from its row closes it at ``t`` and
  opens a new version from ``t``; an equal row changes nothing;
* keys absent from an extract stay as they are.

Comparison is exact: NULL equals NULL, NULL differs from 0, case and spaces
matter.

Since a skipped or absent step changes nothing and an open version always
holds the key's last accepted row, the whole history is the runs of equal
rows in each key's sequence of accepted extracts.  :func:`build_history`
computes that with two windows partitioned by the key: one shuffle, and each
key's group holds at most one row per extract.  :func:`apply_extract` does
one step against a stored history with one join on the key, for incremental
loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _row(tracked: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in tracked])


def extract_keys(feed: DataFrame, key: str, tracked: Sequence[str],
                 period: str = "extract_date") -> DataFrame:
    """One row per (key, extract): its row count, the row, and whether the
    extract holds differing rows for the key.

    Rows are compared through the smallest and greatest row in struct order:
    they are equal exactly when all rows of the group are equal.
    """
    row = _row(tracked)
    return (feed.groupBy(key, period)
            .agg(F.count(F.lit(1)).alias("rows"), F.min(row).alias("row"),
                 F.max(row).alias("_hi"))
            .withColumn("conflict", ~F.col("row").eqNullSafe(F.col("_hi")))
            .drop("_hi"))


def build_history(feed: DataFrame, key: str, tracked: Sequence[str],
                  period: str = "extract_date") -> DataFrame:
    """All versions from every extract of ``feed``.

    Returns ``key``, the tracked columns, ``start_date`` and ``end_date``
    (``timestamp_ntz`` at midnight of the extract dates; ``end_date`` NULL
    while open).
    """
    steps = extract_keys(feed, key, tracked, period).where(~F.col("conflict"))
    by_key = Window.partitionBy(key).orderBy(period)
    starts = (steps.withColumn("_prev", F.lag("row").over(by_key))
              .where(F.col("_prev").isNull() | ~F.col("row").eqNullSafe(F.col("_prev"))))
    versions = starts.withColumn("_next", F.lead(period).over(by_key))
    return versions.select(
        key, *[F.col("row." + c).alias(c) for c in tracked],
        F.col(period).cast("timestamp_ntz").alias("start_date"),
        F.col("_next").cast("timestamp_ntz").alias("end_date"))


def step_open(current: DataFrame, extract: DataFrame, key: str, tracked: Sequence[str],
              as_of, period: str = "extract_date") -> DataFrame:
    """One history step over the open versions ``current``.

    Open versions meet the extract's accepted rows in one full outer join on
    the key; each joined row yields its kept version, or the closed old one
    and the new one, or a new one.
    """
    ts = F.lit(as_of).cast("date").cast("timestamp_ntz")
    cur = current.select(F.col(key).alias("_k"), _row(tracked).alias("cur"),
                         F.col("start_date").alias("_start"))
    incoming = (extract_keys(extract, key, tracked, period).where(~F.col("conflict"))
                .select(F.col(key).alias("_k"), F.col("row").alias("new")))
    j = cur.join(incoming, "_k", "full")
    keep = F.col("new").isNull() | (F.col("cur").isNotNull() & F.col("cur").eqNullSafe(F.col("new")))

    def version(row, start, end):
        return F.struct(row.alias("r"), start.alias("s"), end.alias("e"))

    null_ts = F.lit(None).cast("timestamp_ntz")
    out = F.when(keep, F.array(version(F.col("cur"), F.col("_start"), null_ts))).when(
        F.col("cur").isNull(), F.array(version(F.col("new"), ts, null_ts))).otherwise(
        F.array(version(F.col("cur"), F.col("_start"), ts), version(F.col("new"), ts, null_ts)))
    return (j.select(F.col("_k"), F.explode(out).alias("v"))
            .select(F.col("_k").alias(key), *[F.col("v.r." + c).alias(c) for c in tracked],
                    F.col("v.s").alias("start_date"), F.col("v.e").alias("end_date")))


def apply_extract(history: DataFrame, extract: DataFrame, key: str,
                  tracked: Sequence[str], as_of, period: str = "extract_date") -> DataFrame:
    """History after one step for a single extract dated ``as_of``; closed
    versions pass through untouched."""
    closed = history.where(F.col("end_date").isNotNull())
    current = history.where(F.col("end_date").isNull())
    stepped = step_open(current, extract, key, tracked, as_of, period)
    return closed.select(key, *tracked, "start_date", "end_date").unionByName(stepped)


def build_history_compat(feed: DataFrame, key: str, strict: Sequence[str], defaulted: Sequence[str],
                         period: str = "extract_date") -> DataFrame:
    """All versions by the legacy rules, to compare with legacy extracts.

    A NULL in a ``strict`` column neither equals nor differs from anything; in
    a ``defaulted`` column it counts as 0.  An extract row opens a version
    unless an earlier extract held an equal one, so a row with a NULL strict
    column opens one each time.  A version, even a closed one, gets its end
    date anew from every extract since its start with a row that differs.

    The last differing row is found without pairing rows: for each column it
    is the latest one, or where that has the version's own value, the latest
    with another value.  One shuffle on the key serves all windows.
    """
    by_key = Window.partitionBy(key)
    values = {c: F.col(c) for c in strict} | {c: F.coalesce(c, F.lit(0)) for c in defaulted}
    rows = feed.select(key, period, *strict, *defaulted, *[v.alias("_v_" + c) for c, v in values.items()])
    rows = rows.select("*", F.min(period).over(Window.partitionBy(key, *["_v_" + c for c in values])).alias("_first"),
                       *[F.max(F.when(F.col("_v_" + c).isNotNull(), F.struct(period, F.col("_v_" + c).alias("v"))))
                         .over(by_key).alias("_last_" + c) for c in values])
    rows = rows.select("*", *[F.max(F.when(F.col("_v_" + c) != F.col(f"_last_{c}.v"), F.col(period)))
                              .over(by_key).alias("_other_" + c) for c in values])
    ends = [F.when(F.col("_v_" + c) != F.col(f"_last_{c}.v"), F.col(f"_last_{c}.{period}"))
            .when(F.col("_v_" + c).isNotNull(), F.col("_other_" + c)) for c in values]
    unequal = F.greatest(*[F.col(c).isNull() for c in [key, *strict]])
    end = F.greatest(*ends)
    return rows.where(unequal | (F.col(period) == F.col("_first"))).select(
        key, *strict, *defaulted, F.col(period).cast("timestamp_ntz").alias("start_date"),
        F.when(F.col(key).isNotNull() & (end >= F.col(period)), end).cast("timestamp_ntz").alias("end_date"))


def change_summary(feed: DataFrame, history: DataFrame, key: str, tracked: Sequence[str],
                   period: str = "extract_date") -> DataFrame:
    """Per extract: rows, and keys that were new, changed, unchanged, in
    conflict, or absent while holding an open version.

    Works from the built history: a key is new at ``t`` when its first
    version starts at ``t``, changed when a later version starts at ``t``,
    and holds an open version before ``t`` when its first version starts
    before ``t``.
    """
    ek = extract_keys(feed, key, tracked, period)
    firsts = history.groupBy(key).agg(F.min("start_date").alias("_first"))
    starts = history.select(key, F.col("start_date").alias("_vstart")).withColumn("_starts", F.lit(True))
    t_ts = F.col(period).cast("timestamp_ntz")
    j = (ek.join(firsts, key, "left")
         .join(starts, (ek[key] == starts[key]) & (t_ts == F.col("_vstart")), "left")
         .drop(starts[key]))
    started = F.coalesce(F.col("_starts"), F.lit(False))
    held = F.col("_first").isNotNull() & (F.col("_first") < t_ts)
    per_extract = (j.groupBy(period)
                   .agg(F.sum("rows").alias("rows"),
                        F.count_if(~F.col("conflict") & started & ~held).alias("new_keys"),
                        F.count_if(~F.col("conflict") & started & held).alias("changed_keys"),
                        F.count_if(~F.col("conflict") & ~started).alias("unchanged_keys"),
                        F.count_if(F.col("conflict")).alias("conflict_keys"),
                        F.count_if(held).alias("_present_held")))
    # Keys holding an open version before t: those whose first version
    # started at an earlier extract, a running total over extract dates.
    opened = firsts.groupBy(F.col("_first").cast("date").alias(period)).agg(
        F.count(F.lit(1)).alias("_opened"))
    dates = per_extract.select(period).join(opened, period, "full")
    running = dates.withColumn(
        "_held_before", F.coalesce(F.sum("_opened").over(
            Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (per_extract.join(running.select(period, "_held_before"), period, "left")
            .select(period, "rows", "new_keys", "changed_keys", "unchanged_keys", "conflict_keys",
                    (F.col("_held_before") - F.col("_present_held")).alias("absent_keys")))


def validate_history(history: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """The four history invariants, one row each with its violation count.

    ``no_overlap`` counts intersecting version pairs of one key with a sweep
    over start and end events rather than by pairing versions.
    """
    open_counts = (history.where(F.col("end_date").isNull()).groupBy(key).count()
                   .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v")))
    empty = history.where(F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("start_date")))
    positive = empty.agg(F.count(F.lit(1)).alias("v"))
    nonempty = history.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    events = (nonempty.select(key, F.col("start_date").alias("at"), F.lit(1).alias("step"))
              .unionByName(nonempty.where(F.col("end_date").isNotNull())
                           .select(key, F.col("end_date").alias("at"), F.lit(-1).alias("step"))))
    sweep = Window.partitionBy(key).orderBy("at", "step").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (events.withColumn("_active", F.coalesce(F.sum("step").over(sweep), F.lit(0)))
                .where(F.col("step") == 1).agg(F.coalesce(F.sum("_active"), F.lit(0)).alias("v")))
    by_start = Window.partitionBy(key).orderBy("start_date")
    same = (history.withColumn("_prev", F.lag(_row(tracked)).over(by_start))
            .where(F.col("_prev").isNotNull() & F.col("_prev").eqNullSafe(_row(tracked)))
            .agg(F.count(F.lit(1)).alias("v")))

    def one(name, df):
        return df.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("violations"))

    out = (one("one_open_version", open_counts).unionByName(one("no_overlap", overlaps))
           .unionByName(one("positive_length", positive))
           .unionByName(one("consecutive_differ", same)))
    return out.withColumn("passed", F.col("violations") == 0)
