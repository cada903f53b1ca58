"""What nightly incremental refresh leaves behind, computed in one pass.

Runs fall at 06:00 UTC on every day from the first to the last day a line
landed, plus the next day.  Each run rebuilds daily sales from its starting
mark (the newest day already loaded) using the lines landed before it.

Replaying the runs one by one would cost a job per night.  Instead:

* a line is first seen by the first run after it landed;
* the newest day loaded after run ``j`` is the newest eligible sold day of
  the lines seen by run ``j`` (that line was never below the mark), so the
  starting mark of run ``j`` is a running maximum over the runs before it,
  taken over days that the calendar holds;
* marks only rise, so day ``d`` was last rebuilt by the last run whose
  starting mark is at most ``d``, and keeps the lines landed before it.

The run schedule and the per-day cut-offs are bounded by the calendar span,
not by the data; the lines themselves stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.channels import channel_frames, eligible, sales_lines
from shelfcast.operators.joins import small
from shelfcast.plans import sales
from shelfcast.sources.tables import Tables

RUN_SECOND = 6 * 3600
DAY = 86400
JULIAN_EPOCH = 2440588  # julian day number of 1970-01-01

REPLAY_COLUMNS = ["channel", "order_number", "item_sk", "warehouse_sk", "sold_date_sk",
                  "quantity", "sales_price", "net_profit", "loaded_at"]


def first_run_day(loaded_at: Column) -> Column:
    """Epoch day of the first 06:00 UTC run strictly after ``loaded_at``."""
    return (F.floor((F.unix_seconds(loaded_at) - RUN_SECOND) / DAY) + 1).cast("bigint")


def run_marks(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """One row per run day: ``mark``, the run's starting mark (NULL while the
    table holds no day of the calendar)."""
    e = lines.where(eligible()).withColumn("_run", first_run_day(F.col("loaded_at")))
    days = date_dim.select(F.col("d_date_sk").alias("_day"))
    # Newest days are few (one per run and sold day at most) before the calendar is asked.
    per_run = (e.groupBy("_run", "sold_date_sk").count()
               .join(small(days), F.col("sold_date_sk") == F.col("_day"), "left_semi")
               .groupBy("_run").agg(F.max("sold_date_sk").alias("_newest")))
    span = lines.agg(F.min(F.floor(F.unix_seconds("loaded_at") / DAY)).alias("_lo"),
                     (F.max(F.floor(F.unix_seconds("loaded_at") / DAY)) + 1).alias("_hi"))
    runs = span.select(F.explode(F.sequence(F.col("_lo").cast("bigint"),
                                            F.col("_hi").cast("bigint"))).alias("_run"))
    runs = runs.join(per_run, "_run", "left")
    order = Window.orderBy("_run")
    seen = F.max("_newest").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (runs.withColumn("_seen", seen)
            .withColumn("mark", F.lag("_seen").over(order))
            .select(F.col("_run").alias("run_day"), "mark"))


def day_cutoffs(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """For each sold day, the instant (epoch seconds) of the last run that
    rebuilt it: the last run whose starting mark is at most the day."""
    days = (lines.where(eligible()).select(F.col("sold_date_sk").alias("_key")).distinct()
            .withColumn("_kind", F.lit(1)).withColumn("run_day", F.lit(None).cast("bigint")))
    runs = marks.select(F.coalesce(F.col("mark"), F.lit(-(1 << 62))).alias("_key"),
                        F.lit(0).alias("_kind"), "run_day")
    events = runs.unionByName(days)
    upto = Window.orderBy("_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max("run_day").over(upto)
    return (events.withColumn("_last", last).where(F.col("_kind") == 1)
            .select(F.col("_key").alias("_day"),
                    (F.col("_last") * DAY + RUN_SECOND).alias("_cutoff")))


def daily_sales_replay(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The daily sales table after one incremental refresh per night."""
    cut = day_cutoffs(lines, run_marks(lines, date_dim))
    kept = (lines.where(eligible())
            .join(small(cut), F.col("sold_date_sk") == F.col("_day"), "inner")
            .where(F.unix_seconds("loaded_at") < F.col("_cutoff")))
    return sales.daily_sales(kept, date_dim)


def late_arrivals(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Eligible lines dated before the mark of the run that first saw them."""
    marks = run_marks(lines, date_dim)
    e = lines.where(eligible()).withColumn("_run", first_run_day(F.col("loaded_at")))
    j = e.join(small(marks), F.col("_run") == F.col("run_day"), "inner")
    landed_day = F.floor(F.unix_seconds("loaded_at") / DAY) + JULIAN_EPOCH
    return (j.where(F.col("sold_date_sk") < F.col("mark"))
            .select("channel", "order_number", "item_sk", "sold_date_sk", "loaded_at",
                    F.col("mark").cast("bigint"),
                    (landed_day - F.col("sold_date_sk")).cast("bigint").alias("days_late")))


def _lines(t: Tables) -> DataFrame:
    return sales_lines(channel_frames(t), REPLAY_COLUMNS)


def build_daily_sales_replay(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return daily_sales_replay(_lines(t), t.date_dim)


def build_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return late_arrivals(_lines(t), t.date_dim)
