"""The retail calendar: days, weeks and their Sunday keys.

Dates are julian day keys decoded by ``date_dim``.  A week runs Sunday to
Saturday and is named by ``(yr_num, wk_num)``; its key is the ``d_date_sk``
of its Sunday (``day_of_wk_num = 0``).  A week with no Sunday row has no key,
and its days are dropped wherever a week key is needed.

The calendar has one row per day, so it is small at any data size; joins to
it broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import small

# Derived calendar frames by source frame, so that repeated joins reuse one
# frame and its size proof.  The source is kept so its id is not reused.
_derived: dict[tuple[str, int], tuple[DataFrame, DataFrame]] = {}


def _memo(kind: str, date_dim: DataFrame, build) -> DataFrame:
    key = (kind, id(date_dim))
    hit = _derived.get(key)
    if hit is None or hit[0] is not date_dim:
        hit = (date_dim, build())
        _derived[key] = hit
    return hit[1]


def days(date_dim: DataFrame) -> DataFrame:
    """Day key with its date, weekday, week and year."""
    return date_dim.select("d_date_sk", "cal_dt", "day_of_wk_num", "wk_num", "yr_num")


def sundays(date_dim: DataFrame) -> DataFrame:
    """One row per Sunday: the week's name and its key ``week_sk``."""
    return _memo("sundays", date_dim, lambda: date_dim.where(F.col("day_of_wk_num") == 0)
                 .select("yr_num", "wk_num", F.col("d_date_sk").alias("week_sk")))


def day_weeks(date_dim: DataFrame) -> DataFrame:
    """Each day mapped to the key of its week's Sunday.

    Inner join on the week's name: days of a week without a Sunday vanish.
    """
    def build():
        d = date_dim.select("d_date_sk", "cal_dt", "wk_num", "yr_num")
        return d.join(small(sundays(date_dim)), ["yr_num", "wk_num"], "inner")
    return _memo("day_weeks", date_dim, build)


def with_week(df: DataFrame, date_key: str, date_dim: DataFrame,
              prefix: str = "") -> DataFrame:
    """Inner-joins ``df`` to its week: adds ``week_sk``, ``wk_num``, ``yr_num``.

    Rows whose date is unknown to the calendar, or whose week has no Sunday,
    are dropped.
    """
    w = _memo("week_lookup" + prefix, date_dim, lambda: day_weeks(date_dim).select(
        F.col("d_date_sk").alias("_day"), F.col("week_sk").alias(prefix + "week_sk"),
        F.col("wk_num").alias(prefix + "wk_num"), F.col("yr_num").alias(prefix + "yr_num")))
    return (df.join(small(w), F.col(date_key) == F.col("_day"), "inner").drop("_day"))


def with_week_names(df: DataFrame, date_key: str, date_dim: DataFrame,
                    wk_name: str, yr_name: str) -> DataFrame:
    """Left-joins ``df`` to the calendar: week and year, NULL when unknown."""
    d = _memo(f"names:{wk_name}:{yr_name}", date_dim, lambda: date_dim.select(
        F.col("d_date_sk").alias("_day"), F.col("wk_num").alias(wk_name),
        F.col("yr_num").alias(yr_name)))
    return df.join(small(d), F.col(date_key) == F.col("_day"), "left").drop("_day")


def week_check(date_dim: DataFrame) -> DataFrame:
    """Weeks that do not hold exactly seven consecutive days with one Sunday."""
    w = (date_dim.groupBy("yr_num", "wk_num")
         .agg(F.count(F.lit(1)).alias("days"),
              F.count_if(F.col("day_of_wk_num") == 0).alias("sundays"),
              F.count_distinct("cal_dt").alias("_distinct"),
              F.min("cal_dt").alias("first_date"), F.max("cal_dt").alias("last_date")))
    consecutive = ((F.date_diff("last_date", "first_date") + 1 == F.col("days"))
                   & (F.col("_distinct") == F.col("days")))
    return (w.where((F.col("days") != 7) | (F.col("sundays") != 1) | ~consecutive)
            .select("yr_num", "wk_num", "days", "sundays", "first_date", "last_date"))
