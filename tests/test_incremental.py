"""Incremental refresh: marks, replacement of the newest periods, reruns,
restarts, and the closed-form nightly replay against night-by-night runs."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.channels import LINE_COLUMNS, sales_lines
from shelfcast.plans import customers, incremental as inc, replay, sales
from shelfcast.sources.store import Store

from tests.golden import D, LINES, channel_tables, date_dim, stock_table


class FakeTables(dict):
    """Tables built in the test (made-up rows), looked up by name."""

    def __getattr__(self, name):
        return self[name]


def _tables(spark, lines=LINES, loaded=None):
    frames = channel_tables(spark, lines, loaded)
    return FakeTables(catalog_sales=frames["catalog"], web_sales=frames["web"],
                      inventory=stock_table(spark), date_dim=date_dim(spark))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _visible(t, cutoff):
    return sales_lines({"catalog": t.catalog_sales, "web": t.web_sales}, LINE_COLUMNS).where(
        F.col("loaded_at") < F.lit(cutoff))


def test_in_order_loads_equal_one_full_build(spark, scratch):
    t = _tables(spark)
    store = Store(spark, scratch)
    cutoffs = [dt.datetime(2001, 7, 1) + dt.timedelta(days=n, hours=6) for n in (1, 3, 4, 8, 11)]
    for c in cutoffs:
        inc.refresh_daily_sales(store, t, c)
        inc.refresh_weekly_sales_inventory(store, t, c)
        inc.refresh_daily_customers(store, t, c)
        inc.refresh_weekly_customer_count(store, t, c)
    lines = _visible(t, cutoffs[-1])
    assert _rows(store.read(inc.DAILY_SALES).select(*sales.DAILY_COLUMNS)) == \
        _rows(sales.daily_sales(lines, t.date_dim))
    assert _rows(store.read(inc.WEEKLY_SALES).select(*sales.WEEKLY_COLUMNS)) == \
        _rows(sales.weekly_sales_inventory(lines, t.inventory, t.date_dim))
    assert _rows(store.read(inc.DAILY_CUSTOMERS)) == _rows(customers.daily_customers(lines, t.date_dim))
    assert _rows(store.read(inc.WEEKLY_COUNTS).select(*customers.WEEKLY_COUNT_COLUMNS)) == \
        _rows(customers.weekly_customer_count(lines, t.date_dim))


def test_rerun_changes_nothing_and_late_lines_stay_out(spark, scratch):
    loaded = [dt.datetime(2001, 7, 3)] * len(LINES)
    loaded[0] = dt.datetime(2001, 7, 20)        # lands late, dated D+1
    t = _tables(spark, loaded=loaded)
    store = Store(spark, scratch)
    inc.refresh_daily_sales(store, t, dt.datetime(2001, 7, 10))
    first = _rows(store.read(inc.DAILY_SALES))
    inc.refresh_daily_sales(store, t, dt.datetime(2001, 7, 10))
    assert _rows(store.read(inc.DAILY_SALES)) == first
    inc.refresh_daily_sales(store, t, dt.datetime(2001, 7, 30))
    after = {(r.warehouse_sk, r.item_sk, r.sold_date_sk): r.daily_qty
             for r in store.read(inc.DAILY_SALES).collect()}
    assert after[(1, 10, D + 1)] == 12          # the late line of 2 is never counted
    inc.refresh_daily_sales(store, t, dt.datetime(2001, 7, 30), since=D)
    after = {(r.warehouse_sk, r.item_sk, r.sold_date_sk): r.daily_qty
             for r in store.read(inc.DAILY_SALES).collect()}
    assert after[(1, 10, D + 1)] == 14          # an explicit backfill picks it up


class Stopped(Exception):
    """Stands for a run that dies."""


@pytest.mark.parametrize("refreshed_before", [False, True])
@pytest.mark.parametrize("step", ["_replace", "_point"])
def test_restart_after_a_stopped_refresh_ends_the_same(spark, scratch, refreshed_before, step):
    t = _tables(spark)
    c1, c2 = dt.datetime(2001, 7, 5, 6), dt.datetime(2001, 7, 12, 6)
    whole, stopped = Store(spark, f"{scratch}/a", width=3), Store(spark, f"{scratch}/b", width=3)
    for store in (whole, stopped) if refreshed_before else ():
        inc.refresh_daily_sales(store, t, c1)
    inc.refresh_daily_sales(whole, t, c2)
    before = _rows(stopped.read(inc.DAILY_SALES)) if refreshed_before else None

    def die(*_):
        raise Stopped

    setattr(stopped, step, die)     # "_point" comes after all rows are written
    with pytest.raises(Stopped):
        inc.refresh_daily_sales(stopped, t, c2)
    delattr(stopped, step)
    if refreshed_before:
        assert _rows(stopped.read(inc.DAILY_SALES)) == before
    inc.refresh_daily_sales(stopped, t, c2)
    assert _rows(whole.read(inc.DAILY_SALES)) == _rows(stopped.read(inc.DAILY_SALES))


def test_refresh_writes_only_buckets_from_the_mark_on_and_each_row_once(spark, scratch):
    t = _tables(spark)
    store = Store(spark, scratch, width=3)
    inc.refresh_daily_sales(store, t, dt.datetime(2001, 7, 12, 6))
    first, mark = store.buckets(inc.DAILY_SALES), store.mark(inc.DAILY_SALES, "sold_date_sk")
    inc.refresh_daily_sales(store, t, dt.datetime(2001, 7, 12, 6))
    second = store.buckets(inc.DAILY_SALES)
    assert len(first) > 1 and {b for b in first if first[b] != second[b]} == {mark // 3}
    written = spark.read.parquet(f"{store.path(inc.DAILY_SALES)}/{second[mark // 3]}")
    assert written.count() == store.read(inc.DAILY_SALES).where(F.col("sold_date_sk") >= mark // 3 * 3).count()


def test_sold_dates_outside_the_calendar_never_set_the_mark(spark, scratch):
    far = ("web", D + 20_000, 1, 10, 100, 1, 1, 1)      # made up: dated decades ahead
    lines = [far, *LINES]
    t = _tables(spark, lines, [dt.datetime(2001, 7, 2), *[
        dt.datetime(2001, 7, 2) + dt.timedelta(days=(line[1] or D) - D) for line in LINES]])
    store = Store(spark, scratch, width=3)
    for cutoff in (dt.datetime(2001, 7, 4, 6), dt.datetime(2001, 7, 20, 6)):
        inc.refresh_daily_sales(store, t, cutoff)
        inc.refresh_daily_customers(store, t, cutoff)
    seen = _visible(t, cutoff)
    assert _rows(store.read(inc.DAILY_SALES)) == _rows(sales.daily_sales(seen, t.date_dim))
    assert _rows(store.read(inc.DAILY_CUSTOMERS)) == _rows(customers.daily_customers(seen, t.date_dim))
    assert store.mark(inc.DAILY_SALES, "sold_date_sk") == D + 20_000
    assert store.mark(inc.DAILY_SALES, "sold_date_sk", inc.day_keys(t.date_dim)) == D + 8


def test_replacing_periods_leaves_all_others_as_stored(spark, scratch):
    store = Store(spark, scratch, width=3)
    rows = spark.range(9).select(F.col("id").alias("day"), F.lit("old").alias("v"))
    store.replace_from("t", rows, "day", None)
    before = store.buckets("t")
    wrong = spark.createDataFrame([(4,), (11,)], "_p bigint")
    store.replace_periods("t", wrong.select(F.col("_p").alias("day"), F.lit("new").alias("v")), "day", wrong)
    got = {r.day: r.v for r in store.read("t").collect()}
    assert got == {**{d: "old" for d in range(9)}, 4: "new", 11: "new"}
    assert {b for b in before if store.buckets("t")[b] == before[b]} == {0, 2}


def test_filter_on_one_item_skips_most_row_groups(spark, scratch):
    days = 400
    lines = [("web", D + n % 14, 1, n // days, 1, 1, 1, 1) for n in range(40 * days)]
    t = _tables(spark, lines, [dt.datetime(2001, 7, 1)] * len(lines))
    store = Store(spark, scratch, width=1000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        inc.refresh_daily_sales(store, t, dt.datetime(2001, 8, 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = []
    for file in Path(store.path(inc.DAILY_SALES)).rglob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        column = meta.schema.names.index("item_sk")
        groups += [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
    hits = [sum(g.min <= item <= g.max for g in groups) for item in range(40)]
    assert len(groups) >= 8 and min(hits) >= 1 and sum(hits) / 40 <= len(groups) / 5


def test_failed_overwrite_keeps_the_old_table(spark, scratch):
    store = Store(spark, scratch)
    store.overwrite("t", spark.range(3))
    with pytest.raises(Exception):
        store.overwrite("t", spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("bigint").alias("id")))
    assert store.read("t").count() == 3


def test_replay_matches_night_by_night_refresh(spark, scratch):
    lines = [*LINES, ("web", D + 20_000, 1, 10, 100, 1, 1, 1)]      # made up: dated decades ahead
    loaded = [dt.datetime(2001, 7, 1) + dt.timedelta(days=n % 5, hours=3 + 4 * (n % 3))
              for n in range(len(lines))]
    t = _tables(spark, lines, loaded)
    store = Store(spark, scratch)
    day = min(loaded).date()
    while day <= max(loaded).date() + dt.timedelta(days=1):
        inc.refresh_daily_sales(store, t, dt.datetime.combine(day, dt.time(6)))
        day += dt.timedelta(days=1)
    lines = sales_lines({"catalog": t.catalog_sales, "web": t.web_sales}, replay.REPLAY_COLUMNS)
    expected = _rows(store.read(inc.DAILY_SALES).select(*sales.DAILY_COLUMNS))
    assert _rows(replay.daily_sales_replay(lines, t.date_dim)) == expected
    full = {r.sold_date_sk: r.q for r in sales.daily_sales(lines, t.date_dim)
            .groupBy("sold_date_sk").agg(F.sum("daily_qty").alias("q")).collect()}
    got = {r.sold_date_sk: r.q for r in replay.daily_sales_replay(lines, t.date_dim)
           .groupBy("sold_date_sk").agg(F.sum("daily_qty").alias("q")).collect()}
    late = replay.late_arrivals(lines, t.date_dim).join(
        lines.select("order_number", "channel", "quantity"), ["order_number", "channel"])
    for r in late.groupBy("sold_date_sk").agg(F.sum("quantity").alias("q")).collect():
        got[r.sold_date_sk] = got.get(r.sold_date_sk, 0) + r.q
    assert got == full
