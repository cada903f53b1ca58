"""Repairing facts, erasing customers and exporting daily sales.  All rows are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import dimensions, erasure, exports, incremental as inc, repair, sales
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Tables

from tests.golden import D, LINES
from tests.test_incremental import Stopped, _rows, _tables

CUTOFFS = dt.datetime(2001, 7, 12), dt.datetime(2001, 7, 30)


def late(spark):
    """The first line, sold on D + 1, lands after all others."""
    loaded = [dt.datetime(2001, 7, 2) + dt.timedelta(days=(line[1] or D) - D) for line in LINES]
    return _tables(spark, loaded=[dt.datetime(2001, 7, 20), *loaded[1:]])


def refreshed(spark, t, path):
    store = Store(spark, path, width=3)
    for cutoff in CUTOFFS:
        inc.refresh_facts(store, t, cutoff)
    return store


def test_repair_replaces_only_wrong_periods_and_then_finds_none(spark, scratch):
    t = late(spark)
    store = refreshed(spark, t, scratch)
    before = {name: store.buckets(name) for name in inc.MARK_COLUMNS}
    assert _rows(repair.repair_facts(store, t, CUTOFFS[1])) == _rows(spark.createDataFrame(
        [(inc.DAILY_SALES, D + 1, 1, 1), (inc.WEEKLY_SALES, D, 1, 1)], repair.REPAIR_COLUMNS))
    for name, full in repair.full_builds(t, CUTOFFS[1]).items():
        assert _rows(store.read(name).select(*full.columns)) == _rows(full)
        changed = {b for b in before[name] if before[name][b] != store.buckets(name)[b]}
        assert changed == {inc.DAILY_SALES: {(D + 1) // 3}, inc.WEEKLY_SALES: {D // 3}}.get(name, set())
    assert repair.repair_facts(store, t, CUTOFFS[1]).count() == 0


def test_stopped_repair_ends_the_same(spark, scratch):
    t = late(spark)
    store = refreshed(spark, t, scratch)
    point = store._point

    def die_at_weekly(name, *rest):
        if name == inc.WEEKLY_SALES:
            raise Stopped
        point(name, *rest)

    store._point = die_at_weekly
    with pytest.raises(Stopped):
        repair.repair_facts(store, t, CUTOFFS[1])
    store._point = point
    assert [r.table_name for r in repair.repair_facts(store, t, CUTOFFS[1]).collect()] == [inc.WEEKLY_SALES]
    for name, full in repair.full_builds(t, CUTOFFS[1]).items():
        assert _rows(store.read(name).select(*full.columns)) == _rows(full)


def test_erased_customers_keep_keys_and_dates_only(spark, sf0001, scratch):
    t, store = Tables(spark, sf0001), Store(spark, scratch)
    history = dimensions.customer_history(t.customer_feed)
    store.overwrite(inc.HISTORY, history)
    store.overwrite(inc.CUSTOMER_DIM, dimensions.customer_dim_current(history, t))
    gone = {r[0] for r in erasure.departed_customers(t.customer_feed).collect()}
    newest = t.customer_feed.agg(F.max("extract_date")).first()[0]
    present = {r[0] for r in t.customer_feed.where(F.col("extract_date") == newest).select("c_customer_sk").collect()}
    assert gone == {r[0] for r in t.customer_feed.select("c_customer_sk").collect()} - present and gone
    keys = spark.createDataFrame([(k,) for k in [*gone, *gone, -1]], "k bigint")
    for _ in range(2):
        assert erasure.erase_customers(store, keys) == []
        kept = (dimensions.KEY, *erasure.KEPT)
        expected = [tuple(v if c in kept or r[dimensions.KEY] not in gone else None for c, v in r.asDict().items())
                    for r in history.collect()]
        assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in store.read(inc.HISTORY).collect())
    dim = store.read(inc.CUSTOMER_DIM)
    assert dim.where(F.col("customer_sk").isin(*gone) & F.coalesce("email_address", "customer_id", "last_name").isNotNull()).count() == 0
    assert dim.where(F.col("email_address").isNotNull()).count() > 0
    # Read past the store: no file holds an erased value.
    files = spark.read.option("recursiveFileLookup", True).parquet(store.path(inc.HISTORY))
    assert files.count() == history.count()
    assert files.where(F.col("c_customer_sk").isin(*gone) & F.col("c_customer_id").isNotNull()).count() == 0


def test_files_of_other_runs_are_reported_not_removed(spark, scratch):
    Store(spark, scratch).overwrite("t", spark.range(2))
    store = Store(spark, scratch)
    old = store.location("t")
    store.overwrite("t", spark.range(3))
    assert store.remove_replaced("t") == [old] and Path(old).is_dir()


def test_export_reads_back_in_order(spark, scratch):
    t = _tables(spark)
    daily = sales.daily_sales(inc.visible_lines(t, CUTOFFS[1]), t.date_dim, keep_exact=True)
    lines = exports.export_lines(daily, exports.EXPORT_ORDER)
    exports.write_text_in_order(lines, f"{scratch}/text")
    text = "".join(p.read_text() for p in sorted(Path(f"{scratch}/text").glob("part-*"))).splitlines()
    assert text == [r.line for r in lines.orderBy("line_no").collect()]
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, len(text) + 1))
    assert text == [f"1,10,{D + 1},26,2001,14,61.00,3.00", f"1,10,{D + 3},26,2001,7,28.00,-1.00",
                    f"1,10,{D + 8},27,2001,14,70.00,4.00", f"2,11,{D + 2},26,2001,0,0.00,0.00", f",10,{D + 2},26,2001,7,7.00,"]


def test_marks_of_full_builds(spark):
    t = late(spark)
    got = {r.target: (r.mark_column, r.mark) for r in inc.full_build_marks(t).collect()}
    assert got == {inc.DAILY_SALES: ("sold_date_sk", D + 8), inc.WEEKLY_SALES: ("sold_wk_sk", D + 7),
                   inc.DAILY_CUSTOMERS: ("purchase_date_sk", D + 8), inc.WEEKLY_COUNTS: ("purchase_wk_sk", D + 7)}
