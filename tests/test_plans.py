"""Plan properties: filters reach the scans, no row-at-a-time Python, no
Cartesian products, and stock aggregation shuffles once."""

import datetime as dt

import pytest

from shelfcast.plans import (customers, dimensions,
                             sales, segments)


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Jobs return the frame they would write, so that its plan can be seen."""
    for module in (customers, dimensions, sales):
        monkeypatch.setattr(module, "written", lambda df, *_, **beside: df)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_eligibility_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(sales.build_daily_sales(spark, sf0001))
    assert "PushedFilters: [IsNotNull(cs_sold_date_sk), IsNotNull(cs_quantity), IsNotNull(cs_sales_price)]" in plan


def test_weekly_stock_shuffles_once(spark, sf0001):
    df = sales.build_weekly_sales_inventory(spark, sf0001)
    plan = _plan(df)
    # One shuffle for sales, one for stock; the join reuses both.  The
    # other exchanges broadcast the calendar.
    assert plan.count("Exchange hashpartitioning") == 2


def test_more_stock_is_summed_in_more_parts(spark, monkeypatch):
    days = spark.createDataFrame([(7, dt.date(2001, 7, 1), 0, 27, 2001), (8, dt.date(2001, 7, 2), 1, 27, 2001)],
                                 "d_date_sk long, cal_dt date, day_of_wk_num int, wk_num int, yr_num int")
    counts = spark.range(100).selectExpr("7 + id % 2 AS inv_date_sk", "id div 2 AS inv_item_sk",
                                         "1L AS inv_warehouse_sk", "id AS inv_quantity_on_hand")
    monkeypatch.setattr(sales, "STOCK_ROWS_PER_TASK", 5)
    week = sales.weekly_stock(counts, days)
    assert ", 20), REPARTITION_BY_NUM" in _plan(week)
    assert sorted((r.item_sk, r.latest_qty, r.total_qty, r.counts) for r in week.collect()) == [
        (i, 2 * i + 1, 4 * i + 1, 2) for i in range(50)]


def test_monthly_cube_never_shuffles_a_row_per_cut(spark, sf0001):
    plan = _plan(segments.build_sales_cube_monthly(spark, sf0001))
    # From the last step up: the cuts' totals, then the copies of each row, made after the buyers' rows were dealt.
    last, copied, dealt = (plan.index(step) for step in ("Exchange hashpartitioning(month", "Generate", "REPARTITION_BY_NUM"))
    assert "Expand" not in plan and last < copied < dealt
    assert plan[last:dealt].count("Exchange") == 2
