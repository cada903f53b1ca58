"""Hand-checked results of the planning, customer, report and stock analyses."""

import datetime as dt

from shelfcast.operators.channels import LINE_COLUMNS, sales_lines
from shelfcast.plans import dimensions, insights, profiling, reports, sales
from shelfcast.sources.tables import Tables

from tests.golden import D, STOCK, channel_tables, date_dim, stock_table


def _lines(spark):
    return sales_lines(channel_tables(spark), LINE_COLUMNS)


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def _weekly(spark, lines=None, rows=STOCK, **kw):
    return sales.weekly_sales_inventory(lines or _lines(spark), stock_table(spark, rows), date_dim(spark), **kw)


def test_sales_by_income_band(spark):
    # Customer 100 has band 3, customer 101 a household without a row, the others no version.
    history = spark.createDataFrame(
        [(100, 7, None), (100, 8, dt.datetime(2001, 1, 1)), (101, 9, None)],
        "c_customer_sk bigint, c_current_hdemo_sk bigint, end_date timestamp_ntz")
    household = spark.createDataFrame([(7, 3), (8, 4)], "hd_demo_sk bigint, hd_income_band_sk bigint")
    bands = spark.createDataFrame([(3, 10, 20), (4, 21, 30)],
                                  "ib_income_band_sk bigint, ib_lower_bound bigint, ib_upper_bound bigint")
    got = insights.sales_by_income_band_monthly(_lines(spark), date_dim(spark), history, household, bands)
    july = dt.date(2001, 7, 1)
    assert _rows(got, *got.columns) == sorted([
        (july, 3, 10, 20, 1, 4, 28, 131.0, 7.0),
        (july, None, None, None, 1, 3, 14, 35.0, -1.0),
    ], key=repr)


def test_replenishment_covers_recent_sales(spark):
    # Item 10 sold 21 and 14 in the two weeks; 2 were left at the last count.
    got = insights.replenishment_plan(_lines(spark), stock_table(spark), date_dim(spark), D + 7, weeks=2)
    assert _rows(got, *got.columns) == [(1, 10, 35, 2, D + 9, 33)]
    got = insights.replenishment_plan(_lines(spark), stock_table(spark, []), date_dim(spark), D, weeks=1)
    assert _rows(got, *got.columns) == [(1, 10, 21, 0, None, 21)]
    assert insights.replenishment_plan(_lines(spark), stock_table(spark), date_dim(spark), None).count() == 0


def test_channel_mix(spark):
    got = reports.channel_mix_weekly(_lines(spark), date_dim(spark))
    assert _rows(got, "week_sk", "channel", "lines", "qty", "amount", "amount_share") == [
        (D, "catalog", 3, 12, 32.0, 32 / 96), (D, "web", 3, 16, 64.0, 64 / 96),
        (D + 7, "catalog", 1, 14, 70.0, 1.0)]


def test_sales_by_category(spark):
    item = spark.createDataFrame([(10, "Toys")], "i_item_sk bigint, i_category string")
    got = reports.sales_by_category_weekly(_lines(spark), item, date_dim(spark))
    assert _rows(got, "week_sk", "category", "lines", "qty", "amount", "profit") == [
        (D, "Toys", 5, 28, 96.0, 2.0), (D, None, 1, 0, 0.0, 0.0), (D + 7, "Toys", 1, 14, 70.0, 4.0)]


def test_warehouse_summary(spark):
    got = reports.warehouse_weekly_summary(_weekly(spark, keep_exact=True))
    assert _rows(got, "warehouse_sk", "sold_wk_sk", "items", "qty", "amount", "low_items", "stock", "low_share") == [
        (1, D, 1, 21, 89.0, 1, 2, 1.0), (1, D + 7, 1, 14, 70.0, 0, 2, 0.0), (None, D, 1, 7, 7.0, 1, 0, 1.0)]


def test_sales_take_the_version_of_their_day(spark):
    day = dt.datetime(2001, 7, 1)
    rows = [(100, day - dt.timedelta(9), day + dt.timedelta(3), "FR", "old@example.org", 1),
            (100, day + dt.timedelta(3), None, "FR", "new@example.org", 1)]
    history = spark.createDataFrame(rows, "c_customer_sk bigint, start_date timestamp_ntz, end_date timestamp_ntz, "
                                          "c_birth_country string, c_email_address string, c_current_addr_sk bigint")
    got = dimensions.sales_customer_asof(_lines(spark), history, date_dim(spark))
    assert _rows(got, "order_number", "email_address") == [
        (0, "old@example.org"), (1, "old@example.org"), (2, "old@example.org"), (3, None), (4, None), (5, None),
        (9, "new@example.org")]


def test_relationship_samples_hold_keys_of_both_sides(spark, sf0001):
    t = Tables(spark, sf0001)
    got = profiling.relationship_samples(t)
    items = {r[0] for r in t.item.select("i_item_sk").collect()} & {
        r[0] for r in t.catalog_sales.select("cs_item_sk").collect()}
    sample = [r.key_value for r in got.where("edge = 'catalog_sales.cs_item_sk'").collect()]
    assert len(sample) == 5 and set(sample) <= items
    assert got.groupBy("edge").count().where("count > 5").count() == 0


def test_large_orders_are_paired_block_by_block(spark):
    rows = [("web", order, item, D, 1, 1) for order, items in enumerate([range(9), range(4, 12), [1], [2, 2, 5]]) for item in items]
    lines = spark.createDataFrame(rows, "channel string, order_number bigint, item_sk bigint, sold_date_sk bigint, quantity bigint, sales_price bigint")
    whole, cut = (insights.item_companions(lines, block_items=n) for n in (500, 2))
    assert _rows(cut, *cut.columns) == _rows(whole, *cut.columns) and whole.count() == 12 * 5
