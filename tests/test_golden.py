"""Hand-checked results for the sales and customer facts."""

from decimal import Decimal

from shelfcast.operators.channels import LINE_COLUMNS, sales_lines
from shelfcast.plans import customers, sales

from tests.golden import D, STOCK, channel_tables, date_dim, stock_table


def _lines(spark):
    return sales_lines(channel_tables(spark), LINE_COLUMNS)


def test_daily_sales(spark):
    rows = {(r.warehouse_sk, r.item_sk, r.sold_date_sk): (r.daily_qty, r.daily_sales_amt, r.daily_net_profit)
            for r in sales.daily_sales(_lines(spark), date_dim(spark)).collect()}
    assert rows == {
        (1, 10, D + 1): (14, 61.0, 3.0),
        (1, 10, D + 3): (7, 28.0, -1.0),
        (None, 10, D + 2): (7, 7.0, None),
        (2, 11, D + 2): (0, 0.0, 0.0),
        (1, 10, D + 8): (14, 70.0, 4.0),
    }


def _weekly(spark, stock, compat=False):
    df = sales.weekly_sales_inventory(_lines(spark), stock_table(spark, stock), date_dim(spark),
                                      compat=compat)
    return {(r.warehouse_sk, r.item_sk, r.sold_wk_sk): (
        r.sum_qty_wk, r.sum_amt_wk, r.sum_profit_wk, r.avg_qty_dy, r.inv_qty_wk, r.wks_sply,
        r.low_stock_flg_wk) for r in df.collect()}


def test_weekly_sales_inventory(spark):
    assert _weekly(spark, STOCK) == {
        (1, 10, D): (21, 89.0, 2.0, Decimal("3.000000"), 2, Decimal("0.095238"), True),
        (None, 10, D): (7, 7.0, None, Decimal("1.000000"), 0, Decimal("0.000000"), True),
        (1, 10, D + 7): (14, 70.0, 4.0, Decimal("2.000000"), 2, Decimal("0.142857"), False),
    }


def test_second_count_in_a_week(spark):
    stock = STOCK + [(D + 5, 10, 10, 1)]
    assert _weekly(spark, stock)[(1, 10, D)] == (
        21, 89.0, 2.0, Decimal("3.000000"), 10, Decimal("0.476190"), False)
    assert _weekly(spark, stock, compat=True)[(1, 10, D)] == (
        42, 178.0, 4.0, Decimal("6.000000"), 12, Decimal("0.285714"), False)


def test_compat_equals_default_with_one_count_per_week(spark):
    assert _weekly(spark, STOCK) == _weekly(spark, STOCK, compat=True)


def test_daily_customers(spark):
    rows = sorted(((r.customer_sk, r.purchase_date_sk, r.catalog_purchase, r.web_purchase)
                   for r in customers.daily_customers(_lines(spark), date_dim(spark)).collect()),
                  key=lambda r: (r[1], r[0] is None, r[0] or 0, r[2] is None))
    assert rows == [
        (100, D + 1, True, True),
        (None, D + 2, True, None),
        (None, D + 2, None, True),
        (101, D + 3, None, True),
        (100, D + 8, True, None),
    ]


def test_weekly_customer_count(spark):
    rows = {r.purchase_wk_sk: (r.catalog_customers_wk, r.web_customers_wk)
            for r in customers.weekly_customer_count(_lines(spark), date_dim(spark)).collect()}
    assert rows == {D: (1, 2), D + 7: (1, 0)}
