"""Small hand-checked inputs: a two-week calendar, a few sales lines of both
channels and two stock counts.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfcast.operators.channels import CHANNELS, LINE_COLUMNS

D = 2452092  # Sunday 2001-07-01, week 26 of 2001
JULIAN_EPOCH = 2440588


def calendar_rows(first=D - 7, last=D + 20):
    rows = []
    for k in range(first, last + 1):
        day = dt.date(1970, 1, 1) + dt.timedelta(days=k - JULIAN_EPOCH)
        dow = (k + 1) % 7
        sunday = day - dt.timedelta(days=dow)
        wk = (sunday.timetuple().tm_yday - 1) // 7 + 1
        rows.append((k, day, dow, day.strftime("%A"), wk, sunday.year, day.month,
                     (day.month - 1) // 3 + 1))
    return rows


DATE_SCHEMA = ("d_date_sk bigint, cal_dt date, day_of_wk_num bigint, day_name string, "
               "wk_num bigint, yr_num bigint, mth_num bigint, qtr_num bigint")

# channel, date, warehouse, item, customer, quantity, price, profit
LINES = [
    ("catalog", D + 1, 1, 10, 100, 2, 5, 1),
    ("catalog", D + 1, 1, 10, 100, 3, 5, None),
    ("web", D + 1, 1, 10, 100, 9, 4, 2),
    ("web", D + 3, 1, 10, 101, 7, 4, -1),
    ("catalog", D + 3, 1, 10, 102, None, 5, 9),
    ("web", D + 3, 1, 10, 103, 1, None, 9),
    ("catalog", None, 1, 10, 104, 1, 5, 9),
    ("catalog", D + 2, None, 10, None, 7, 1, None),
    ("web", D + 2, 2, 11, None, 0, 1, 0),
    ("catalog", D + 8, 1, 10, 100, 14, 5, 4),
]

STOCK = [(D + 2, 10, 2, 1), (D + 9, 10, 2, 1)]


def line_schema(prefix: str) -> str:
    types = {"sales_price": "decimal(7,2)", "net_profit": "decimal(7,2)", "loaded_at": "timestamp"}
    return ", ".join(f"{prefix}{c} {types.get(c, 'bigint')}" for c in LINE_COLUMNS)


def channel_tables(spark, lines=LINES, loaded=None):
    """Raw channel tables from ``lines``; ``loaded`` gives each line's
    landing time (default: the night after the sale)."""
    out = {}
    for channel, (table, prefix) in CHANNELS.items():
        rows = []
        for i, (ch, day, wh, item, cust, qty, price, profit) in enumerate(lines):
            if ch != channel:
                continue
            when = loaded[i] if loaded else dt.datetime(2001, 7, 1) + dt.timedelta(
                days=(day or D) - D + 1, hours=2)
            money = lambda v: None if v is None else Decimal(v).quantize(Decimal("0.01"))
            values = {"order_number": i, "sold_date_sk": day, "ship_date_sk": day,
                      "bill_customer_sk": cust, "ship_customer_sk": cust, "bill_cdemo_sk": None,
                      "bill_hdemo_sk": None, "bill_addr_sk": None, "warehouse_sk": wh,
                      "item_sk": item, "quantity": qty, "sales_price": money(price),
                      "net_profit": money(profit), "loaded_at": when}
            rows.append(tuple(values[c] for c in LINE_COLUMNS))
        out[channel] = spark.createDataFrame(rows, line_schema(prefix))
    return out


def stock_table(spark, rows=STOCK):
    return spark.createDataFrame(rows, "inv_date_sk bigint, inv_item_sk bigint, "
                                       "inv_quantity_on_hand bigint, inv_warehouse_sk bigint")


def date_dim(spark):
    return spark.createDataFrame(calendar_rows(), DATE_SCHEMA)
