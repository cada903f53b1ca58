"""Stored sketches of weekly buyers against exact counts, over single weeks and ranges."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import calendar
from shelfcast.operators.channels import eligible
from shelfcast.plans import approx, customers
from shelfcast.sources.store import written
from shelfcast.sources.tables import Tables


@pytest.fixture(scope="module")
def sales(spark, sf001):
    t = Tables(spark, sf001)
    lines = customers._lines(t)
    sketches = written(approx.weekly_buyer_sketches(lines, t.date_dim), "weekly_buyer_sketches")
    bought = calendar.with_week(lines.where(eligible()), "sold_date_sk", t.date_dim)
    weeks = {}
    for r in bought.groupBy("week_sk").agg(F.collect_set("bill_customer_sk").alias("c")).collect():
        weeks[r.week_sk] = set(r.c)
    return sketches, weeks


def near(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_rolling_counts(sales):
    sketches, weeks = sales
    rows = approx.active_customers_rolling(sketches).collect()
    assert {r.purchase_wk_sk for r in rows} == set(weeks)
    for r in rows:
        for n in (4, 13, 52):
            exact = set().union(*(weeks.get(r.purchase_wk_sk - 7 * k, set()) for k in range(n)))
            assert near(r[f"customers_{n}wk"], len(exact))


def test_any_range_of_weeks(sales):
    sketches, weeks = sales
    keys = sorted(weeks)
    for first, last in ((0, len(keys) - 1), (5, 5), (10, 47)):
        exact = set().union(*(weeks[k] for k in keys[first:last + 1]))
        assert near(approx.buyers_between(sketches, keys[first], keys[last]).first()[0], len(exact))
    assert approx.buyers_between(sketches, 1, 2).first()[0] == 0
