"""Each quality check passes on clean rows and fails on a seeded violation."""

from shelfcast.plans import quality
from shelfcast.operators import checks


def _one(df):
    r = df.collect()[0]
    return r["violations"], r["passed"]


def test_not_null(spark):
    df = spark.createDataFrame([(1,), (None,)], "customer_sk bigint")
    assert _one(checks.check_not_null("c", df, "customer_sk")) == (1, False)
    assert _one(checks.check_not_null("c", df.where("customer_sk is not null"), "customer_sk")) == (0, True)


def test_unique_counts_groups(spark):
    df = spark.createDataFrame([(1, 2, 3)] * 3 + [(None, 2, 3)] * 2 + [(1, 1, 1)],
                               "warehouse_sk bigint, item_sk bigint, sold_wk_sk bigint")
    assert _one(checks.check_unique("u", df, df.columns)) == (2, False)


def test_relationship_null_fails(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "item_sk bigint")
    dim = spark.createDataFrame([(1,)], "i_item_sk bigint")
    assert _one(checks.check_relationship("r", fact, "item_sk", dim, "i_item_sk")) == (2, False)


def test_accepted_values_null_passes(spark):
    df = spark.createDataFrame([(1,), (None,), (6,)], "warehouse_sk bigint")
    assert _one(checks.check_accepted_values("a", df, "warehouse_sk", [1, 2, 3, 4, 5])) == (1, False)
    assert _one(checks.check_accepted_values("a", df.where("warehouse_sk < 6 or warehouse_sk is null"),
                                             "warehouse_sk", [1, 2, 3, 4, 5])) == (0, True)


def test_empty_tables_pass(spark):
    df = spark.createDataFrame([], "warehouse_sk bigint, item_sk bigint, sold_wk_sk bigint")
    dim = spark.createDataFrame([], "i_item_sk bigint")
    for result in (checks.check_not_null("n", df, "item_sk"), checks.check_unique("u", df, df.columns),
                   checks.check_relationship("r", df, "item_sk", dim, "i_item_sk"),
                   checks.check_accepted_values("a", df, "warehouse_sk", [1])):
        assert _one(result) == (0, True)


def test_suite_reports_every_check_whatever_the_others_find(spark):
    dim = spark.createDataFrame([(1,), (None,)], "customer_sk bigint")
    weekly = spark.createDataFrame([(1, 10, 7), (1, 10, 7), (None, 99, 7), (6, None, 7)],
                                   "warehouse_sk bigint, item_sk bigint, sold_wk_sk bigint")
    counts = spark.createDataFrame([(7,), (8,), (None,)], "purchase_wk_sk bigint")
    item = spark.createDataFrame([(10,)], "i_item_sk bigint")
    days = spark.createDataFrame([(7,)], "d_date_sk bigint")
    got = {r["check"]: (r.violations, r.passed) for r in quality.check_suite(dim, weekly, counts, item, days).collect()}
    assert got == {"customer_sk_not_null": (1, False), "weekly_key_unique": (1, False), "item_exists": (2, False),
                   "warehouse_accepted": (1, False), "week_not_null": (1, False), "week_exists": (2, False)}
    got = quality.check_suite(dim.limit(0), weekly.limit(1), counts.limit(1), item, days).collect()
    assert len(got) == 6 and all(r.passed for r in got)
