"""The weekly fact over bucketed tables: the same rows, and no shuffle."""

import pytest

from shelfcast.plans import colocated, sales
from shelfcast.sources.tables import Tables

from tests.golden import LINES, channel_tables, date_dim, stock_table
from tests.test_incremental import _rows
from shelfcast.operators.channels import LINE_COLUMNS, sales_lines


@pytest.mark.parametrize("compat", [False, True])
def test_no_shuffle_and_equal_rows(spark, scratch, sf0001, compat):
    t = Tables(spark, sf0001)
    inputs = [(sales.lines_of(t), t.inventory, t.date_dim),
              (sales_lines(channel_tables(spark, LINES), LINE_COLUMNS), stock_table(spark), date_dim(spark))]
    for n, (lines, inventory, days) in enumerate(inputs):
        prefix = f"colocated_{n}_{compat}_".lower()
        colocated.store_week_tables(lines, inventory, days, scratch, prefix)
        stored = colocated.weekly_sales_inventory(spark, prefix, compat)
        assert _rows(stored) == _rows(sales.weekly_sales_inventory(lines, inventory, days, compat))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            plan = colocated.weekly_sales_inventory(spark, prefix, compat)._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert "Exchange" not in plan and "SortMergeJoin" in plan
