"""Every job with reference SQL returns what its SQL returns."""

import pytest

from shelfcast.plans import customers, dimensions, insights, profiling, quality, reports, sales, segments
from shelfcast.sources import inventory_files
from shelfcast.plans.oracles import oracle_sql

from tests.oracle import assert_same

BUILDERS = {name[len("build_"):]: getattr(m, name)
            for m in (customers, dimensions, insights, profiling, quality, reports, sales, segments, inventory_files)
            for name in dir(m) if name.startswith("build_")}
NAMES = sorted(oracle_sql())


def test_every_oracle_has_a_job():
    assert set(NAMES) <= set(BUILDERS)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    assert_same(BUILDERS[name](spark, sf001), oracle_sql()[name], sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(BUILDERS[name](spark, odd), oracle_sql()[name], odd)
