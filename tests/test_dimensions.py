"""The widened customer dimension against lookups in plain dictionaries, and copies of dimensions."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from shelfcast.plans import dimensions, incremental as inc, loading, profiling
from shelfcast.sources.store import Store
from shelfcast.sources.tables import RAW_TABLES, Tables


def keyed(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def widened(versions, t):
    """Each version beside its lookup rows, column by column."""
    address, demo = keyed(t.customer_address, "ca_address_sk"), keyed(t.customer_demographics, "cd_demo_sk")
    house, band = keyed(t.household_demographics, "hd_demo_sk"), keyed(t.income_band, "ib_income_band_sk")
    rows = []
    for v in versions:
        a, d, h = address.get(v.c_current_addr_sk, {}), demo.get(v.c_current_cdemo_sk, {}), house.get(v.c_current_hdemo_sk, {})
        b = band.get(h.get("hd_income_band_sk"), {})
        rows.append((*[v[c] for c in dimensions.CUSTOMER_COLUMNS],
                     *[a.get(c) for c, _ in dimensions.ADDRESS_COLUMNS], *[d.get(c) for c, _ in dimensions.DEMOGRAPHIC_COLUMNS],
                     *[h.get(c) for c, _ in dimensions.HOUSEHOLD_COLUMNS], *[b.get(c) for c, _ in dimensions.INCOME_COLUMNS],
                     v.start_date, v.end_date))
    return sorted(map(str, rows))


def rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


def test_dimension_is_each_version_with_its_lookups(spark, folder):
    t = Tables(spark, folder)
    history = dimensions.customer_history(t.customer_feed).collect()
    current = dimensions.build_customer_dim_current(spark, folder)
    assert rows(current) == widened([v for v in history if v.end_date is None], t)
    every = dimensions.build_customer_dim_history(spark, folder)
    assert rows(every) == widened(history, t)
    assert [{v: k for k, v in dimensions.HISTORY_RENAMES.items()}.get(c, c) for c in every.columns] == current.columns
    day = dt.datetime(2023, 1, 1)
    valid = [v for v in history if v.start_date <= day and (v.end_date is None or v.end_date > day)]
    assert rows(dimensions.build_customer_dim_asof(spark, folder, day.date())) == widened(valid, t) and valid
    known = {name: {r[0] for r in t[table].select(key).collect()} for name, table, key in (
        ("address", "customer_address", "ca_address_sk"), ("demographics", "customer_demographics", "cd_demo_sk"),
        ("household", "household_demographics", "hd_demo_sk"))}
    columns = {"address": "c_current_addr_sk", "demographics": "c_current_cdemo_sk", "household": "c_current_hdemo_sk"}
    missing = [(v.c_customer_sk, name, v[c]) for v in history if v.end_date is None
               for name, c in columns.items() if v[c] is not None and v[c] not in known[name]]
    assert rows(dimensions.build_customer_lookup_misses(spark, folder)) == sorted(map(str, missing)) and missing


def test_refreshed_dimension_reads_open_versions_only(spark, sf0001, scratch):
    t, store = Tables(spark, sf0001), Store(spark, scratch)
    dates = sorted(r[0] for r in t.customer_feed.select("extract_date").distinct().collect())
    for day in dates[-2:]:
        got = inc.refresh_customer_dim(store, t, day)
    assert rows(got) == rows(dimensions.build_customer_dim_current(spark, sf0001))
    files = inc.read_open_versions(store).inputFiles()
    assert files and all(f"batch={dates[-1]}/state=open" in f for f in files)
    assert "state=closed" in " ".join(inc.read_history(store).inputFiles())


def test_copies_and_null_counts(spark, folder):
    t = Tables(spark, folder)
    assert rows(loading.build_snapshot_copy_dimensions(spark, folder)) == rows(t.item)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profiling.build_profile_nulls(spark, folder).collect()}
    for name in RAW_TABLES:
        table = pq.read_table(f"{folder}/{name}.parquet")
        for column in table.column_names:
            n, nulls = len(table), table[column].null_count
            assert got.pop((name, column)) == (n, nulls, nulls / n if n else None, nulls == n)
    assert not got
