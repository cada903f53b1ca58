"""Customer history against a sequential, extract-by-extract replay."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import scd2
from shelfcast.plans import dimensions

TRACKED = dimensions.TRACKED
KEY = dimensions.KEY


def _same(a, b):
    return all((x is None and y is None) or (x == y and x is not None) for x, y in zip(a, b))


def sequential_history(rows):
    """Applies extracts one by one, exactly as the rules read."""
    by_date = {}
    for r in rows:
        by_date.setdefault(r["extract_date"], {}).setdefault(r[KEY], set()).add(
            tuple(None if pd.isna(r[c]) else r[c] for c in TRACKED))
    open_v, closed = {}, []
    for t in sorted(by_date):
        for key, variants in by_date[t].items():
            if len(variants) > 1:
                continue
            row = next(iter(variants))
            cur = open_v.get(key)
            if cur is None:
                open_v[key] = (row, t)
            elif not _same(cur[0], row):
                closed.append((key, cur[0], cur[1], t))
                open_v[key] = (row, t)
    out = [(k, r, s, e) for k, r, s, e in closed] + [(k, r, s, None) for k, (r, s) in open_v.items()]
    return sorted((k, s, e, tuple(r)) for k, r, s, e in out)


def spark_rows(df):
    out = []
    for r in df.collect():
        s = r["start_date"].date()
        e = r["end_date"].date() if r["end_date"] is not None else None
        out.append((r[KEY], s, e, tuple(r[c] for c in TRACKED)))
    return sorted(out)


def test_history_matches_sequential_replay(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/customer_feed.parquet")
    expected = sequential_history(feed.toPandas().astype(object).to_dict("records"))
    assert spark_rows(dimensions.customer_history(feed)) == expected


def test_step_by_step_equals_full_build(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/customer_feed.parquet")
    dates = [r[0] for r in feed.select("extract_date").distinct().orderBy("extract_date").collect()]
    hist = scd2.build_history(feed.where(F.col("extract_date") == dates[0]), KEY, TRACKED)
    for d in dates[1:]:
        hist = scd2.apply_extract(hist, feed.where(F.col("extract_date") == d), KEY, TRACKED, d)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert spark_rows(hist) == spark_rows(dimensions.customer_history(feed))


def test_reapplying_an_extract_changes_nothing(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/customer_feed.parquet")
    last = feed.agg(F.max("extract_date")).first()[0]
    hist = dimensions.customer_history(feed)
    again = scd2.apply_extract(hist, feed.where(F.col("extract_date") == last), KEY, TRACKED, last)
    assert spark_rows(again) == spark_rows(hist)


def test_history_invariants_hold(spark, odd):
    feed = spark.read.parquet(f"{odd}/customer_feed.parquet")
    hist = dimensions.customer_history(feed)
    checks = {r["check"]: r["violations"] for r in
              scd2.validate_history(hist, KEY, TRACKED).collect()}
    assert checks == {"one_open_version": 0, "no_overlap": 0, "positive_length": 0,
                      "consecutive_differ": 0}


def _feed(spark, rows):
    """Made-up customer rows for the test: (key, email, login, birth_day, extract_date)."""
    base = {c: None for c in dimensions.CUSTOMER_COLUMNS}
    records = []
    for key, email, login, day, when in rows:
        r = dict(base)
        r.update({KEY: key, "c_email_address": email, "c_login": login, "c_birth_day": day,
                  "c_customer_id": f"C{key}", "extract_date": when})
        records.append(r)
    schema = ", ".join(
        f"{c} {'bigint' if c.endswith(('_sk', '_day', '_month', '_year')) else 'string'}"
        for c in dimensions.CUSTOMER_COLUMNS) + ", extract_date date"
    return spark.createDataFrame([tuple(r[c] for c in [*dimensions.CUSTOMER_COLUMNS, "extract_date"])
                                  for r in records], schema)


T1, T2, T3 = dt.date(2024, 1, 7), dt.date(2024, 2, 4), dt.date(2024, 3, 3)


def _versions(spark, rows):
    hist = dimensions.customer_history(_feed(spark, rows))
    return [(r["c_email_address"], r["start_date"].date(),
             r["end_date"].date() if r["end_date"] else None) for r in hist.collect()]


@pytest.mark.parametrize("rows, expected", [
    ([(1, "a", None, None, T1), (1, "a", None, None, T2), (1, "a", None, None, T3)],
     [("a", T1, None)]),
    ([(1, "a", "x", 1, T1), (1, "b", "x", 1, T2), (1, "b", "x", 1, T3)],
     [("a", T1, T2), ("b", T2, None)]),
    ([(1, "a", "x", 1, T1), (1, "b", "x", 1, T2), (1, "a", "x", 1, T3)],
     [("a", T1, T2), ("a", T3, None), ("b", T2, T3)]),
    ([(1, "a", None, None, T1), (1, "a", None, 0, T2), (1, "a", None, 0, T3)],
     [("a", T1, T2), ("a", T2, None)]),
    ([(1, "x", None, 1, T1), (1, None, None, 1, T2), (1, None, None, 1, T3)],
     [("x", T1, T2), (None, T2, None)]),
    ([(1, "a", None, 1, T1)], [("a", T1, None)]),
    ([(1, "a", None, 1, T1), (1, "b", None, 1, T1)], []),
    ([(1, "a", None, 1, T1), (1, "a", None, 1, T1), (1, "A", None, 1, T2)],
     [("A", T2, None), ("a", T1, T2)]),
])
def test_history_golden_cases(spark, rows, expected):
    key = lambda v: (v[0] is None, v[0] or "", v[1])
    assert sorted(_versions(spark, rows), key=key) == sorted(expected, key=key)


def test_change_summary_counts_add_up(spark, odd):
    feed = spark.read.parquet(f"{odd}/customer_feed.parquet")
    summary = scd2.change_summary(feed, dimensions.customer_history(feed), KEY, TRACKED)
    distinct = {r[0]: r[1] for r in feed.groupBy("extract_date")
                .agg(F.count_distinct(KEY)).collect()}
    for r in summary.collect():
        assert r["new_keys"] + r["changed_keys"] + r["unchanged_keys"] + r["conflict_keys"] \
            == distinct[r["extract_date"]]


def legacy_history(rows):
    """Applies the legacy open and close steps to every extract in turn."""
    strict = dimensions.LEGACY_STRICT

    def pairs(a, b):
        for c, x, y in zip(TRACKED, a, b):
            yield (x, y) if c in strict else (x or 0, y or 0)

    def equal(a, b):
        return all(x is not None and x == y for x, y in pairs(a, b))

    def differ(a, b):
        return any(x is not None and y is not None and x != y for x, y in pairs(a, b))

    extracts, stored = {}, {}
    for r in rows:
        extracts.setdefault(r["extract_date"], []).append(
            (r[KEY], tuple(None if pd.isna(r[c]) else r[c] for c in TRACKED)))
    for t in sorted(extracts):
        before = {key: list(versions) for key, versions in stored.items()}
        for key, row in extracts[t]:
            if not any(equal(v[0], row) for v in before.get(key, [])):
                stored.setdefault(key, []).append([row, t, None])
        for key, row in extracts[t]:
            for v in stored[key]:
                if differ(v[0], row):
                    v[2] = t
    return sorted(((key, s, e, row) for key, versions in stored.items() for row, s, e in versions), key=repr)


def test_legacy_history_matches_sequential_replay(spark, sf0001, odd):
    for folder in (sf0001, odd):
        feed = spark.read.parquet(f"{folder}/customer_feed.parquet").where(F.col(KEY).isNotNull())
        expected = legacy_history(feed.toPandas().astype(object).to_dict("records"))
        got = [(r[KEY], r["start_date"].date(), r["end_date"] and r["end_date"].date(),
                tuple(r[c] for c in TRACKED)) for r in dimensions.customer_history_compat(feed).collect()]
        assert sorted(got, key=repr) == expected


def _legacy_steps(spark, values):
    """(value, start, end) of one customer whose only changing column takes ``values`` day by day."""
    rows = [(1, dt.date(2024, 1, 1 + i), v, 5) for i, v in enumerate(values)]
    feed = spark.createDataFrame(rows, "k bigint, extract_date date, name string, n bigint")
    out = scd2.build_history_compat(feed, "k", ["name"], ["n"]).collect()
    return sorted(((r.name, r.start_date.day, r.end_date and r.end_date.day) for r in out), key=repr)


def test_legacy_history_by_hand(spark):
    assert _legacy_steps(spark, ["A", "B", "A"]) == [("A", 1, 2), ("B", 2, 3)]
    assert _legacy_steps(spark, ["A", None, None]) == [("A", 1, None), (None, 2, None), (None, 3, None)]
    assert _legacy_steps(spark, ["A", "A"]) == [("A", 1, None)]


def test_broken_history_is_noticed(spark):
    day = [dt.datetime(2001, 1, n) for n in range(1, 9)]
    rows = [(1, "a", day[0], None), (1, "b", day[1], None),             # two open versions, which overlap
            (2, "a", day[0], day[3]), (2, "b", day[2], day[4]),         # overlap
            (3, "a", day[2], day[2]),                                   # no length
            (4, "a", day[0], day[1]), (4, "a", day[1], None),           # nothing changed
            (5, "a", day[0], day[1]), (5, "b", day[1], None)]           # sound
    history = spark.createDataFrame(rows, "k bigint, v string, start_date timestamp_ntz, end_date timestamp_ntz")
    got = {r["check"]: (r.violations, r.passed) for r in scd2.validate_history(history, "k", ["v"]).collect()}
    assert got == {"one_open_version": (1, False), "no_overlap": (2, False), "positive_length": (1, False),
                   "consecutive_differ": (1, False)}
