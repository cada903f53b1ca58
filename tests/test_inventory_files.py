"""Stock file lines: which load, which are rejected and why."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import loading
from shelfcast.sources import inventory_files as inv
from shelfcast.sources.store import Store


@pytest.mark.parametrize("line, reason, row", [
    ("inv_date_sk,inv_item_sk,inv_quantity_on_hand,inv_warehouse_sk", "not_integer", None),
    ("a,b,c,d", "not_integer", None),
    ("1,2,3,4", None, (1, 2, 3, 4)),
    ("1,2,,4", None, (1, 2, None, 4)),
    (",2,3,4", "required_empty", None),
    ("1,x,3,4", "not_integer", None),
    ("1,2,3", "field_count", None),
    ("1,2,3,4,5", "field_count", None),
    ("", "field_count", None),
    ("1,2,3,4\r", None, (1, 2, 3, 4)),
    ("1,2,3,4\r\r", "not_integer", None),
    ("1, 2,3,4", "not_integer", None),
    ('"1","2","3","4"', "not_integer", None),
    ("1,2,-5,4", None, (1, 2, -5, 4)),
    ("9223372036854775807,2,3,4", None, (9223372036854775807, 2, 3, 4)),
    ("9223372036854775808,2,3,4", "not_integer", None),
    ("1,2,3.5e2,4", "not_integer", None),
    ("1,2,+3,4", "not_integer", None),
    (",,x,", "required_empty", None),
])
def test_line_rules(spark, line, reason, row):
    df = spark.createDataFrame([("f.csv", 1, line)], "file_name string, line_no bigint, line string")
    parsed = inv.parse_lines(df).collect()[0]
    assert parsed["reason"] == reason
    if row is not None:
        assert tuple(parsed[c] for c in inv.FIELDS) == row


def test_loaded_plus_rejected_is_all(spark, odd):
    lines = spark.read.parquet(f"{odd}/inventory_lines.parquet")
    parsed = inv.parse_lines(lines)
    summary = inv.load_summary(parsed).collect()
    assert sum(r["lines"] for r in summary) == lines.count()
    for r in summary:
        assert r["loaded"] + r["rejected"] == r["lines"]
    assert inv.loaded_rows(parsed).count() + inv.rejected_lines(parsed).count() == lines.count()


def test_reads_stock_files_with_line_numbers(spark, scratch):
    path = f"{scratch}/stock"
    import os
    os.makedirs(path)
    with open(f"{path}/a.csv", "w") as fh:
        fh.write("inv_date_sk,inv_item_sk,inv_quantity_on_hand,inv_warehouse_sk\n1,2,3,4\n5,6,,7\n")
    lines = inv.read_stock_files(spark, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines][1:] == [(2, "1,2,3,4"), (3, "5,6,,7")]
    rows = inv.loaded_rows(inv.parse_lines(inv.read_stock_files(spark, path))).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 2, 3, 4), (5, 6, None, 7)]


def test_one_large_file_is_numbered_by_several_tasks(spark, scratch):
    path = Path(scratch) / "large"
    path.mkdir()
    text = [f"{n},{'9' * (n % 40)}" for n in range(20_000)]
    (path / "a.csv").write_text("\n".join(text) + "\n")
    (path / "b.csv").write_text("only\r\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    try:
        lines = inv.read_stock_files(spark, str(path))
        blocks = spark.read.text(str(path), lineSep="\n").select("_metadata.file_block_start").distinct().count()
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert blocks > 5
    assert got == {("b.csv", 1): "only\r"} | {("a.csv", n + 1): line for n, line in enumerate(text)}


def test_load_counts_lines_while_they_are_written(spark, scratch):
    store = Store(spark, scratch)
    lines = spark.createDataFrame([("f", 1, "head"), ("f", 2, "1,2,3,4"), ("f", 3, "1,2,,4")],
                                  "file_name string, line_no bigint, line string")
    for some, counts in ((lines, {"loaded": 2, "rejected": 1}), (lines.limit(0), {"loaded": 0, "rejected": 0})):
        assert loading.load_inventory(store, some) == counts
        assert store.read("inventory_load_report").first().asDict() == counts
        assert store.read("inventory").count() == counts["loaded"]
        assert store.read("inventory_rejects").count() == counts["rejected"]
    with pytest.raises(loading.LoadError):
        loading.load_inventory(store, lines.withColumn("line", F.raise_error(F.lit("made up for the test")).cast("string")))
    assert store.read("inventory").count() == 0
