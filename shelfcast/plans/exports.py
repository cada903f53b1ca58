"""Hands built tables to outside tools as ordered text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ordering import numbered, ordered
from shelfcast.plans import sales
from shelfcast.session import run_dir
from shelfcast.sources.tables import Tables

EXPORT_ORDER = ("warehouse_sk", "item_sk", "sold_date_sk")


def export_lines(table: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """line_no and line of every row of ``table``: its columns joined by commas, NULL as an empty field.

    Rows are ordered by ``order``, NULL last.  The columns are numbers, whose
    text holds no comma; decimals keep all their places.
    """
    rows = numbered(table, *[F.col(c).asc_nulls_last() for c in order], name="line_no")
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in table.columns]
    return rows.select("line_no", F.concat_ws(",", *fields).alias("line"))


def write_text_in_order(lines: DataFrame, path: str) -> None:
    """Writes the lines as text files that give them in order when read by name."""
    ordered(lines, "line_no").select("line").write.text(path, lineSep="\n")


def build_export_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = export_lines(sales.daily_sales(sales.lines_of(t), t.date_dim, keep_exact=True), EXPORT_ORDER)
    write_text_in_order(lines, run_dir(spark, "export-daily-sales"))
    return lines
