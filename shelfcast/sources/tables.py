"""Access to the raw tables by name.

Tables live either as Parquet under one folder (``<folder>/<name>.parquet``,
a file or a directory of files) or in the session catalog.  Reads are lazy:
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source tables of the raw layer.
RAW_TABLES = (
    "catalog_sales", "web_sales", "inventory", "inventory_lines", "item",
    "customer_feed", "customer_address", "date_dim", "warehouse",
    "customer_demographics", "household_demographics", "income_band",
)


class Tables:
    """Lazy handles on the raw tables of one folder (or of the catalog)."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.folder is None:
                self._cache[name] = self.spark.table(name)
            else:
                self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
