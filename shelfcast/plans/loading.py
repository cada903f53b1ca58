"""Loading jobs: stock files into the raw inventory table, and point-in-time
copies of dimensions into the analytics layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import run_dir
from shelfcast.sources import inventory_files
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Tables

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """A stock load that could not complete; the run must not report success."""


def load_inventory(store: Store, lines: DataFrame, target: str = "inventory",
                   quarantine: str = "inventory_rejects") -> dict:
    """Truncates and reloads ``target`` with the loading lines and sets the
    rejected ones aside with their reason.  The counts are logged and kept in
    the table ``<target>_load_report``.

    Lines are judged once into a staged table, so good rows and rejects come
    from the same parse, and are counted while that table is written.
    Returns the loaded and rejected counts; any failure raises
    :class:`LoadError` after the old table was left intact.
    """
    try:
        parsed_name = f"_parsed_{target}"
        counts = Observation()
        store.overwrite(parsed_name, inventory_files.parse_lines(lines).observe(
            counts, F.count_if(F.col("reason").isNull()).alias("loaded"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected")))
        parsed = store.read(parsed_name)
        store.overwrite(target, inventory_files.loaded_rows(parsed))
        store.overwrite(quarantine, inventory_files.rejected_lines(parsed))
        counts = {name: counts.get.get(name, 0) for name in ("loaded", "rejected")}
        store.overwrite(f"{target}_load_report", store.spark.createDataFrame([counts], "loaded bigint, rejected bigint"))
    except Exception as exc:
        raise LoadError(f"stock load into {target} failed: {exc}") from exc
    log.info("stock load into %s: %d lines loaded, %d rejected", target, counts["loaded"], counts["rejected"])
    return counts


def snapshot_copy(store: Store, source: DataFrame, target: str) -> DataFrame:
    """An independent copy of ``source`` as it is now, kept in the store."""
    store.overwrite(target, source)
    return store.read(target)


def build_load_inventory(spark: SparkSession, folder: str) -> DataFrame:
    store = Store(spark, run_dir(spark, "load-inventory"))
    load_inventory(store, Tables(spark, folder).inventory_lines)
    return store.read("inventory").select(*inventory_files.INVENTORY_COLUMNS)


def build_snapshot_copy_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    store = Store(spark, run_dir(spark, "snapshot-dimensions"))
    item = snapshot_copy(store, t.item, "item_dim")
    snapshot_copy(store, t.warehouse, "warehouse_dim")
    snapshot_copy(store, t.date_dim, "date_dim")
    return item
