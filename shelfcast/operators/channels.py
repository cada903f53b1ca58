"""Sales channels as data.

Each channel is a raw table whose columns share a prefix.  Conforming strips
the prefix and stacks the channels with a ``channel`` label, so a new channel
needs only a new entry here.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Channel label -> (raw table, column prefix).
CHANNELS: dict[str, tuple[str, str]] = {
    "catalog": ("catalog_sales", "cs_"),
    "web": ("web_sales", "ws_"),
}

# Columns of a conformed sales line, without the channel prefix.
LINE_COLUMNS = (
    "order_number", "sold_date_sk", "ship_date_sk", "bill_customer_sk",
    "ship_customer_sk", "bill_cdemo_sk", "bill_hdemo_sk", "bill_addr_sk",
    "warehouse_sk", "item_sk", "quantity", "sales_price", "net_profit", "loaded_at",
)


def conform(df: DataFrame, channel: str, prefix: str,
            columns: Iterable[str] = LINE_COLUMNS) -> DataFrame:
    """One channel's lines with unprefixed names and a channel label."""
    return df.select(F.lit(channel).alias("channel"),
                     *[F.col(prefix + c).alias(c) for c in columns if c != "channel"])


def sales_lines(frames: Mapping[str, DataFrame],
                columns: Iterable[str] = LINE_COLUMNS) -> DataFrame:
    """``UNION ALL`` of all channels in conformed shape; repeats are kept.

    ``frames`` maps a channel label to its raw table.  Only ``columns`` are
    read, so the scans prune everything else.
    """
    columns = list(columns)
    out = None
    for channel, (_, prefix) in CHANNELS.items():
        part = conform(frames[channel], channel, prefix, columns)
        out = part if out is None else out.unionByName(part)
    return out


def channel_frames(t) -> dict[str, DataFrame]:
    """The channels' raw tables from a :class:`shelfcast.sources.tables.Tables`."""
    return {channel: t[table] for channel, (table, _) in CHANNELS.items()}


def eligible() -> Column:
    """A line counts in the facts when sold date, quantity and price are known.

    Zero and negative quantities stay; warehouse, customer and profit may be
    NULL.
    """
    return (F.col("sold_date_sk").isNotNull() & F.col("quantity").isNotNull()
            & F.col("sales_price").isNotNull())
