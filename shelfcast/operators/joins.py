"""Joins to dimension tables, broadcasting only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is shipped to every executor only when it holds at most this
# many rows; larger ones take a shuffle join.  Fixed-size lookups (calendar,
# warehouses, demographics, income bands) stay far below it, while tables that
# grow with the business (addresses, items) switch to a shuffle join at scale.
BROADCAST_MAX_ROWS = 200_000

# Size proofs by DataFrame; the frame is kept so that its id is not reused.
_checked: dict[int, tuple[DataFrame, bool]] = {}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Counts at most ``max_rows + 1`` rows of ``df`` to prove its size."""
    key = id(df)
    if key not in _checked or _checked[key][0] is not df:
        _checked[key] = (df, df.limit(max_rows + 1).count() <= max_rows)
    return _checked[key][1]


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_dim(fact: DataFrame, dim: DataFrame, on, how: str = "left",
             max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Fact-to-dimension join; broadcast when the dimension is proven small."""
    return fact.join(small(dim, max_rows), on, how)
