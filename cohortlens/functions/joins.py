"""Joins that stay even when a few keys hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with over one in this many rows are joined by broadcast, so there are fewer of them than this.
HOT_SHARE = 1000


def join_by_size(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """Inner join of ``rows`` to ``lookup``, which has one row per key and in ``size`` how many rows the key has.

    ``size`` is not part of the result.  ``lookup`` is read several times and should be stored.
    """
    keys = list(keys)
    total = lookup.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * HOT_SHARE > total
    large, others = F.broadcast(lookup.where(hot).drop(size)), lookup.where(~hot).drop(size)
    return rows.join(large, keys).unionByName(rows.join(large, keys, "left_anti").join(others, keys))
