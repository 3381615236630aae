"""Joining rows to a table of their own keys when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than one in HOT_KEYS of all rows, so there
#: are always fewer than HOT_KEYS hot ones.
HOT_KEYS = 1000


def attach(rows: DataFrame, found: DataFrame, key: str, count: str) -> DataFrame:
    """`rows` with the columns of `found`, which has one row for each non-null `key`.

    `count` names the column of `found` that says how many rows have the key.
    The few hot keys travel to the rows, which stay where they are; all other
    keys are joined by shuffle and are small.  Both tables are read twice, so
    pass stored ones.
    """
    total = found.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT_KEYS > total
    hot = F.broadcast(found.where(is_hot))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(found.where(~is_hot), key))
