"""Shuffles into tasks whose size doesn't grow with the table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

#: A task groups among about so many rows; its hash map takes some 500 bytes for each, so it stays in memory.
ROWS_PER_TASK = 250_000


def spread_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """The rows partitioned by ``keys``, in as many tasks as ``rows``, the number of rows or a little more, need.

    A grouping by these keys, or by more, then needs no other shuffle. The session's own number of partitions
    serves small tables only, as for a large one its tasks would spill nearly every row to disk.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)), *keys)
