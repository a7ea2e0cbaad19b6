"""Bounded samples of labelled rows, the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, picked by a hash of their key.

    ``rows`` should be narrow, as it is read twice. Labels with fewer rows keep all of them. Rows with a
    null label are left out. There should be few labels, as one row for each goes to the driver.
    """
    shares = {r[0]: min(1.0, most / r[1]) for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    scale = 1 << 30
    limit = F.lit(0)
    for value, share in shares.items():
        limit = F.when(F.col(label) == F.lit(value), F.lit(int(share * scale))).otherwise(limit)
    return rows.where(F.col(label).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(scale)) < limit))
