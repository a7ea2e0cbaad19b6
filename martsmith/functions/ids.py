"""Content-derived record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_record_id(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the values' text forms joined by ``sep`` (NULLs skipped).

    Hash the typed values: decimals print with their full scale (``2.5500``) and
    timestamps as ``yyyy-MM-dd HH:mm:ss``, so the id depends on the type, not on how
    the raw file spelled the number.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
