"""Joins of facts to dimensions where a single member can hold a whole source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_members(facts: DataFrame, members: DataFrame, key: str, is_fallback: Column) -> DataFrame:
    """Inner join of facts to a dimension by ``key``, without sending all facts of a fallback member to one task.

    Fallback members, such as the one for all unknown customers, are one for each source, so they are
    broadcast. Their facts then need no partner in the join of the other members, and take part in it
    under a number of their own that spreads them over all tasks. ``key`` must be unique in ``members``.
    """
    fallback = F.coalesce(is_fallback, F.lit(False))
    values = F.struct(*[c for c in members.columns if c != key])
    few = members.where(fallback).select(key, values.alias("_fallback"))
    # Computed from the key on both sides: a constant would be taken out of the join, and the spreading with it.
    usual = F.xxhash64(F.col(key).cast("string"))
    others = members.where(~fallback).select(key, usual.alias("_spread"), values.alias("_member"))
    known = facts.join(F.broadcast(few), key, "left").withColumn(
        "_spread", F.when(F.col("_fallback").isNull(), usual).otherwise(F.xxhash64(*facts.columns)))
    found = known.join(others, [key, "_spread"], "left").withColumn("_member", F.coalesce("_fallback", "_member"))
    return found.where(F.col("_member").isNotNull()).select(*facts.columns, "_member.*")
