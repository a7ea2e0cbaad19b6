"""Gap-free surrogate keys in a global order, computed without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task.
The functions here number rows in parallel and add per-bucket offsets that come
from a table whose size is bounded by construction (one row per partition or per
hash bucket), so only that small table is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.session import reliable_checkpoint


def _offsets(counts: DataFrame, order: Sequence[str], count_col: str) -> DataFrame:
    """Running total of earlier buckets' sizes. ``counts`` is small and bounded."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum(count_col).over(w), F.lit(0)))


def ordered_keys(df: DataFrame, order: Sequence[Column], key_col: str) -> DataFrame:
    """Number all rows 1..N by ``order`` (range-partitioned sort, then partition offsets).

    The sorted rows are checkpointed so that partition boundaries and in-partition
    positions are fixed before the offsets are computed; the offsets table has one
    row per partition. Rows equal in ``order`` get consecutive keys in any order.
    """
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    sorted_rows = reliable_checkpoint(sorted_rows)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = _offsets(counts, ["_part"], "_n").select("_part", "_first", "_offset")
    keyed = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        key_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    )
    return keyed.drop("_part", "_pos", "_first", "_offset")


def hashed_keys(
    df: DataFrame, group_col: str, hash_col: str, key_col: str, prefix_len: int = 4
) -> DataFrame:
    """Number rows 1..N ordered by ``group_col`` then a lower-case hex hash ``hash_col``.

    The first ``prefix_len`` hex digits of the hash split each group into at most
    ``16 ** prefix_len`` evenly filled, order-preserving buckets. Rows are numbered
    within a bucket by a window partitioned on the bucket, and each bucket's offset
    comes from a count table of at most ``groups * 16 ** prefix_len`` rows. No
    sampling is involved, so a recomputed task yields the same keys.
    """
    bucketed = df.withColumn("_bucket", F.substring(F.col(hash_col), 1, prefix_len))
    counts = bucketed.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, [group_col, "_bucket"], "_n").select(group_col, "_bucket", "_offset")
    within = Window.partitionBy(group_col, "_bucket").orderBy(hash_col)
    keyed = (
        bucketed.join(F.broadcast(offsets), [group_col, "_bucket"])
        .withColumn(key_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
    )
    return keyed.drop("_bucket", "_offset")


def ranked_within(
    df: DataFrame, group_col: str, order: Sequence[Column], rank_col: str, size_col: str | None = None
) -> DataFrame:
    """Position 1..n of each row within ``group_col`` by ``order``, computed in parallel.

    Rows are numbered globally by (group, order), then each group's first key is
    subtracted. Group sizes come from a grouped count (one row per group).
    Optionally adds the group size as ``size_col`` for tiling.
    """
    keyed = ordered_keys(df, [F.col(group_col).asc_nulls_first(), *order], "_global")
    stats = keyed.groupBy(group_col).agg(F.min("_global").alias("_start"), F.count(F.lit(1)).alias("_size"))
    out = keyed.join(F.broadcast(stats), [group_col], "inner").withColumn(
        rank_col, (F.col("_global") - F.col("_start") + 1).cast("long")
    )
    if size_col:
        out = out.withColumn(size_col, F.col("_size").cast("long"))
    return out.drop("_global", "_start", "_size")


def mark_first(df: DataFrame, take: Callable[[int], int], bucket: Column, order: Sequence[Column], flag_col: str) -> DataFrame:
    """Add whether a row is among the first ``take(n)`` of all ``n`` rows by ``order``.

    ``bucket`` is a number that never falls along ``order`` and has a bounded range, such as the
    day of rows ordered by date; one count for each goes to the driver. Rows of earlier buckets than
    the one with the cut are in and rows of later ones out, so only that bucket is sorted. The
    input is computed once and stored. A null bucket comes first.
    """
    stored = reliable_checkpoint(df.withColumn("_bucket", F.coalesce(bucket.cast("long"), F.lit(-(1 << 63)))))
    sizes = sorted(map(tuple, stored.groupBy("_bucket").count().collect()))
    left = take(sum(size for _, size in sizes))
    for cut, size in sizes:
        if size > left:
            break
        left -= size
    else:
        return stored.withColumn(flag_col, F.lit(True)).drop("_bucket")
    clear = stored.where(F.col("_bucket") != cut).withColumn(flag_col, F.col("_bucket") < cut)
    split = ordered_keys(stored.where(F.col("_bucket") == cut), order, "_place").withColumn(flag_col, F.col("_place") <= left)
    return clear.unionByName(split.drop("_place")).drop("_bucket")
