"""Draws documents that resemble a target collection, by importance resampling.

Runs of one to three words are hashed into buckets. A bucket's gain tells how much more frequent it is
in the target than in the documents; a document's weight is the sum of its gains, looked up in an
array. Weights with random noise of a Gumbel distribution added rank the documents as drawing without
replacement would. The lowest score drawn is found by a weighted median of the partitions' medians,
which rules out at least a quarter of the remaining scores each time, so only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators.keys import ordered_keys
from martsmith.session import reliable_checkpoint

BUCKETS = 10_000
#: Keeps digits, lower-cased letters and all bytes of non-ASCII characters; anything else parts words.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words, repeats included.

    The checksum of a run continues that of the run without its last word.
    """
    words = (text or "").encode().translate(_WORDS).split()
    runs = list(map(crc32, words))
    found, after = list(runs), [b" " + word for word in words]
    for extra in (1, 2):
        runs = list(map(crc32, after[extra:], runs))
        found += runs
    return len(words), np.array(found, np.uint32) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Features of all texts in each bucket; tasks add up their own first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for rows in batches:
            for text in rows["text"]:
                total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    found = np.zeros(BUCKETS, np.int64)
    counts = texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket int, n long")
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def gumbel_noise(key: str) -> int:
    """Noise in thousandths that depends on the key alone."""
    drawn = int(sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def _measure(text: Column, key: Column, gains: np.ndarray) -> Column:
    @F.pandas_udf("n_words long, n_features long, weight long, score long")
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, keys in batches:
            rows = []
            for one, name in zip(texts, keys):
                n_words, buckets = feature_buckets(one)
                weight = int(gains[buckets].sum())
                rows.append((n_words, len(buckets), weight, weight + gumbel_noise(name)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])

    return measure(text, key)


def kth_largest(values: DataFrame, k: int) -> int | None:
    """The k-th largest value of a table with one bigint column; None if it has fewer than ``k`` values.

    A round sends one row for each partition to the driver: how many of its values lie above or at the pivot,
    and the median and number of those left on both sides. The next pivot is the median of these medians,
    each weighted by the number of values it stands for. Nulls are ignored.
    """
    column = values.columns[0]
    values = values.where(F.col(column).isNotNull())

    def look(low: int | None, pivot: int | None, high: int | None) -> list:
        def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            left = [rows[column].to_numpy(np.int64) for rows in batches]
            own = np.concatenate(left) if left else np.zeros(0, np.int64)
            if low is not None:
                own = own[own > low]
            if high is not None:
                own = own[own < high]
            above, below = (own, own[:0]) if pivot is None else (own[own > pivot], own[own < pivot])
            middle = [int(np.partition(side, len(side) // 2)[len(side) // 2]) if len(side) else 0 for side in (above, below)]
            yield pd.DataFrame([(len(above), middle[0], len(below), middle[1], len(own) - len(above) - len(below))])

        return values.mapInPandas(summarise, "above long, above_median long, below long, below_median long, same long").collect()

    def weighted_median(medians: list[tuple[int, int]]) -> int:
        half, seen = sum(n for _, n in medians) / 2, 0
        for median, n in sorted(medians):
            seen += n
            if n and seen >= half:
                return median
        raise ValueError("no values are left")

    low, pivot, high = None, None, None
    found = look(low, pivot, high)
    if not 1 <= k <= sum(r["above"] for r in found):
        return None
    pivot = weighted_median([(r["above_median"], r["above"]) for r in found])
    while True:
        found = look(low, pivot, high)
        above, same = sum(r["above"] for r in found), sum(r["same"] for r in found)
        if k <= above:
            low, pivot = pivot, weighted_median([(r["above_median"], r["above"]) for r in found])
        elif k <= above + same:
            return pivot
        else:
            k -= above + same
            high, pivot = pivot, weighted_median([(r["below_median"], r["below"]) for r in found])


def resample_to_target(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight, score and rank of every document; those with a rank are drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words, those with the highest scores;
    ties go to the smaller id, and rows equal in both are drawn in any order. Null and empty texts
    have weight 0 and are never drawn. A null id comes last in ties; its noise is that of an empty id.
    An empty target is as if all buckets were equally frequent there. Other columns are ignored, so
    their names can't clash; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    scored = reliable_checkpoint(docs.select(F.col(id_col), _measure(F.col(text_col), key, gains).alias("m")).select(id_col, "m.*"))
    able = scored.where(F.col("n_words") >= least_words)
    drawn = percent * able.count() // 100
    cutoff = kth_largest(able.select("score"), drawn)
    wins = (F.col("n_words") >= least_words) & (F.col("score") >= F.lit(cutoff)) if cutoff is not None else F.lit(False)
    winners = ordered_keys(scored.where(wins), [F.col("score").desc(), F.col(id_col).asc_nulls_last()], "rank")
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return (winners.unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")))
            .select(id_col, "n_features", "weight", "score", "rank"))
