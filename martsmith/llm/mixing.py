"""Mixing sources to target weights with a temperature.

A source's weight is its share of all words, raised to an exponent and normalised. An exponent of 1
keeps the shares, 0 makes all sources equal. The exponent is found by bisection. The weights are met by
repetition: a source is read whole as often as its budget of words allows, and the rest of the budget
is filled with whole blocks of documents in a shuffled order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.session import reliable_checkpoint

#: Blocks that each source is dealt into; a budget is met to within half a block of words.
BLOCKS = 1024
#: Parts of a source that may be joined in different tasks.
PARTS = 256


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _smallest(holds: Callable[[float], bool]) -> float:
    """Bisects [0, 1] for the smallest exponent for which ``holds`` is true, as it is above it; at most 1."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def temperature_exponent(words: np.ndarray, sources: np.ndarray, max_repeats: float | None = 2.0,
                         min_entropy: float | None = None) -> float:
    """The exponent for groups of ``sources`` equally large sources with ``words`` words each.

    ``min_entropy`` (0 to 1) asks for the largest exponent at which the weights' entropy reaches this
    part of its maximum. ``max_repeats`` asks for the smallest one at which no source is read
    more often, if the largest is read once; without ``min_entropy`` it alone decides. If the two
    exclude each other, the limit on repeats holds.
    """
    if not len(words):
        return 1.0

    def entropy(exponent: float) -> float:
        weight = words**exponent / (sources * words**exponent).sum()
        return -(sources * weight * np.log(weight)).sum() / max(np.log(sources.sum()), 1e-12)

    repeats = _smallest(lambda x: (words.max() / words.min()) ** (1 - x) <= max_repeats) if max_repeats else 0.0
    if min_entropy is None:
        return repeats
    return max(repeats, 1 - _smallest(lambda x: entropy(1 - x) >= min_entropy))


def _block_order(source: Column, row: Column, seed: int) -> Column:
    """A number that is the same for all rows of a block; sorted by it, a source's blocks are shuffled."""
    return F.xxhash64(F.lit(seed), source, F.pmod(row, F.lit(BLOCKS)))


def mix_plan(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None,
             total_words: int | None = None, seed: int = 7) -> DataFrame:
    """One row per source with words: ``source``, ``words``, ``weight``, ``budget``, ``passes``, ``last_block``.

    ``passes`` counts whole readings; blocks up to ``last_block`` in the shuffled order are read once
    more. Without ``total_words`` the mix is as small as it can be with every source read whole.
    """
    counted = docs.select("source", word_count(F.col("text")).alias("words"),
                          _block_order(F.col("source"), F.xxhash64("doc_id", "text"), seed).alias("block"))
    blocks = reliable_checkpoint(counted.groupBy("source", "block").agg(F.sum("words").alias("words")))
    shares = blocks.groupBy("source").agg(F.sum("words").alias("words")).where("words > 0")
    # At most 4,096 classes of sources of about the same size, however many sources there are.
    size = F.floor(F.log2("words") * 64)
    classes = shares.groupBy(size.alias("size")).agg(
        F.avg("words"), F.min("words"), F.max("words"), F.count("*")).collect()
    # The exact extremes weigh nothing, but limit the repeats and set the total, so that no source is cut short.
    words = np.array([float(c[i]) for i in (1, 2, 3) for c in classes])
    sources = np.array([float(c[4]) for c in classes] + [0.0] * 2 * len(classes))
    exponent = temperature_exponent(words, sources, max_repeats, min_entropy)
    norm = float((sources * words**exponent).sum())
    total = float(total_words) if total_words else float((words ** (1 - exponent)).max(initial=0.0) * norm)
    weight = F.pow("words", F.lit(exponent)) / F.lit(norm or 1.0)
    plan = (shares.withColumn("weight", weight).withColumn("budget", F.col("weight") * F.lit(total))
            # A source whose budget is its size up to rounding is read exactly once.
            .withColumn("passes", F.floor(F.col("budget") / F.col("words") + F.lit(1e-9)).cast("int")))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words") / 2
    rest = (blocks.withColumn("middle", before).alias("b")
            .join(plan.alias("p"), F.expr("b.source <=> p.source"))
            .where("b.middle <= p.budget - p.passes * p.words")
            .groupBy("p.source").agg(F.max("b.block").alias("last_block")))
    return plan.alias("p").join(rest.alias("r"), F.expr("p.source <=> r.source"), "left").select("p.*", "r.last_block")


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None,
                total_words: int | None = None, seed: int = 7) -> DataFrame:
    """``docs`` with each row as often as the mix reads it, and a column ``pass`` that counts from 1.

    Needs the columns ``doc_id``, ``source`` and ``text``; others are kept, but for one named
    ``pass``. Rows without a source are a source of their own. A source without any word has no
    weight; its rows stay once. Without ``total_words`` every row stays at least once.
    """
    # A source may hold most rows, so each is dealt into parts that are joined apart.
    part = F.pmod(F.xxhash64("d.doc_id", "d.text"), F.lit(PARTS))
    plan = mix_plan(docs, max_repeats, min_entropy, total_words, seed).select(
        F.col("source").alias("_source"), "passes", "last_block", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"))
    columns = [F.col(f"d.`{c}`") for c in docs.columns if c.lower() != "pass"]
    block = _block_order(F.col("d.source"), F.xxhash64("d.doc_id", "d.text"), seed)
    times = F.coalesce(F.col("p.passes") + F.when(block <= F.col("p.last_block"), 1).otherwise(0), F.lit(1))
    return (docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p._source") & (part == F.col("p._part")), "left")
            .select(*columns, times.alias("_times")).where("_times > 0")
            .select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "pass"],
                    F.explode(F.sequence(F.lit(1), "_times")).alias("pass")))
