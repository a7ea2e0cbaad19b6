"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when their fingerprints differ in at most
``max_bits`` bits. Links are found by the generalised pigeonhole principle: the bits are dealt
into groups, correlated bits together, and each group gets its own threshold so that any two
linked fingerprints stay within the threshold of at least one group. Dynamic programming picks
the thresholds with the lowest estimated number of candidates and probes. Candidates are
compared in full, so neither a link is lost nor a wrong one made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.components import connected_components
from martsmith.session import reliable_checkpoint

BITS = 64
#: Comparing two fingerprints is this many times cheaper than sending a probe through a shuffle.
PROBE_COST = 50
#: Fingerprints that one bucket may hold in a task; larger ones are linked by ``_meeting_links``.
BUCKET_LIMIT = 32_768
_ONE = np.uint64(1)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as an unsigned 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    k = min(shingle, len(words)) - 1
    cuts = zip(starts[: len(words) - k].tolist(), ends[k:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in cuts], repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column, as the signed bigint with the same bits."""

    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    return simhash(text)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for rows in batches:
            values = rows["fp"].to_numpy(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"i": np.repeat(np.arange(BITS), BITS), "j": np.tile(np.arange(BITS), BITS),
                            "n": total.ravel()})

    together = np.zeros((BITS, BITS))
    for i, j, n in prints.mapInPandas(count, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n")).collect():
        together[i, j] = n
    return prints.count(), together


def plan_probes(n: int, together: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Groups of bits with the largest difference each has to be probed for.

    With thresholds t, any two fingerprints within ``max_bits`` are within t of some group if
    the t + 1 add up to ``max_bits + 1``; a group with t = -1 is not probed.
    """
    n = max(n, 1)
    one = np.diag(together) / n
    both = together / n
    only_i = one[:, None] - both
    neither = 1 - one[:, None] - one[None, :] + both
    differ = 2 * one * (1 - one)
    joint = 2 * (both * neither + only_i * only_i.T)
    spread = np.sqrt(np.clip(differ * (1 - differ), 1e-12, None))
    related = (joint - np.outer(differ, differ)) / np.outer(spread, spread)

    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, max_bits + 3):
        free, groups = set(range(BITS)), []
        for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
            group = [max(free, key=lambda b: (related[b, sorted(free)].sum(), -b))]
            free.discard(group[0])
            while len(group) < size:
                group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
                free.discard(group[-1])
            groups.append(sorted(group))
        # cheapest[u]: lowest cost, and thresholds, with u units of t + 1 given to the groups so far
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            chance = np.zeros(max_bits + 2)
            chance[0] = 1
            for b in group:
                chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
                chance[0] *= 1 - differ[b]
            probes = np.cumsum([comb(len(group), t) for t in range(max_bits + 1)])
            cost = [0.0] + [n * n / 2 * chance[: t + 1].sum() + PROBE_COST * n * probes[t] for t in range(max_bits + 1)]
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (before, chosen) in cheapest.items():
                for more in range(max_bits + 2 - used):
                    option = (before + cost[more], [*chosen, more - 1])
                    if used + more not in step or option[0] < step[used + more][0]:
                        step[used + more] = option
            cheapest = step
        total, thresholds = cheapest[max_bits + 1]
        if total < best[0]:
            best = (total, [(g, t) for g, t in zip(groups, thresholds) if t >= 0])
    return best[1]


def _masks(bits: list[int], most: int) -> np.ndarray:
    """All numbers with up to ``most`` of the given bits set, fewest first."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)],
                    np.uint64)


def _signatures(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """A row for each fingerprint and probed bucket; ``probe`` is false in its own bucket."""

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = rows["fp"].to_numpy(np.int64).view(np.uint64)
            for part, (bits, most) in enumerate(plan):
                own = values & np.uint64(sum(1 << b for b in bits))
                for k, mask in enumerate(_masks(bits, most)):
                    yield pd.DataFrame({"part": np.int8(part), "bucket": (own ^ mask).view(np.int64),
                                        "probe": k > 0, "fp": values.view(np.int64)})

    return prints.mapInPandas(emit, "part tinyint, bucket bigint, probe boolean, fp bigint")


def _bucket_links(key: np.ndarray, probe: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links inside whole buckets that lie one after another, own fingerprints first in each.

    Small buckets give all their links, large ones links that connect the same fingerprints.
    """
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[first, len(key)])
    end = np.repeat(first + size, size)
    left, right = [], []
    at = np.flatnonzero(~probe & (np.repeat(size, size) <= 64))
    for shift in range(1, 64):
        at = at[at + shift < end[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(fp[at] ^ fp[at + shift]) <= max_bits]
        left.append(fp[near])
        right.append(fp[near + shift])
    for a, n in zip(first[size > 64], size[size > 64]):
        free, todo = fp[a : a + n], []
        while len(free):
            if not todo:
                todo, free = [free[:1]], free[1:]
            for one in todo.pop():
                near = np.bitwise_count(free ^ one) <= max_bits
                if near.any():
                    left.append(np.full(near.sum(), one))
                    right.append(free[near])
                    todo.append(free[near])
                    free = free[~near]
    return left, right


def _links_by_bucket(signatures: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a bucket; a bucket must fit into memory."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            if rest is not None:
                rows = pd.concat([rest, rows], ignore_index=True)
            if not len(rows):
                continue
            before = (rows["part"] != rows["part"].iloc[-1]) | (rows["bucket"] != rows["bucket"].iloc[-1])
            whole = int(before.to_numpy().sum())
            rest = rows.iloc[whole:]
            yield from links(rows.iloc[:whole])
        if rest is not None:
            yield from links(rest)

    def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) > 1:
            parts, buckets = rows["part"].to_numpy(), rows["bucket"].to_numpy()
            number = np.cumsum(np.r_[0, (parts[1:] != parts[:-1]) | (buckets[1:] != buckets[:-1])])
            left, right = _bucket_links(number, rows["probe"].to_numpy(bool),
                                        rows["fp"].to_numpy(np.int64).view(np.uint64), max_bits)
            if left:
                yield pd.DataFrame({"a": np.concatenate(left).view(np.int64), "b": np.concatenate(right).view(np.int64)})

    dealt = signatures.repartition("part", "bucket").sortWithinPartitions("part", "bucket", "probe")
    return dealt.mapInPandas(compare, "a bigint, b bigint")


def _meeting_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect fingerprints within ``max_bits``, however many lie close together.

    Two such fingerprints have a number between them that is within ``max_bits // 2`` of one and
    within the rest of the other. Everything that meets at a number is linked to one fingerprint
    in its inner circle. A circle holds a fixed number of values, so no group grows with the input.
    """
    inner, outer = max_bits // 2, max_bits - max_bits // 2

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = _masks(list(range(BITS)), outer)
        near = np.bitwise_count(masks) <= inner
        for rows in batches:
            for part in np.array_split(rows["fp"].to_numpy(np.int64).view(np.uint64), len(rows) // 256 + 1):
                yield pd.DataFrame({"at": (part[:, None] ^ masks).ravel().view(np.int64),
                                    "near": np.tile(near, len(part)),
                                    "fp": np.repeat(part, len(masks)).view(np.int64)})

    met = (prints.mapInPandas(emit, "at bigint, near boolean, fp bigint").groupBy("at")
           .agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a"), F.collect_set("fp").alias("all")))
    return met.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = 3, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other."""
    n, together = _bit_statistics(prints)
    signatures = _signatures(prints, plan_probes(n, together, max_bits))
    large = reliable_checkpoint(signatures.groupBy("part", "bucket").count().where(F.col("count") > bucket_limit)
                                .select("part", "bucket"))
    if large.isEmpty():
        return _links_by_bucket(signatures, max_bits)
    small = signatures.join(large, ["part", "bucket"], "left_anti")
    crowded = signatures.join(large, ["part", "bucket"], "left_semi").select("fp").distinct()
    return _links_by_bucket(small, max_bits).unionByName(_meeting_links(crowded, max_bits))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_bits: int = 3, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """One row per document: its id, its fingerprint and the smallest id of its group.

    A group holds all documents that links reach, over any number of steps. Null and empty texts
    have fingerprint 0 and are linked like others. Repeated rows stay repeated; a group in which
    all ids are null has a null ``component_id``. Columns other than the id and text are ignored,
    so their names can't clash; an empty table gives an empty result.
    """
    prints = reliable_checkpoint(docs.select(
        F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle).alias("fp")))
    firsts = reliable_checkpoint(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(firsts.select("fp"), max_bits, bucket_limit))
    groups = (firsts.join(roots, firsts["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    lowest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(groups.join(lowest, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Documents without near duplicates: of each group the row with the smallest ``doc_id`` stays.

    Of rows that share this id one stays. Rows with a null id can't be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle=shingle, max_bits=max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    found = docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return found.unionByName(docs.where("doc_id is null"))
