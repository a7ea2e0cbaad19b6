"""Exact BM25 search with inverted indexes and block-max WAND pruning.

Documents are indexed once, in shards: for each term the documents that hold it, and how often. Within a
shard, documents with the same most frequent word are neighbours, so that a block of them mostly holds one language.
A query visits only blocks in which the largest scores of the terms found there add up to at least its k-th best
score so far, the most promising blocks first; the postings of other blocks are never read.
Term weights and lengths are those of the whole collection, so the merged lists are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.session import reliable_checkpoint

K1, B = 1.2, 0.75
#: A shard is closed when it holds about so many postings. Neighbouring documents that share their largest scores.
POSTINGS, BLOCK = 1 << 18, 64
#: Blocks that a query visits before its k-th best score is taken anew.
VISITS = (4, 16)
#: Queries, and about how many of their terms, that are scored at once.
BATCH, BATCH_TERMS = 64, 8192
#: About how many terms of queries are sent to all tasks together; more take further rounds over the index.
ROUND_TERMS = 1 << 20
#: A task reads whole row groups at once, so each shard has its own, however many its partition holds.
_SMALL_GROUPS = {"parquet.block.size": str(1 << 16), "parquet.page.size.row.check.min": "1"}
_TERM = re.compile(r"\w+")


def _count_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a text, and how often each occurs."""
    found = Counter(_TERM.findall((text or "").lower()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found, repeat(0)), np.uint64, len(found))
    return hashes.view(np.int64), np.fromiter(found.values(), np.int32, len(found))


def _terms(text: Column) -> Column:
    """Hashes of the distinct words of a text."""

    @F.pandas_udf("array<bigint>")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _count_terms(text)[0])

    return distinct(text)


def index_documents(docs: DataFrame) -> DataFrame:
    """Inverted index of documents (``doc_id, text``), one row for each shard.

    ``ids`` and ``sizes`` list the documents and their words; ``terms`` and ``found`` the terms and how many documents
    hold each; ``doc`` and ``count`` have, term by term, the places of these documents and how often they hold it.
    """

    def index(part: pd.DataFrame) -> dict[str, np.ndarray]:
        first = [terms[counts.argmax()] if len(terms) else 0 for terms, counts in part["counted"]]
        part = part.iloc[np.lexsort((part["doc_id"], first))]
        terms, counts = (np.concatenate(column) for column in zip(*part["counted"]))
        doc = np.repeat(np.arange(len(part), dtype=np.int32), [len(t) for t, _ in part["counted"]])
        order = np.argsort(terms, kind="stable")
        distinct, found = np.unique(terms, return_counts=True)
        return {"ids": part["doc_id"].to_numpy(np.int64), "sizes": np.array([c.sum() for _, c in part["counted"]], np.int64),
                "terms": distinct, "found": found.astype(np.int32), "doc": doc[order], "count": counts[order]}

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            docs["counted"] = docs.pop("text").map(_count_terms)
            ends = np.cumsum([len(terms) for terms, _ in docs["counted"]])
            for _, part in docs.groupby(ends // POSTINGS):
                yield pd.DataFrame([index(part)])

    return docs.select("doc_id", "text").mapInPandas(
        build, "ids array<bigint>, sizes array<bigint>, terms array<bigint>, found array<int>, doc array<int>, count array<int>")


def store_index(docs: DataFrame) -> DataFrame:
    """The stored inverted index of documents, which is read one shard at a time."""
    return reliable_checkpoint(index_documents(docs), _SMALL_GROUPS)


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one run after another."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


class Shard:
    """A shard's postings with their scores, cut into blocks of documents with the largest score of each term."""

    def __init__(self, row, mean_size: float):
        self.ids, self.terms, self.doc = row.ids, row.terms, row.doc
        size = row.sizes[row.doc] / mean_size
        self.score = row.count * (K1 + 1) / (row.count + K1 * (1 - B + B * size))
        self.blocks = -(-len(self.ids) // BLOCK)
        cell = np.repeat(np.arange(len(self.terms)), row.found) * self.blocks + row.doc // BLOCK
        self.start = np.flatnonzero(np.diff(cell, prepend=-1))
        self.length = np.diff(self.start, append=len(cell))
        self.largest = np.maximum.reduceat(self.score, self.start) if len(cell) else self.score
        term, self.block = np.divmod(cell[self.start], self.blocks)
        self.spread = np.bincount(term, minlength=len(self.terms))
        self.first = np.cumsum(self.spread) - self.spread

    def search(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, least: np.ndarray, k: int) -> tuple:
        """Documents that may be among the best k: number of the query, document id, score.

        ``query``, ``term`` and ``weight`` list the terms of the queries, ``least`` has each query's k-th best score so far.
        """
        n, many = len(self.ids), len(least)
        at = np.searchsorted(self.terms, term).clip(max=len(self.terms) - 1)
        known = self.terms[at] == term
        query, at, weight = query[known], at[known], weight[known]
        entry = _runs(self.first[at], self.spread[at])
        query, weight = np.repeat(query, self.spread[at]), np.repeat(weight, self.spread[at])
        cell = query * self.blocks + self.block[entry]
        bound = np.bincount(cell, weight * self.largest[entry], many * self.blocks).astype(float).reshape(many, self.blocks)
        place = np.argsort(np.argsort(-bound, axis=1), axis=1)
        total = np.zeros(many * n)
        for begin, end in zip((0, *VISITS), (*VISITS, self.blocks)):
            pivot = (place >= begin) & (place < end) & (bound > 0) & (bound + 1e-6 >= least[:, None])
            if pivot.any():
                visited = np.flatnonzero(pivot.ravel()[cell])
                length = self.length[entry[visited]]
                posting = _runs(self.start[entry[visited]], length)
                total += np.bincount(np.repeat(query[visited], length) * n + self.doc[posting],
                                     np.repeat(weight[visited], length) * self.score[posting], many * n)
                if n > k:
                    least = np.maximum(least, np.partition(total.reshape(many, n), n - k, axis=1)[:, n - k].round(6))
        total = total.round(6).reshape(many, n)
        hits = np.nonzero((total > 0) & (total >= least[:, None]))
        return hits[0], self.ids[hits[1]], total[hits]


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple:
    """The k best documents of each query; of equal scores the smaller id is better."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    first = np.r_[True, query[1:] != query[:-1]] if len(query) else np.zeros(0, bool)
    rank = np.arange(len(query)) - np.maximum.accumulate(np.where(first, np.arange(len(query)), 0))
    return query[rank < k], doc[rank < k], score[rank < k]


def _batches(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts queries, given where the terms of each start, into batches of bounded size."""
    a = 0
    while a < len(starts) - 1:
        full = int(np.searchsorted(starts, starts[a] + BATCH_TERMS, "right")) - 1
        b = min(a + BATCH, max(full, a + 1), len(starts) - 1)
        yield a, b
        a = b


def _search_round(index: DataFrame, queries: DataFrame, mean_size: float, k: int) -> DataFrame:
    """The k best documents for each of some queries (``doc_id, term, weight``) in every task's shards."""
    asked = queries.toArrow()
    query, term, weight = (asked[name].to_numpy() for name in ("doc_id", "term", "weight"))
    order = np.lexsort((term, query))
    query, term, weight = query[order], term[order], weight[order]
    new = (np.diff(query, prepend=0) != 0) | (np.diff(term, prepend=0) != 0)
    new[:1] = True
    ids, lengths = np.unique(query[new], return_counts=True)
    shared = index.sparkSession.sparkContext.broadcast((ids, np.r_[0, np.cumsum(lengths)], term[new], weight[new]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, starts, term, weight = shared.value
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for shard in (Shard(row, mean_size) for rows in batches for row in rows.itertuples() if len(row.terms)):
            full = np.flatnonzero(np.bincount(found[0], minlength=len(ids)) == k)
            lowest = np.full(len(ids), np.inf)
            np.minimum.at(lowest, found[0], found[2])
            least = np.zeros(len(ids))
            least[full] = lowest[full]
            parts = [found]
            for a, b in _batches(starts):
                cells = slice(starts[a], starts[b])
                query = np.repeat(np.arange(b - a), np.diff(starts[a : b + 1]))
                hits = shard.search(query, term[cells], weight[cells], least[a:b], k)
                parts.append((hits[0] + a, *hits[1:]))
            found = _best(*map(np.concatenate, zip(*parts)), k)
        yield pd.DataFrame({"query_id": ids[found[0]], "doc_id": found[1], "score": found[2]})

    return index.mapInPandas(search, "query_id long, doc_id long, score double")


def search_documents(docs: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k documents with the best BM25 scores for each document chosen by ``is_query``.

    Returns ``query_id, rank, doc_id, score``. The whole text of a document is the query, each distinct
    word once; the document itself is searched like others. Scores are rounded to 6 places, of equal
    ones the smaller id comes first. Documents without a common word are no result, so null and empty
    texts have none. Rows that share an id are one query, with the words of all, but each is a result of its own.
    Rows with a null ``doc_id`` are left out; columns but ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.where("doc_id is not null")
    index = store_index(docs)
    n, words = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    held = index.select(F.inline(F.arrays_zip("terms", "found"))).groupBy(F.col("terms").alias("term")).agg(F.sum("found").alias("df"))
    asked = docs.where(is_query).select("doc_id", F.explode(_terms("text")).alias("term"))
    weight = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    queries = reliable_checkpoint(asked.join(held, "term").select("doc_id", "term", weight.alias("weight")))
    rounds = -(-queries.count() // ROUND_TERMS)
    dealt = F.pmod(F.xxhash64("doc_id"), F.lit(max(rounds, 1)))
    found = [_search_round(index, queries.where(dealt == r), words / n, k) for r in range(rounds)]
    if not found:
        return queries.select(F.col("doc_id").alias("query_id"), F.lit(0).alias("rank"), "doc_id", F.lit(0.0).alias("score")).limit(0)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
