"""Search in a shard reads only promising blocks, yet finds what a full scan finds."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from martsmith.llm import search


def test_shard_finds_the_best_documents_without_reading_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "VISITS", (1, 3))
    pick = random.Random(3)
    languages = [[f"{letter}{i}" for i in range(40)] for letter in "abcd"]
    rows = [(i, " ".join([own[0]] * 9 + pick.choices(own + ["shared"], k=pick.randint(1, 30)))) for i in range(200) for own in [pick.choice(languages)]]
    index = search.index_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).toPandas().map(np.asarray)
    assert len(index) == 1
    shard = search.Shard(next(index.itertuples()), 20.0)
    read, visited, held = [], 0, 0
    monkeypatch.setattr(search, "_runs", lambda start, length, runs=search._runs: read.append(length.sum()) or runs(start, length))
    for _, text in rows[:20]:
        terms = np.sort(search._count_terms(text)[0])
        weight = 1 + np.arange(len(terms)) / 7
        scores = np.zeros(len(rows))
        ends = np.cumsum(index["found"][0])
        for term, w in zip(terms, weight):
            at = np.searchsorted(shard.terms, term)
            own = slice(ends[at] - index["found"][0][at], ends[at])
            scores[shard.doc[own]] += w * shard.score[own]
        scores = scores.round(6)
        read.clear()
        _, ids, found = shard.search(np.zeros(len(terms), int), terms, weight, np.zeros(1), 5)
        least = np.sort(scores)[-5]
        assert dict(zip(ids, found)) == dict(zip(shard.ids[scores >= least], scores[scores >= least]))
        visited += sum(read[1:])
        held += sum(index["found"][0][np.searchsorted(shard.terms, terms)])
    assert visited < held


def test_odd_documents_are_searched(spark):
    schema = "doc_id long, text string, term string, weight int"
    rows = [(1, "red fox", "x", 1), (1, "blue fox", "x", 1), (2, None, None, None), (3, "", "", 0), (None, "fox", "x", 1), (4, "red " * 50000, "x", 1), (5, "owl", "x", 1)]
    found = search.search_documents(spark.createDataFrame(rows, schema), F.col("doc_id") < 4).collect()
    assert {(r["query_id"], r["rank"], r["doc_id"]) for r in found} == {(1, 1, 1), (1, 2, 1), (1, 3, 4)}
    nothing = spark.createDataFrame([], schema)
    assert search.search_documents(nothing, F.col("doc_id") < 4).collect() == []
    assert search.search_documents(spark.createDataFrame([(2, None, None, None)], schema), F.lit(True)).collect() == []


def test_a_task_reads_few_shards_of_the_index_at_once(spark):
    import pyarrow.parquet as pq

    from martsmith.session import local_path

    # Made-up documents of 400 different words each, enough for several shards.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(400)), lambda i: F.concat(F.lit("w"), (F.col("doc_id") * 7 + i).cast("string"))), " ")
    index = search.store_index(spark.range(3000).toDF("doc_id").coalesce(1).withColumn("text", text))
    files = [pq.ParquetFile(local_path(path)) for path in index.inputFiles()]
    shards = sum(f.metadata.num_rows for f in files)
    assert shards >= 4
    assert max(f.metadata.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 2
