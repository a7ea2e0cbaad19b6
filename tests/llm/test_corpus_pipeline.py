"""Each stage of the pipeline on whole documents with odd rows and columns that clash with results. Odd rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

CLASHING = ["quality", "score", "predicted", "pass", "fp", "kept_id", "n_words"]


@pytest.fixture(scope="module")
def docs(spark):
    given = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, "en", "a"), (-2, "", None, None), (-3, "one", "xx", "b"), (-3, "one", "xx", "b"), (None, "two", "en", "a")],
                                "doc_id long, text string, lang string, source string").withColumn("n_chars", F.lit(None).cast(given.schema["n_chars"].dataType))
    return given.unionByName(odd).withColumns({c: F.concat(F.lit(f"{c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("?"))) for c in CLASHING}).cache()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_a_stage_keeps_every_column(spark, docs, name):
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir("sf0.01"))
    assert kept.columns == docs.columns
    n = kept.count()
    assert n > 400 and (n < docs.count() or name == "source mix")
    for column in CLASHING:
        assert kept.where(F.col(column) != F.concat(F.lit(f"{column} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("?")))).count() == 0
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert ids <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    if name == "quality rules":
        assert not ids & {-1, -2, -3, None}
    if name == "near duplicates":
        assert kept.where("doc_id = -3").count() == 1 and len(ids & {-1, -2}) == 1 and None in ids
    if name == "source mix":
        assert len(ids) == docs.select("doc_id").distinct().count()


def test_the_last_stage_gives_token_ids(spark, docs):
    encoded = corpus_pipeline.encode_documents(spark, docs, data_dir("sf0.01"))
    assert encoded.columns == ["doc_id", "source", "token_ids"] and encoded.count() == docs.count()
    assert [len(r["token_ids"]) for r in encoded.where("doc_id in (-1, -2)").collect()] == [0, 0]
