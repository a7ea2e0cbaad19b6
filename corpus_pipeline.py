"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept, works on all of them, and returns documents
with the same columns; the last returns token ids. ``run`` stores every stage's result as Parquet in
the shared checkpoint folder, so that a lost executor never leads back to an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martsmith.llm import bpe, fertility, mixing, quality_model, simhash
from martsmith.llm.corpus_queries import table, vocabulary_file
from martsmith.session import reliable_checkpoint


def _with_own_names(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies a step to documents whose further columns have neutral names meanwhile, so that it can't replace any."""
    used = ("doc_id", "text", "lang", "source")
    neutral = docs.toDF(*[c if c in used else f"further_column_{i}" for i, c in enumerate(docs.columns)])
    return work(neutral).select(*neutral.columns).toDF(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or don't fit a public vocabulary.

    Null and empty texts are too short. Repeated rows are judged alike. Further columns stay as they are.
    """
    vocabulary = vocabulary_file("piece_bpe_32k.model")
    return _with_own_names(docs, lambda d: fertility.measure_quality(d, vocabulary).where("quality.kept"))


def apply_quality_model(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that a classifier, trained on the labelled ones, takes for bad.

    Null and empty texts get a score like any other. Repeated rows are judged alike. Further columns stay as they are.
    """
    model = quality_model.train_quality_model(docs.select("doc_id", "text"), table(spark, source_dir, "labels"))
    return _with_own_names(docs, lambda d: quality_model.score_quality(d, model).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    All null and empty texts are one group. Of repeated rows one stays, but all rows without an id do.
    Further columns stay as they are.
    """
    return _with_own_names(docs, simhash.keep_one_of_each_group)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats documents of small sources, up to twice, so that large sources weigh less.

    Null and empty texts weigh nothing but stay. Further columns stay as they are.
    """
    return _with_own_names(docs, mixing.mix_sources)


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with its id and source; null and empty texts have none."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), vocabulary_file("word_bpe_49k.json").decode()).drop("text")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_model),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` of a source folder."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, source_dir))
    return docs
