"""The corpus operators applied to whole tables of a source folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm import (
    bpe, chat_format, fertility, html_text, importance, language_id, mixing, personal_data, quality_model, search,
    simhash, url_filter, vector_codes,
)
from martsmith.session import reliable_checkpoint

RULES = (
    url_filter.HostRule("com", "/", "allow"),
    url_filter.HostRule("example.com", "/en/", "block"),
    url_filter.HostRule("www.example.com", "/en/", "allow"),
    url_filter.HostRule("net", "/es/", "block"),
    url_filter.HostRule("net", "/fr/", "block"),
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A public vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _part(key: str, parts: int) -> F.Column:
    """A number from 0 that splits rows into parts by a checksum of their key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(table(spark, source_dir, "pages").select("page_id", "url"), RULES).drop("url")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, token measures and the rules' verdict for every document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return fertility.measure_quality(docs, vocabulary_file("piece_bpe_32k.model")).select("doc_id", "quality.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of the mix in all their repeats, with source and pass."""
    docs = table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "pass", mixing.word_count(F.col("text")).alias("n_words"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw a quarter of them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang", (_part("doc_id", 4) == 2).alias("held_out"))
    model = language_id.train_language_model(docs.where("not held_out"))
    return language_id.identify_languages(docs.drop("lang"), model).drop("text")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of a third of them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", (_part("doc_id", 3) == 1).alias("held_out"))
    labels = table(spark, source_dir, "labels").where(_part("doc_id", 3) != 1)
    return quality_model.score_quality(docs, quality_model.train_quality_model(docs, labels)).drop("text")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 100."""
    return search.search_documents(table(spark, source_dir, "documents"), F.col("doc_id") % 100 == 0)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted form."""
    return chat_format.conversation_digests(chat_format.format_reply_trees(chat_format.thread_turns(turns)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html").withColumn(
        "host", F.lower(F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1)))
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of every document."""
    vocabulary = vocabulary_file("word_bpe_49k.json").decode()
    return bpe.encoding_digests(table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary)


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte code and squared error of every vector, with the error of its label and the codebooks' digest."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label")
    codes, books = vector_codes.compress_vectors(vectors)
    codes = reliable_checkpoint(codes)
    by_label = reliable_checkpoint(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts; a twentieth of the longer ones is drawn and ranked."""
    return importance.resample_to_target(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: spans of each base kind counted, and all spans listed."""
    found = personal_data.find_personal_data(table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.BASE_PATTERNS), F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))
