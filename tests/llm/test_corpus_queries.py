"""The corpus queries over whole small tables: every row answered, counts as a plain version has them, nothing learned from held-out rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martsmith.llm import corpus_queries, language_id
from tests.conftest import data_dir

FOLDER = "sf0.001"


def part(key: int, parts: int) -> int:
    return zlib.crc32(str(key).encode()) % parts


@pytest.mark.parametrize(("query", "source", "key", "columns"), [
    (corpus_queries.document_groups, "documents", "doc_id", {"fingerprint", "component_id"}),
    (corpus_queries.page_verdicts, "pages", "page_id", {"host", "path", "rule", "verdict"}),
    (corpus_queries.page_texts, "pages", "page_id", {"url", "text", "n_chars"}),
    (corpus_queries.document_tokens, "documents", "doc_id", {"n_tokens", "ids_sha256", "decoded_sha256"}),
])
def test_every_row_is_answered_once(spark, query, source, key, columns):
    found = query(spark, data_dir(FOLDER))
    assert {key} | columns <= set(found.columns)
    given = spark.read.parquet(f"{data_dir(FOLDER)}/{source}.parquet")
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in given.select(key).collect())


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_the_plain_version(spark):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir(FOLDER)}/documents.parquet").collect()}
    found = corpus_queries.document_quality(spark, data_dir(FOLDER)).collect()
    assert len(found) == len(texts)
    for r in found:
        words, *_, repeated = counts = plain_counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (words < 50 or 100 * repeated > 50 * words) and not (r["base_failed"] and r["kept"])


def test_held_out_languages_teach_nothing(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir(FOLDER)}/documents.parquet")
    hidden = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs.withColumn("lang", F.when(hidden, "made up").otherwise(F.col("lang"))).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in corpus_queries.document_languages(spark, data_dir(FOLDER)).collect()}
    again = {r["doc_id"]: r for r in corpus_queries.document_languages(spark, str(tmp_path)).collect()}
    assert {i: r["held_out"] for i, r in found.items()} == {i: part(i, 4) == 2 for i in found}
    assert {i: r["lang_pred"] for i, r in found.items()} == {i: r["lang_pred"] for i, r in again.items()}
    assert all(abs(r["score"] - again[i]["score"]) < 1e-4 and 0 <= r["score"] <= 1 for i, r in found.items())


def test_held_out_labels_teach_nothing(spark, tmp_path):
    labels = spark.read.parquet(f"{data_dir(FOLDER)}/labels.parquet")
    hidden = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    labels.withColumn("quality", F.when(hidden, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(str(tmp_path / "labels.parquet"))
    spark.read.parquet(f"{data_dir(FOLDER)}/documents.parquet").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in corpus_queries.document_scores(spark, data_dir(FOLDER)).collect()}
    again = {r["doc_id"]: r for r in corpus_queries.document_scores(spark, str(tmp_path)).collect()}
    assert {i: r["held_out"] for i, r in found.items()} == {i: part(i, 3) == 1 for i in found}
    assert all(abs(r["score"] - again[i]["score"]) < 1e-4 and r["predicted"] == (r["score"] >= 0.5) for i, r in found.items())


def test_languages_of_very_long_texts_are_as_sure_as_of_shorter_ones(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang is not null and length(text) > 500")
    model = language_id.train_language_model(docs.where("doc_id % 2 = 0"))
    for lang in ("en", "de", "fr", "es"):
        texts = [r["text"] for r in docs.where((F.col("lang") == lang) & (F.col("doc_id") % 2 == 1)).select("text").collect()]
        column = model.languages.index(lang)
        joined = " ".join(texts)
        longest = (joined * (1 + 400_000 // len(joined)))[:400_000]
        short, long = (model.scores([text])[0] for text in (joined[:8000], longest))
        assert long.argmax() == column and abs(long[column] - short[column]) < 0.1
