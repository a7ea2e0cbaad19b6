"""Importance resampling against a plain version. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from martsmith.llm import importance


def runs(text: str | None) -> tuple[int, list[int]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs: dict, target: list, percent: int) -> dict:
    source, wanted = (Counter(b for t in texts for b in runs(t)[1]) for texts in (docs.values(), target))
    all_source, all_wanted = source.total() + 10000, wanted.total() + 10000
    scored = {}
    for i, text in docs.items():
        n_words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in found)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scored[i] = (n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in docs if scored[i][0] >= 20), key=lambda i: (-scored[i][3], i))
    rank = {i: n + 1 for n, i in enumerate(able[: percent * len(able) // 100])}
    return {i: (*s[1:], rank.get(i)) for i, s in scored.items()}


@pytest.mark.parametrize("percent", [0, 5, 100])
def test_draw_equals_the_plain_version(spark, percent):
    pick = random.Random(7)
    vocabulary = ["The", "bridge", "über", "Straße", "ÉTÉ", "x1", "don't", "a_b", "İ", "中文", "so—so", "end.\n"]
    docs = {i: " ".join(pick.choices(vocabulary, k=pick.choice([0, 1, 2, 3, 19, 20, 21, 60]))) for i in range(600)}
    docs |= {1000: None, 1001: "", 1002: " .-! ", 1003: "word " * 50_000}
    target = ["the bridge über", None, "x1 x1 x1"]
    table = spark.createDataFrame([(i, t, 0.5, "x") for i, t in docs.items()], "doc_id long, text string, score double, rank string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample_to_target(table.repartition(7), wanted, percent=percent).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == plain_draw(docs, target, percent)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "w " * 30)] * 10 + [(None, "w " * 30)] * 10
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = importance.resample_to_target(table, table.limit(0), percent=25).collect()
    assert len(found) == 20
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert importance.resample_to_target(table.limit(0), table).count() == 0


def test_kth_largest_value(spark):
    pick = random.Random(8)
    values = [pick.choice([pick.randint(-(10**15), 10**15), pick.randint(0, 9)]) for _ in range(2000)]
    table = spark.createDataFrame([(v,) for v in [*values, None]], "v long").repartition(6, F.col("v") % 3)
    for k in (1, 2, 700, 1000, 1999, 2000):
        assert importance.kth_largest(table, k) == sorted(values, reverse=True)[k - 1]
    assert importance.kth_largest(table, 0) is None and importance.kth_largest(table, 2001) is None
