"""Personal data against plain regular expressions. All people, numbers and addresses are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from martsmith.llm import personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text: str | None) -> list[tuple]:
    found = [(m.start(), k, m.end(), kind) for k, (kind, rule) in enumerate(RULES.items(), 1)
             for m in re.finditer(rule, text or "") if holds(kind, m.group())]
    return sorted(found)


def test_base_spans_equal_plain_rules_and_stay(spark):
    pick = random.Random(11)
    parts = ["a.b@x.org", "@", ".", "c_d@y", "1", "255", "256", "4111111111111111", "4111-1111 1111 1111", "+", "+1 (555) 555-0199",
             " ", " ", "-", "(", ")", "é", "😀", "\n", "10.0.0.7", "007", "word", "0" * 45 + "1", "5500005555555559", "--", "%"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(4000)]
    texts += [None, "", "a" * 10_000, "1." * 30_000, "x@" + "y." * 30_000 + "z", "1 " * 60_000, "+1" + " " * 50_000, "a@b.c_d@e.f"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, kind string, row int")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i]["base"]] == plain_spans(text), repr(text)
        assert set(map(tuple, found[i]["base"])) <= set(map(tuple, found[i]["spans"]))


def test_proposals_find_what_base_rules_run_together(spark):
    two = "4111111111111111 5500005555555559"
    call = "+1 (555) 555-0199 10.20.30.40"
    rows = [(1, f"pay {two} now"), (2, f"call {call} or"), (3, "Signed, Dr. Maria Lopez"), (4, "write to joe (at) mail.org today"),
            (5, "an order of 1234567812345678 pieces"), (6, 'token = "41111111111111119f"'), (7, "The House And Garden was quiet."), (7, "The House And Garden was quiet.")]
    rows += [(100 + i, f"mail me at user{i}@example.com or call +1 (555) 555-0{i:03d} with card 4111111111111111, version 1.{i}") for i in range(100)]
    found = {}
    for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r["doc_id"], []).append([rows_text[s["start"]:s["end"]] for rows_text in [dict(rows)[r["doc_id"]]] for s in r["spans"]])
    assert found[1] == [two.split(" ")]
    assert found[2] == [["+1 (555) 555-0199", "10.20.30.40"]]
    assert found[4] == [["joe (at) mail.org"]]
    assert found[5] == found[6] == [[]] and found[7] == [[], []]
    assert found[100] == [["user0@example.com", "+1 (555) 555-0000", "4111111111111111"]]


def test_reliability_is_learned_from_agreement():
    pick = random.Random(12)
    truth = {0: (0.95, 0.9), 1: (0.7, 0.75), 2: (0.6, 0.95)}
    patterns: dict[tuple[int, ...], int] = {}
    for _ in range(20_000):
        good = pick.random() < 0.3
        votes = tuple(int(pick.random() < found) if good else int(pick.random() >= spared) for found, spared in truth.values())
        patterns[votes] = patterns.get(votes, 0) + 1
    chance, right = personal_data.estimate_reliability(patterns, rounds=500)
    for k, (found, spared) in truth.items():
        assert right[k] == (pytest.approx(found, abs=0.05), pytest.approx(spared, abs=0.05))
    assert chance[1, 1, 1] > 0.95 and chance[0, 0, 0] < 0.05
    assert personal_data.estimate_reliability({}) == ({}, [])


def test_tables_without_matches(spark):
    docs = spark.createDataFrame([(None, "nothing here"), (None, None)], "doc_id long, text string")
    assert [(r["base"], r["spans"]) for r in personal_data.find_personal_data(docs).collect()] == [([], []), ([], [])]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
