"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams that both contain, for n from 1 to 4
(a blended spectrum kernel of presence). The kernel is approximated from landmark texts (Nyström), and a
kernel ridge regression for each language against the rest is fitted on labelled texts. As the kernel
is an inner product of presence vectors, landmarks and ridge weights fold into one matrix; a
batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.sampling import labelled_sample

ORDERS = (1, 2, 3, 4)
SLOT_BITS = 14
SLOTS = 1 << SLOT_BITS
UNKNOWN = "und"
#: Parts of texts scored by one matrix product, and letters and spaces of a part at most.
BATCH, PART = 256, 8192


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _words(text: str | None) -> np.ndarray:
    """Code points of the lower-cased words of a text, with one space between them and on both sides."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    return np.where(letter, codes, 32)[letter | np.r_[True, letter[:-1]]].astype(np.uint64)


def presence(parts: Sequence[np.ndarray]) -> np.ndarray:
    """A row for each part of a text, given as ``_words``, that is true in the slots of the n-grams it has."""
    rows = np.zeros((len(parts), SLOTS), bool)
    for row, codes in zip(rows, parts):
        key = np.zeros(len(codes), np.uint64)
        for n in ORDERS:
            key = key[: max(0, len(codes) - n + 1)] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
            row[(key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)] = True
    return rows


def _unit(present: np.ndarray) -> np.ndarray:
    """Presence rows as vectors of length 1, whose inner products are the kernel."""
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, with a column of slot weights and an offset for each."""

    languages: tuple[str, ...]
    weights: np.ndarray
    offset: np.ndarray

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Ridge scores: near 1 for the language of a text, near 0 for the others.

        A long text gets the mean of its parts' scores, as the n-grams of all of it would crowd the slots.
        """
        total, many = np.zeros((len(texts), len(self.languages))), np.zeros((len(texts), 1))
        pieces = ((i, part) for i, text in enumerate(texts) for words in [_words(text)]
                  for part in np.array_split(words, -(-len(words) // PART)))
        while batch := list(islice(pieces, BATCH)):
            text_of = [i for i, _ in batch]
            np.add.at(total, text_of, _unit(presence([part for _, part in batch])) @ self.weights)
            np.add.at(many, text_of, 1)
        return total / many + self.offset


def fit_language_model(present: np.ndarray, languages: Sequence[str], landmarks: int = 256,
                       ridge: float = 1e-4) -> LanguageModel:
    """Fits the model to presence rows; the first rows of each language in turn are the landmarks."""
    names, target = np.unique(np.asarray(languages, object).astype(str), return_inverse=True)
    share = np.bincount(target)
    turn = np.zeros(len(target), int)
    for k in range(len(names)):
        turn[target == k] = np.arange(share[k])
    chosen = _unit(present[np.lexsort((target, turn))[:landmarks]]).astype(float)
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    kept = values > 1e-6 * values.max()
    project = chosen.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    gram, aims = np.zeros((kept.sum() + 1,) * 2), np.zeros((kept.sum() + 1, len(names)))
    for i in range(0, len(present), BATCH):
        mapped = _unit(present[i : i + BATCH]) @ project
        mapped = np.c_[mapped, np.ones(len(mapped))]
        part = target[i : i + BATCH]
        weighted = mapped.T / (len(names) * share[part])  # every language counts the same
        gram += weighted @ mapped
        aims += weighted @ np.eye(len(names))[part]
    solved = np.linalg.solve(gram + ridge * np.eye(len(gram)), aims)
    return LanguageModel(tuple(names), (project @ solved[:-1]).astype(np.float32), solved[-1])


def train_language_model(labelled: DataFrame, per_language: int = 1000, landmarks: int = 256) -> LanguageModel | None:
    """Fits a model to about ``per_language`` rows of each language at most, or gives None without any.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. Texts without a letter or language are left
    out. Executors read the texts whole and send 2 kB of presence bits for each.
    """

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.packbits(presence([_words(text)])[0]).tobytes() for text in texts], dtype=object)

    picked = labelled_sample(labelled.select("doc_id", "lang"), "lang", "doc_id", per_language)
    rows = (labelled.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")
            .where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
            .select("lang", packed("text").alias("bits")).orderBy(F.xxhash64("bits")).collect())
    if not rows:
        return None
    bits = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1)
    return fit_language_model(np.unpackbits(bits, axis=1).astype(bool), [r["lang"] for r in rows], landmarks)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) from the whole text of each row.

    Null texts, texts without a letter, and all texts if there is no model, are ``und`` with score 0.
    Of equal scores the first language in order of names wins. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            readable = np.fromiter(map(has_letter, texts), bool, len(texts)) & (known is not None)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if readable.any():
                found = known.scores(texts[readable].tolist())
                names[readable] = np.array(known.languages, object)[found.argmax(1)]
                scores[readable] = found.max(1).clip(0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score", "_found")]
    found = docs.select(*kept, identify(F.col(text_col)).alias("_found"))
    return found.select(*kept, "_found.*")
