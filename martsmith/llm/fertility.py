"""Quality rules on how well a public vocabulary fits a text.

Clean prose needs few tokens for its letters, hardly any byte-fallback tokens, and uses many
different tokens. Shouting, symbol noise and repetition break these habits. A band for each
language, or script where the language is unknown, says what is still accepted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class Band:
    """What a text may measure: characters per token, byte-fallback share, token entropy in bits."""

    min_chars: float
    min_entropy: float
    max_chars: float = 12.0
    max_bytes: float = 0.25


#: Bands for piece_bpe_32k. Languages come first, then the script of most letters.
BANDS: Mapping[str, Band] = {
    "en": Band(2.0, 6.65),
    "de": Band(2.14, 6.6),
    "fr": Band(1.78, 6.45),
    "es": Band(1.87, 6.5),
    "latin": Band(1.75, 6.4),
    "cyrillic": Band(1.2, 6.0),
    "greek": Band(0.7, 4.5, max_bytes=0.5),
    "other": Band(0.3, 4.0, max_bytes=0.95),
}
#: Few tokens measure low by chance: a text of n tokens is granted these, divided by the root of n.
GRANTED_CHARS, GRANTED_ENTROPY = 2.0, 12.0
_SCRIPTS = {"latin": re.compile(r"[A-Za-zÀ-ɏ]"), "cyrillic": re.compile(r"[Ѐ-ԯ]"),
            "greek": re.compile(r"[Ͱ-Ͽ]"), "other": re.compile(r"[԰-￿\U00010000-\U0010FFFF]")}


def script_of(text: str) -> str:
    """The script that most letters of a text belong to; latin for a text without letters."""
    if text.isascii():
        return "latin"
    counts = {name: len(found.findall(text)) for name, found in _SCRIPTS.items()}
    return max(counts, key=counts.get)


def text_counts(text: str, words: list[str]) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words inside repeated 3-word windows."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated: set[int] = set()
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated.update((i, i + 1, i + 2))
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))


class Fertility:
    """Measures texts with a sentencepiece vocabulary."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._is_byte = np.array([self._pieces.is_byte(i) or self._pieces.is_unknown(i)
                                  for i in range(self._pieces.get_piece_size())])

    def measure(self, words: list[str]) -> tuple[float, float, float]:
        """Characters per token, byte-fallback share and token entropy of a text's words; zeros without any."""
        ids = np.array(self._pieces.encode(" ".join(words), num_threads=1), np.int32)
        if not len(ids):
            return 0.0, 0.0, 0.0
        counts = np.bincount(ids)
        counts = counts[counts > 1]  # a token that occurs once adds nothing to the sum
        entropy = np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids)
        return sum(map(len, words)) / len(ids), float(self._is_byte[ids].mean()), float(entropy)


_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "chars_per_token double, byte_share double, token_entropy double, base_failed boolean, kept boolean")


def measure_quality(docs: DataFrame, model: bytes, bands: Mapping[str, Band] = BANDS, min_words: int = 50,
                    max_repeat_percent: int = 50, text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """Adds a struct column ``quality`` with counts, token measures and the verdict ``kept``.

    ``model`` is the content of a sentencepiece vocabulary file. ``base_failed`` is true for texts
    with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` percent of the words in
    repeated 3-word windows; these are never kept. The others are kept if their measures lie in the
    band of their language, else of their script. A null text counts as empty and is not kept; a
    null or unknown language leads to the script's band. A column named ``quality`` is replaced.
    """
    limits = {name: astuple(band) for name, band in bands.items()}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(_COLUMNS)
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        vocabulary = Fertility(shared.value)
        for texts, langs in batches:
            rows = []
            for text, lang in zip(texts, langs):
                text = text or ""
                words = _WORD.findall(text)
                counts = text_counts(text, words)
                chars, fallback, entropy = vocabulary.measure(words)
                low, least, high, most = limits[lang if lang in limits else script_of(text)]
                failed = counts[0] < min_words or 100 * counts[4] > max_repeat_percent * counts[0]
                chance = (chars / max(counts[1], 1)) ** 0.5  # one over the root of the number of tokens
                fits = (low <= chars + GRANTED_CHARS * chance and chars <= high and fallback <= most
                        and least <= entropy + GRANTED_ENTROPY * chance)
                rows.append((*counts, chars, fallback, entropy, failed, fits and not failed))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _COLUMNS.split(", ")])

    lang = F.col(lang_col) if lang_col else F.lit(None).cast("string")
    return docs.withColumn("quality", measure(F.col(text_col), lang))
