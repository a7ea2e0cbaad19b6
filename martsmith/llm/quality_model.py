"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of each text. Every
partition adds up its part of the normal equations, the sums give a ridge regression, and an
isotonic fit turns its scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.sampling import labelled_sample
from martsmith.session import reliable_checkpoint

STATISTICS = ("log_words", "word_length", "upper", "digits", "ends", "symbols", "marks", "same_as_last", "distinct",
              "repeated_lines", "line_words", "marked_words", "lone_marks", "entropy")
_BYTES = {name: np.frombuffer(chars, np.uint8) for name, chars in {
    "upper": bytes(range(65, 91)), "digits": b"0123456789", "ends": b".,;:?", "symbols": b"#*$%&|<>@^~_=+\\/{}[]",
    "marks": b"!\"'()-", "letters": bytes([*range(65, 91), *range(97, 123), *range(128, 256)])}.items()}
_MARKED = re.compile(r"\w[^\w\s.,;:?]{2,}(?=\s|$)")
#: Bins of scores for the isotonic fit.
BINS = 1000


def text_statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; zeros for null and texts without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), sum(map(len, words))
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    letters = max(1, counts[_BYTES["letters"]].sum())
    share = {name: counts[chars].sum() for name, chars in _BYTES.items()}
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    used = counts[counts > 0] / counts.sum()
    return [np.log(n), min(size / n, 30.0), share["upper"] / letters, share["digits"] / size, share["ends"] / n,
            share["symbols"] / n, share["marks"] / n, sum(map(str.__eq__, words[1:], words)) / n,
            len(set(words)) / n**0.8, 1 - len(set(lines)) / len(lines), np.log(n / len(lines)),
            len(_MARKED.findall(text)) / n, sum(len(w) == 1 and not w.isalnum() for w in words) / n,
            float(-(used * np.log2(used)).sum())]


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = ((statistics - self.mean) / self.scale).clip(-6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.c_[waves, np.ones(len(waves))]

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of a good text."""
        return np.interp(self.raw_scores(statistics), *self.curve).clip(0, 1)


def isotonic_curve(scores: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Never-falling share of good rows over rising scores, by pooling neighbours that fall."""
    pools: list[list[float]] = []  # first score, last score, good rows, rows
    for score, hits, n in zip(scores, good, rows):
        pools.append([score, score, hits, n])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, hits, n = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + hits, pools[-1][3] + n]
    at = np.array([x for p in pools for x in p[:2]])
    return at, np.repeat([p[2] / p[3] for p in pools], 2)


def _summed(parts: DataFrame) -> np.ndarray:
    """Adds up rows (i, values) of equal i; there are as many as features."""
    cells = parts.select("i", F.posexplode("values").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    found = np.zeros((max(c["i"] for c in cells) + 1, max(c["j"] for c in cells) + 1))
    for i, j, v in cells:
        found[i, j] = v
    return found


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 20_000, features: int = 128,
                        width: float = 4.0, ridge: float = 1e-5, seed: int = 11) -> QualityModel | None:
    """Fits the model to about ``per_label`` documents of each label (0 or 1) at most.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``. Other labels are
    left out. Gives None unless both labels occur. ``width`` is that of the kernel, in standard deviations.
    """

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    picked = labelled_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), "quality", "doc_id", per_label)
    rows = reliable_checkpoint(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                               .select(measure("text").alias("x"), F.col("quality").cast("double").alias("y")))
    moments = rows.select("y", F.posexplode("x").alias("j", "v")).groupBy("j").agg(
        F.avg("v"), F.stddev_pop("v"), F.countDistinct("y")).orderBy("j").collect()
    if not moments or moments[0][3] < 2:
        return None
    random = np.random.default_rng(seed)
    start = QualityModel(np.array([m[1] for m in moments]), np.array([m[2] or 1.0 for m in moments]),
                         random.normal(size=(len(STATISTICS), features)) / width, random.uniform(0, 2 * np.pi, features),
                         np.zeros(features + 1), (np.array([0.0, 1.0]), np.array([0.0, 1.0])))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2 * (features + 1), features + 2))
        for part in batches:
            if len(part):
                mapped, y = start.features(np.stack(part["x"])), part["y"].to_numpy()
                for label in (0, 1):
                    own = mapped[y == label]
                    total[label * (features + 1) :][: features + 1] += np.c_[own.T @ own, own.sum(0)]
        yield pd.DataFrame({"i": range(len(total)), "values": list(total)})

    bad, good = np.split(_summed(rows.mapInPandas(equations, "i int, values array<double>")), 2)
    # The last feature is constant, so the last cell of each part counts its rows; both labels weigh the same.
    bad, good = bad / bad[-1, -1], good / good[-1, -1]
    weights = np.linalg.solve((bad + good)[:, :-1] + ridge * np.eye(features + 1), good[:, -1])
    ridge_model = QualityModel(start.mean, start.scale, start.frequencies, start.phases, weights, start.curve)

    @F.pandas_udf("double")
    def raw(statistics: pd.Series) -> pd.Series:
        return pd.Series(ridge_model.raw_scores(np.stack(statistics)) if len(statistics) else [], dtype=float)

    binned = (rows.select(raw("x").alias("s"), "y").groupBy(F.round(F.col("s").cast("double") * BINS / 2).alias("bin"))
              .agg(F.avg("s").alias("s"), F.sum("y").alias("good"), F.count("*").alias("n")).orderBy("s").collect())
    curve = isotonic_curve(*(np.array([float(b[c]) for b in binned]) for c in ("s", "good", "n")))
    return QualityModel(start.mean, start.scale, start.frequencies, start.phases, weights, curve)


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the probability that the whole text is good, and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text whose statistics are all zero; without a model every
    score is 0.5. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for texts in batches:
            if known is None or not len(texts):
                yield pd.Series(np.full(len(texts), 0.5))
            else:
                yield pd.Series(known.scores(np.array([text_statistics(t) for t in texts])))

    return docs.withColumn("score", score(F.col(text_col))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
