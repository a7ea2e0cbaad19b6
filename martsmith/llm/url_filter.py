"""URL filters: many glob rules tested at once by a bit-parallel automaton.

A URL is brought to the form ``host/path``. All rules are packed into one row of machine words,
a bit for each literal character; a step of the Shift-And automaton moves every rule ahead by
one character of every URL of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOP = np.uint64(63)
_ONE = np.uint64(1)


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks a host with its subdomains, below a path such as ``/en/``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Hosts that sell pills or bets, link farms and advert trackers, wherever the name has a part of its own.
BLOCKED_GLOBS = ("*pills*/**", "*-bets*/**", "*casino*/**", "*spam*/**", "ads-*/**", "*.ads-*/**", "ads.*/**", "*.ads.*/**",
                 "*pills*", "*-bets*", "*casino*", "*spam*", "ads-*", "*.ads-*", "ads.*", "*.ads.*")


class GlobAutomaton:
    """Tests whole strings against globs: ``**`` is any text, ``*`` any text without a slash."""

    def __init__(self, globs: Sequence[str]):
        literals, self._last = [], []
        starts, any_start, host_start, any_stay, host_stay = [], [], [], [], []
        for glob in globs:
            data, at, stars = glob.encode(), len(literals), 0
            for byte in data:
                if byte == ord("*"):
                    stars += 1
                    continue
                if len(literals) == at:
                    starts.append(at)
                    (any_start if stars > 1 else host_start if stars else []).append(at)
                elif stars:
                    (any_stay if stars > 1 else host_stay).append(len(literals) - 1)
                literals.append(byte)
                stars = 0
            if len(literals) == at:
                raise ValueError(f"a glob needs a character other than *: {glob!r}")
            if stars:
                (any_stay if stars > 1 else host_stay).append(len(literals) - 1)
            self._last.append(len(literals) - 1)
        self._words = max(1, -(-len(literals) // 64))
        self._follow = ~self._mask(starts)
        self._first = self._mask(starts)
        by_byte = [[] for _ in range(256)]
        for bit, byte in enumerate(literals):
            by_byte[byte].append(bit)
        self._takes = np.array([self._mask(bits) for bits in by_byte])
        slash = ord("/")
        self._stays = np.tile(self._mask(any_stay + host_stay), (256, 1))
        self._stays[slash] = self._mask(any_stay)
        # A rule may begin after a leading star as long as the star can take every byte before.
        self._begin_any, self._begin_host = self._mask(any_start), self._mask(host_start)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self._words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= _ONE << np.uint64(bit % 64)
        return mask

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row for each text and a column for each glob: whether the glob fits the whole text."""
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-length, kind="stable")
        joined = np.frombuffer(b"".join(texts), np.uint8)
        offset = (np.cumsum(length) - length)[order]
        length = length[order]
        state = np.zeros((len(texts), self._words), np.uint64)
        before_slash = np.ones(len(texts), bool)
        live = len(texts)
        for step in range(int(length[0]) if len(texts) else 0):
            while length[live - 1] <= step:
                live -= 1
            byte = joined[offset[:live] + step]
            now = state[:live]
            moved = now << _ONE
            moved[:, 1:] |= now[:, :-1] >> _TOP
            moved &= self._follow
            if step == 0:
                moved |= self._first
            else:
                moved |= self._begin_any
                moved[before_slash[:live]] |= self._begin_host
            state[:live] = moved & self._takes[byte] | now & self._stays[byte]
            before_slash[:live] &= byte != ord("/")
        found = np.empty((len(texts), len(self._last)), bool)
        last = np.array(self._last)
        found[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64) & _ONE).astype(bool)
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both empty for null and for text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(pages: DataFrame, rules: Sequence[HostRule], blocked: Sequence[str] = BLOCKED_GLOBS,
               url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to pages.

    A host rule fits its host and all subdomains if the path starts with the rule's path. The
    longest rule decides, of equally long ones the first. Where none fits, ``rule`` is null and
    the URL is blocked if one of the ``blocked`` globs fits ``host/path``, else allowed; so null
    and malformed URLs are allowed. Columns of ``pages`` with the four names are replaced.
    """
    rules = sorted(rules, key=lambda r: -len(r.name))
    globs = [g for r in rules for g in (f"{r.host}{r.path}**", f"*.{r.host}{r.path}**")]
    names = np.array([r.name for r in rules] + [None], object)
    verdicts = np.array([r.verdict for r in rules], object)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton([*globs, *blocked])
        for urls in batches:
            parts = [split_url(u) for u in urls]
            found = automaton.matches([(host + path).encode() for host, path in parts])
            fits = found[:, : len(globs)].reshape(len(parts), len(rules), 2).any(2)
            rule = np.where(fits.any(1), fits.argmax(1) if rules else 0, len(rules))
            own = np.where(found[:, len(globs) :].any(1), "block", "allow").astype(object)
            yield pd.DataFrame({"host": [h for h, _ in parts], "path": [p for _, p in parts], "rule": names[rule],
                                "verdict": np.where(rule < len(rules), np.r_[verdicts, [""]][rule], own)})

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "_judged")]
    judged = pages.select(*[F.col(f"`{c}`") for c in kept], judge(F.col(url_col)).alias("_judged"))
    return judged.select(*[F.col(f"`{c}`") for c in kept], "_judged.*")
