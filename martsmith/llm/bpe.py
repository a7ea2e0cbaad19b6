"""Byte-pair encoding of texts by a traversal of the trie of their distinct words.

The last token of a word's encoding follows from the last tokens of its prefixes: a token may
end at a position if it and the last token before it stay apart when both are encoded together.
Distinct words, sorted, are the leaves of a trie in depth-first order, so the states of a shared
prefix are found once and stay on the stack for all words below it.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Encoded chunks of text that a task remembers before it starts anew.
CHUNKS_KEPT = 250_000
#: Words of lower-cased text in ASCII and the accented letters from U+00C0 to U+00FF, which need no library to split.
_PLAIN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\x00-\x20a-z0-9\x7fß-öø-ÿ]+")
_UNUSUAL = re.compile(r"[^\x21-\x7eÀ-ÖØ-öø-ÿ]|<\|")


class TrieEncoder:
    """Encodes and decodes like the ``tokenizers`` library does with the same vocabulary file.

    For files of a BPE model with a word-end suffix, whose normaliser and pre-tokeniser split
    texts at white space. Special tokens in a text are found as the library finds them.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(vocabulary)
        parsed = json.loads(vocabulary)
        model = parsed["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._end = model["end_of_word_suffix"] or ""
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        names = {i: name for name, i in [*self._ids.items(), *self._special.items()]}
        self._names = np.array([names.get(i) for i in range(max(names) + 1)], dtype=object)
        # Accented letters as the vocabulary spells them.
        self._spelled = {c: "".join(w for w, _ in self._library.pre_tokenizer.pre_tokenize_str(chr(c))) for c in range(0xDF, 0x100)}
        self._merges: dict[tuple[int, int], int] = {}
        # Of each merged token: its two halves and the rank of the merge that makes it.
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self._merges[self._ids[a], self._ids[b]] = rank
            self._halves.setdefault(self._ids[a + b], (self._ids[a], self._ids[b], rank))
        self._edges: tuple[dict, dict] = {}, {}
        self._apart: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._chunks: dict[bytes, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """Tokens that lie at one side of a token while it grows: token, rank of its merge, rank at which it is used up."""
        found = self._edges[side].get(token)
        if found is None:
            found, part, used = [], token, float("inf")
            while halves := self._halves.get(part):
                found.append((part, halves[2], used))
                part, used = halves[side], halves[2]
            found.append((part, -1, used))
            self._edges[side][token] = found
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two neighbouring tokens while both grow from their characters."""
        apart, rank_of, right_edge = True, self._merges.get, self._edge(right, 0)
        for a, made_a, used_a in self._edge(left, 1):
            for b, made_b, used_b in right_edge:
                rank = rank_of((a, b))
                if rank is not None and rank < used_a and rank <= used_b and made_a <= used_b and made_b < used_a:
                    apart = False
        self._apart[left, right] = apart
        return apart

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of distinct words, given in the vocabulary's own characters."""
        found: dict[str, list[int]] = {}
        token_of, apart, stay_apart = self._ids.get, self._apart, self._stay_apart
        before = ""
        last: list[int] = []  # for each prefix on the stack: the last token of its encoding,
        starts: list[int] = []  # and where that token starts
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(last), size - 1)
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared:], starts[shared:]
            before = word
            for end in range(shared + 1, size + 1):
                prefix = word[:end] if end < size else word + self._end
                for start in range(end - 1, -1, -1):
                    token = token_of(prefix[start:])
                    if token is not None:
                        if not start:
                            break
                        pair = last[start - 1], token
                        if apart[pair] if pair in apart else stay_apart(*pair):
                            break
                else:
                    raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")
                last.append(token)
                starts.append(start)
            ids, end = [], size
            while end:
                ids.append(last[end - 1])
                end = starts[end - 1]
            found[word] = ids[::-1]
            del last[size - 1 :], starts[size - 1 :]  # the end of a word is no prefix of another
        return found

    def _words_of(self, chunk: str) -> list[str | int]:
        """Words of a chunk without white space, and ids of special tokens in it."""
        if not _UNUSUAL.search(chunk):
            words = _PLAIN.findall(chunk.lower())
            return words if chunk.isascii() else [word.translate(self._spelled) for word in words]
        words: list[str | int] = []
        for part in self._specials.split(chunk):
            if part in self._special:
                words.append(self._special[part])
            elif part:
                split = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(part))
                words.extend(word for word, _ in split)
        return words

    def forget(self) -> None:
        """Frees what is remembered of earlier texts; what is known of pairs of tokens stays while it is small."""
        self._chunks.clear()
        self._words.clear()
        if len(self._apart) > CHUNKS_KEPT:
            self._apart.clear()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts, as unsigned 32-bit arrays."""
        if len(self._chunks) > CHUNKS_KEPT:
            self.forget()
        split = [text.encode().split() for text in texts]
        new = set().union(*split).difference(self._chunks)
        words = {chunk: self._words_of(chunk.decode()) for chunk in new}
        unknown = {w for found in words.values() for w in found if isinstance(w, str)}.difference(self._words)
        self._words.update((word, array("I", ids).tobytes()) for word, ids in self.encode_words(unknown).items())
        for chunk, found in words.items():
            self._chunks[chunk] = b"".join([self._words[w] if isinstance(w, str) else array("I", [w]).tobytes() for w in found])
        return [np.frombuffer(b"".join(map(self._chunks.__getitem__, chunks)), np.uint32) for chunks in split]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids as the library gives it for a file without a decoder: token names, parted by spaces."""
        return " ".join(self._names[ids].tolist())


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TrieEncoder:
    """One for all tasks of a worker."""
    return TrieEncoder(vocabulary)


def _slices(texts: pd.Series, most: int = 2_000_000) -> Iterator[list[str]]:
    """Runs of texts with about ``most`` characters, or one longer text; null is empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Adds ``token_ids`` (array of int) for the whole text of each row.

    ``vocabulary`` is the content of the vocabulary file. Null and empty texts have no tokens.
    A column named ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared.value)
        for texts in batches:
            for part in _slices(texts):
                yield pd.Series([ids.view(np.int32) for ids in encoder.encode(part)], dtype=object)
        encoder.forget()

    return docs.withColumn("token_ids", encode(F.col(text_col)))


def decode_tokens(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the text of an array of token ids; null and empty arrays give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared.value)
        for arrays in batches:
            yield pd.Series(["" if ids is None else encoder.decode(np.asarray(ids)) for ids in arrays], dtype=object)

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def encoding_digests(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Encodes and decodes every text and adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` in its place.

    The digests are those of the ids as little-endian unsigned 32-bit integers, and of the decoded text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for texts in batches:
            for part in _slices(texts):
                rows = [(len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest())
                        for ids in encoder.encode(part)]
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        encoder.forget()

    kept = [F.col(f"`{c}`") for c in docs.columns
            if c.lower() not in (text_col.lower(), "n_tokens", "ids_sha256", "decoded_sha256", "_digest")]
    return docs.select(*kept, digest(F.col(text_col)).alias("_digest")).select(*kept, "_digest.*")
