"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds over all vectors. Parts lie in metric trees built by the
anchors hierarchy: from the middle out, about the square root of the points become anchors, anchors
are merged upwards into ever larger balls and split downwards into smaller ones. A ball keeps
the number and sum of its points. Going down a tree, a ball inherits the entries that may still be
nearest to one of its points and strikes off those that can't; as soon as one is left, the ball is
counted for it as a whole. Components are whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martsmith.session import reliable_checkpoint

SCALE = 1024
#: Scaled components beyond this are set to it, so that squared distances fit into 64 bits.
LARGEST = 1 << 25
#: Vectors of one tree, and points below which a ball isn't split further.
BLOCK, LEAF = 4096, 48


class Ball(NamedTuple):
    """Points around a centre; ``rows`` are set in the smallest balls, ``halves`` in all others."""

    total: np.ndarray
    count: int
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    halves: tuple[Ball, Ball] | None


def _leaf(points: np.ndarray, rows: np.ndarray) -> Ball:
    own = points[rows]
    total = own.sum(0)
    centre = total / len(rows)
    return Ball(total, len(rows), centre, float(np.linalg.norm(own - centre, axis=1).max()), rows, None)


def _anchor_groups(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The rows by their nearest anchor; each new anchor is the point farthest from its own.

    A new anchor can only take points that are more than half the way between both anchors from
    their own, so the distances of all others are never computed.
    """
    own = points[rows].astype(np.float64)
    anchors = own[:1]
    owner, away = np.zeros(len(rows), np.int64), np.linalg.norm(own - anchors[0], axis=1)
    while len(anchors) < ceil(sqrt(len(rows))):
        new = own[away.argmax()]
        if not away.max():
            break
        between = np.linalg.norm(anchors - new, axis=1)
        asked = np.flatnonzero(away > between[owner] / 2)
        distance = np.linalg.norm(own[asked] - new, axis=1)
        taken = distance < away[asked]
        owner[asked[taken]], away[asked[taken]] = len(anchors), distance[taken]
        anchors = np.vstack([anchors, new])
    by_owner = np.argsort(owner, kind="stable")
    return [rows[group] for group in np.split(by_owner, np.flatnonzero(np.diff(owner[by_owner])) + 1)]


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """The metric tree of whole-number points."""
    rows = np.arange(len(points)) if rows is None else rows
    groups = _anchor_groups(points, rows) if len(rows) > LEAF else [rows]
    if len(groups) == 1:
        return _leaf(points, rows)
    balls = [build_tree(points, group) for group in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    size = np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):  # join the two balls that fit into the smallest one
        i, j = divmod(int(size.argmin()), len(balls))
        a, b = balls[i], balls[j]
        total, count = a.total + b.total, a.count + b.count
        centre = total / count
        radius = max(np.linalg.norm(centre - half.centre) + half.radius for half in (a, b))
        balls[i] = Ball(total, count, centre, float(radius), None, (a, b))
        centres[i], radii[i] = centre, radius
        size[j], size[:, j] = np.inf, np.inf
        size[i] = np.where(np.isinf(size[i]), np.inf, np.linalg.norm(centres - centre, axis=1) + radii + radius)
        size[:, i] = size[i]
    return balls[i]


def pack_tree(points: np.ndarray) -> bytes:
    """A tree and its points as bytes; balls follow each other as they are met going down."""
    order, start, end, other, radius, total = [], [], [], [], [], []
    todo, filled = [(build_tree(points), -1)], 0
    while todo:
        ball, parent = todo.pop()
        if parent >= 0:
            other[parent] = len(start)
        start.append(filled)
        end.append(filled + ball.count)
        other.append(0)
        radius.append(ball.radius)
        total.append(ball.total)
        if ball.halves:
            todo += [(ball.halves[1], len(start) - 1), (ball.halves[0], -1)]
        else:
            order.append(ball.rows)
            filled += ball.count
    order = np.concatenate(order)
    packed = io.BytesIO()
    np.savez(packed, order=order.astype(np.int32), points=points[order].astype(np.int32), radius=np.array(radius),
             total=np.array(total), balls=np.array([start, end, other], np.int32))
    return packed.getvalue()


class Codebook:
    """Entries of one part position; finds the nearest one of each point, the first of equally near ones."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.norms = (entries * entries).sum(1)
        self.apart = np.linalg.norm((entries[:, None] - entries).astype(np.float64), axis=2)
        # Of equal entries only the first can be nearest.
        self.first = np.sort(np.unique(entries, axis=0, return_index=True)[1])

    def assign(self, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each packed point, in the order of the rows, and each entry's sum and number of points."""
        tree = np.load(io.BytesIO(packed))
        points, total, radius = tree["points"], tree["total"], tree["radius"]
        start, end, other = tree["balls"].tolist()
        reach = max(int(np.abs(points).max()), int(np.abs(self.entries).max())) + 1
        # Doubles are exact, and fast, while all products stay below 2**53.
        exact = np.float64 if 4 * reach * reach * points.shape[1] < 1 << 52 else np.int64
        entries, slack = self.entries.astype(exact), 0.01 + 1e-11 * reach * reach * points.shape[1]
        nearest = np.empty(len(points), np.int64)
        sums, counts = np.zeros_like(self.entries), np.zeros(len(self.entries), np.int64)
        loose = []
        todo = [(0, self.first)]
        while todo:
            ball, near = todo.pop()
            own = slice(start[ball], end[ball])
            if len(near) > 1:
                centre = total[ball] / (end[ball] - start[ball])
                distance = self.norms[near] - 2 * (self.entries[near] @ centre)
                best = distance.argmin()
                near = near[distance - distance[best] <= 2 * radius[ball] * self.apart[near[best], near] + slack]
            if len(near) == 1:
                nearest[own] = near[0]
                sums[near[0]] += total[ball]
                counts[near[0]] += end[ball] - start[ball]
            elif other[ball]:
                todo += [(ball + 1, near), (other[ball], near)]
            else:
                nearest[own] = near[(self.norms[near] - 2 * (points[own].astype(exact) @ entries[near].T)).argmin(1)]
                loose.append(np.arange(own.start, own.stop))
        if loose:
            rows = np.concatenate(loose)
            rows = rows[np.argsort(nearest[rows], kind="stable")]
            entry, first = np.unique(nearest[rows], return_index=True)
            sums[entry] += np.add.reduceat(points[rows].astype(np.int64), first)
            counts[entry] += np.diff(np.r_[first, len(rows)])
        found = np.empty_like(nearest)
        found[tree["order"]] = nearest
        return found, sums, counts


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _first_vectors(kept: DataFrame, id_col: str, most: int) -> np.ndarray:
    """The scaled vectors of the smallest ids; of a repeated id the smallest vector counts."""
    ids = kept.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(id_col).limit(most).collect()
    if not ids:
        return np.zeros((0, 0), np.int64)
    found = (kept.where(F.col(id_col) <= F.lit(ids[-1][0])).groupBy(id_col).agg(F.min("_vector").alias("v"))
             .orderBy(id_col).collect())
    same = [r["v"] for r in found if len(r["v"]) == len(found[0]["v"])]
    return _whole(np.array(same))


def _plant_trees(kept: DataFrame, parts: int) -> DataFrame:
    """Stores the vectors in blocks: the other columns of their rows, and a tree for each part position."""
    rest = T.StructType([f for f in kept.schema if f.name != "_vector"])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                vectors = block.column("_vector")
                whole = _whole(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))
                others = block.drop_columns("_vector")
                rows = pa.ListArray.from_arrays(pa.array([0, len(vectors)], pa.int32()), others.to_struct_array())
                trees = pa.array([[pack_tree(part) for part in np.split(whole, parts, axis=1)]], pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([rows, trees], ["rows", "trees"])

    schema = T.StructType([T.StructField("rows", T.ArrayType(rest)), T.StructField("trees", T.ArrayType(T.BinaryType()))])
    return reliable_checkpoint(kept.mapInArrow(plant, schema))


def _improve(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One of Lloyd's rounds: entries become the rounded-down means of the parts nearest to them."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Codebook(book) for book in books]
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for block in batch.column("trees"):
                for finder, tree, total in zip(finders, block, sums):
                    _, points, counts = finder.assign(tree.as_py())
                    total += np.column_stack([points, counts])
        flat = np.concatenate([s.ravel() for s in sums])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["slot", "total"])

    totals = np.zeros(sum(b.size + len(b) for b in books), np.int64)
    for slot, total in trees.select("trees").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect():
        totals[slot] = total
    better, at = [], 0
    for book in books:
        own = totals[at : at + book.size + len(book)].reshape(len(book), -1)
        at += own.size
        better.append(np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), book))
    return better


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
                     entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks (one array of entries for each part position).

    ``code`` holds the entries' numbers, two hex digits each, and ``error`` the squared distance between a
    vector and its entries, with components scaled by 1024 and rounded down. Codebooks start as the
    parts of the ``entries`` vectors (256 at most) with the smallest ids. All other columns stay; those
    named ``code`` or ``error`` are replaced.

    Rows without a vector, or with a null or non-finite component, are left out. Repeated rows count each
    time; rows with a null id get codes but never start a codebook. Vectors whose length differs from that
    of the first one, or can't be cut into ``parts``, stay with a null code. An empty table gives no codes.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hex digits for each part, so a codebook holds 1 to 256 entries")
    rest = [F.col(f"`{c}`") for c in vectors.columns if c.lower() not in (vector_col.lower(), "code", "error")]
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & finite).select(*rest, F.col(vector_col).alias("_vector"))
    first = _first_vectors(kept, id_col, entries)
    length = first.shape[1]
    if not length or length % parts:
        return kept.select(*rest, F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")), []
    trees = _plant_trees(kept.where(F.size("_vector") == length), parts)
    books = np.split(first, parts, axis=1)
    for _ in range(rounds):
        books = _improve(trees, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Codebook(book) for book in books]
        for batch in batches:
            for rows, block in zip(batch.column("rows"), batch.column("trees")):
                codes, error = [], 0
                for finder, tree in zip(finders, block):
                    found = finder.assign(tree.as_py())[0]
                    packed = np.load(io.BytesIO(tree.as_py()))
                    away = np.empty((len(found), finder.entries.shape[1]), np.int64)
                    away[packed["order"]] = packed["points"]
                    away -= finder.entries[found]
                    codes.append(found.astype(np.uint8))
                    error = error + (away * away).sum(1)
                text = [code.tobytes().hex() for code in np.column_stack(codes)]
                others = pa.RecordBatch.from_struct_array(rows.values)
                yield pa.RecordBatch.from_arrays([*others.columns, pa.array(text), pa.array(error)],
                                                 [*others.schema.names, "code", "error"])

    schema = T.StructType([*(f for f in kept.schema if f.name != "_vector"),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    coded = trees.mapInArrow(encode, schema)
    odd = kept.where(F.size("_vector") != length).select(
        *rest, F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    return coded.unionByName(odd), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
