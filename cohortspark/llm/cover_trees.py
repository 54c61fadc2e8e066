"""Exact top-k search by inner product, with cover trees over blocks of queries and of candidates.

A node covers its points within a radius, and its children do so within half of it. The best score
that any query below one node can reach with any candidate below another follows from the two
centres and radii; where it stays under the worst k-th score that these queries already have, the
pair of nodes is skipped. Where points lie so evenly that smaller balls group nothing, a node stays a leaf
and is compared as a whole.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import stored

_FOUND = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """Points below a node, given by their row numbers."""

    center: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def build_tree(vectors: np.ndarray, points: np.ndarray | None = None, leaf: int = 64) -> Node:
    """Cover tree over the rows of `vectors` (at least one)."""
    points = np.arange(len(vectors)) if points is None else points
    center = vectors[points[0]]
    distances = np.sqrt(((vectors[points] - center) ** 2).sum(1))
    node = Node(center, float(distances.max()), points)
    if len(points) <= leaf or node.radius == 0:
        return node
    groups, rest = [], points
    while len(rest):
        near = ((vectors[rest] - vectors[rest[0]]) ** 2).sum(1) <= (node.radius / 2) ** 2
        groups.append(rest[near])
        rest = rest[~near]
        if len(groups) >= 32 and len(points) - len(rest) < 4 * len(groups):
            return node
    node.children = [build_tree(vectors, g, leaf) for g in groups]
    return node


def _bound(a: Node, b: Node) -> float:
    near, far = np.sqrt(a.center @ a.center), np.sqrt(b.center @ b.center)
    exact = a.center @ b.center + a.radius * far + b.radius * near + a.radius * b.radius
    return float(exact) + 1e-9 * (near + a.radius) * (far + b.radius) + 1e-6


class Search:
    """The k best candidates so far of each query."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def compare(self, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Score the queries `own` with all given candidates; ties go to the smaller id."""
        scores = self.queries[own] @ vectors.T
        scores[self.query_ids[own][:, None] == ids] = -np.inf
        limit = self.scores[own, -1]
        if len(ids) > self.k:
            limit = np.maximum(limit, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= limit[:, None]) & (scores > -np.inf))
        rows = np.concatenate((row, np.repeat(np.arange(len(own)), self.k)))
        score = np.concatenate((scores[row, column], self.scores[own].ravel()))
        found = np.concatenate((ids[column], self.ids[own].ravel()))
        order = np.lexsort((found, -score, rows))
        rows = rows[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < self.k
        self.scores[own[rows[best]], place[best]] = score[order][best]
        self.ids[own[rows[best]], place[best]] = found[order][best]

    def run(self, queries: Node, candidates: Node, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Visit pairs of nodes from the most promising on; each stands for all pairs below it."""
        turn = count()
        waiting = [(-_bound(queries, candidates), next(turn), queries, candidates)]
        while waiting:
            bound, _, a, b = heapq.heappop(waiting)
            if -bound < self.scores[a.points, -1].min():
                continue
            if not a.children and not b.children:
                for at in range(0, len(b.points), 4096):
                    part = b.points[at : at + 4096]
                    self.compare(a.points, vectors[part], ids[part])
                continue
            split_a = a.children and (not b.children or a.radius > b.radius)
            for x in a.children if split_a else [a]:
                for y in [b] if split_a else b.children:
                    heapq.heappush(waiting, (-_bound(x, y), next(turn), x, y))


def _blocks(rows: DataFrame, size: int, most: int | None) -> DataFrame:
    """Pack (id, vector) rows of one length each into blocks. With `most`, of equal vectors only those with
    the smallest ids are packed: the others can't be among the best."""

    def few(batches):
        for batch in batches:
            keep, seen = [], {}
            order = np.argsort(batch.column("id").to_numpy(), kind="stable").tolist()
            vectors = batch.column("vector")
            for i in order:
                held = seen.setdefault(vectors[i].as_buffer().to_pybytes(), set())
                own = batch.column("id")[i].as_py()
                if own not in held and (most is None or len(held) < most):
                    held.add(own)
                    keep.append(i)
            yield batch.take(pa.array(keep, pa.int64()))

    def pack(batches):
        waiting: dict[int, list[tuple[int, bytes]]] = {}

        def block(own):
            return pa.RecordBatch.from_arrays(
                [pa.array([np.array([i for i, _ in own]).tobytes()], pa.binary()), pa.array([b"".join(v for _, v in own)], pa.binary())],
                names=["ids", "vectors"])

        for batch in few(batches):
            for i, v in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                own = waiting.setdefault(len(v), [])
                own.append((i, v))
                if len(own) == size:
                    yield block(waiting.pop(len(v)))
        yield from map(block, waiting.values())

    some = rows.mapInArrow(few, "id long, vector binary")
    parts = max(1, -(-rows.count() // size))
    return stored(some.repartition(parts, F.xxhash64("vector")).mapInArrow(pack, "ids binary, vectors binary"), "top-k", 4)


def top_k(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector: str = "embedding", k: int = 5,
          scale: int = 256, query_block: int = 1024, block: int = 16384) -> DataFrame:
    """The `k` candidates with the highest inner product for each row that `is_query` selects.

    Components count as floor(scale * x). Every row is a candidate for every query but itself; ties
    go to the smaller id. Returns query_id, rank from 1, vec_id and score. Vectors that are null, empty or
    hold a null or a non-finite component take no part, nor do rows with a null id; vectors of
    different lengths never meet, and repeats of an id with the same vector count once.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).where("id is not null and size(x) > 0")

    def whole(batches):
        for batch in batches:
            ids, kept = [], []
            for i, x, q in zip(batch.column("id").to_pylist(), batch.column("x"), batch.column("query").to_pylist(), strict=True):
                x = x.values
                if not x.null_count and np.isfinite(value := x.to_numpy()).all():
                    ids.append((i, q)), kept.append(np.floor(scale * value).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in ids], pa.int64()), pa.array(kept, pa.binary()), pa.array([q for _, q in ids], pa.bool_())],
                names=["id", "vector", "query"])

    ready = stored(rows.mapInArrow(whole, "id long, vector binary, query boolean"), "top-k")
    queries = _blocks(ready.where("query").select("id", "vector"), query_block, None)
    candidates = _blocks(ready.select("id", "vector"), block, k + 1)

    def search(batches):
        trees = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, raw, query_ids, wanted = (batch.column(c)[row].as_buffer().to_pybytes() for c in ("ids", "vectors", "q_ids", "q_vectors"))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                if len(raw) // len(ids) != len(wanted) // len(query_ids):
                    continue
                own, asked = np.frombuffer(raw).reshape(len(ids), -1), np.frombuffer(wanted).reshape(len(query_ids), -1)
                key = hash(raw)
                if key not in trees:
                    trees = {key: build_tree(own)}
                found = Search(asked, query_ids, k)
                found.run(build_tree(asked), trees[key], own, ids)
                got = found.scores > -np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, k)[got.ravel()]), pa.array(found.ids[got]), pa.array(found.scores[got].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    # The stated queries meet all candidates block by block.
    pairs = candidates.crossJoin(queries.select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")))
    best = pairs.mapInArrow(search, _FOUND).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
