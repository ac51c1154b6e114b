"""Exact top-k search by inner product with M-trees.

Vectors are dealt evenly over partitions, and each task builds an M-tree over
its share: pages of routing entries with a covering radius and the distance to
their parent, down to pages of vectors.  The inner product becomes a metric by
one more coordinate that brings every stored vector to the same length, so the
largest product is the smallest distance.  A query visits pages best-first and
uses the stored distances to skip entries without computing theirs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketmart.session import fresh_folder

PAGE = 512
TREE_ROWS = 16_384
QUERY_BLOCK = 50_000
# Relative room for rounding in distances; it decides only how much is visited, never a score.
SLACK = 1e-9


@dataclass
class Page:
    """Entries of one node: routing vectors with their child pages, or stored vectors (no children)."""

    rows: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: list[Page]


class MTree:
    """An M-tree over integer vectors; equal vectors share one entry."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        distinct, entry = np.unique(vectors[order], axis=0, return_inverse=True)
        by_entry = np.argsort(entry.reshape(-1), kind="stable")
        self._ids = ids[order][by_entry]
        self._first = np.searchsorted(entry.reshape(-1)[by_entry], np.arange(len(distinct) + 1))
        # Products are exact in doubles below 2**53, else in Python integers.
        largest = float(np.abs(vectors).max(initial=0))
        self._exact_below = 2.0**53 / max(1.0, largest * vectors.shape[1])
        self._vectors = distinct.astype(float)
        self._whole = distinct
        lengths = (self._vectors**2).sum(axis=1)
        self._square = float(lengths.max(initial=0))
        self._points = np.column_stack([self._vectors, np.sqrt(np.maximum(0, self._square - lengths))])
        rows = np.arange(len(distinct))
        self._root = self._page(rows, np.zeros(len(rows)))

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self._points[rows] - self._points[centre]) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, to_parent: np.ndarray) -> Page:
        if len(rows) <= PAGE:
            return Page(rows, to_parent, np.zeros(len(rows)), [])
        # Route by evenly spaced members; every member joins its nearest one.
        picks = np.linspace(0, len(rows) - 1, min(PAGE, -(-2 * len(rows) // PAGE))).astype(int)
        centres = rows[picks]
        squares = (self._points[centres] ** 2).sum(axis=1)
        nearest = np.concatenate(
            [(squares - 2 * self._points[part] @ self._points[centres].T).argmin(axis=1) for part in np.split(rows, range(4096, len(rows), 4096))]
        )
        nearest[picks] = np.arange(len(picks))
        radii, children = [], []
        for number, centre in enumerate(centres):
            members = rows[nearest == number]
            away = self._distances(members, centre)
            radii.append(away.max())
            children.append(self._page(members, away))
        return Page(centres, to_parent[picks], np.array(radii), children)

    def _products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if np.abs(query).max(initial=0) < self._exact_below:
            return self._vectors[rows] @ query.astype(float)
        return self._whole[rows].astype(object) @ query.astype(object)

    def search(self, query: np.ndarray, k: int, without: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, id)``, ties by smaller id, leaving out the id ``without``."""
        reach = float((query.astype(float) ** 2).sum()) + self._square
        best: list[tuple[int, int]] = []
        limit = np.inf
        queue: list[tuple[float, int, Page, float | None]] = [(0.0, 0, self._root, None)]
        pushed = 0
        while queue:
            bound, _, page, parent = heapq.heappop(queue)
            if bound > limit:
                break
            rows, radii, children = page.rows, page.radii, page.children
            if parent is not None and limit < np.inf:
                near = np.flatnonzero(np.abs(parent - page.to_parent) - radii <= limit)
                rows, radii = rows[near], radii[near]
                children = [children[i] for i in near] if children else children
            if not len(rows):
                continue
            products = self._products(rows, query)
            if children:
                distances = np.sqrt(np.maximum(0, reach - 2 * products.astype(float)))
                bounds = distances - radii
                for i in np.flatnonzero(bounds <= limit).tolist():
                    pushed += 1
                    heapq.heappush(queue, (bounds[i], pushed, children[i], distances[i]))
                continue
            if len(best) == k:
                good = products >= -best[-1][0]
                rows, products = rows[good], products[good]
            if len(rows) > k:
                good = products >= np.partition(products, len(rows) - k - 1)[len(rows) - k - 1]
                rows, products = rows[good], products[good]
            for row, product in zip(rows.tolist(), products.tolist()):
                # Of equal vectors only the smallest ids can be among the best.
                ids = self._ids[self._first[row] : min(self._first[row] + k + 1, self._first[row + 1])]
                best += [(-int(product), i) for i in ids.tolist() if i != without]
            best = sorted(best)[:k]
            if len(best) == k:
                worst = np.sqrt(max(0.0, reach + 2 * float(best[-1][0])))
                limit = worst + SLACK * np.sqrt(reach)
        return [(-score, i) for score, i in best]


def top_k_by_product(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` highest inner products.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers.  A
    row is never its own match (equal ``vec_id``); ties go to the smaller id,
    and a query with fewer than ``k`` candidates returns them all.  Rows whose
    id or vector is null, empty or holds nulls take no part, and vectors of another
    length than the query's are no candidates.  ``vec_id`` must be unique.  A
    score that a 64-bit integer cannot hold raises an error.

    Queries reach the tasks in blocks of bounded size, one pass over the
    vectors each.  With more than one block, each one's matches are stored before the next is loaded.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(usable)
    queries = queries.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(usable)
    trees = -(-vectors.count() // TREE_ROWS) or 1
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    dealt = vectors.repartition(trees, F.xxhash64("vec_id"))
    folder = fresh_folder(vectors.sparkSession, "nearest")
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        found = dealt.mapInPandas(_searcher(rows, k), "query_id long, vec_id long, score long")
        if blocks > 1:
            found.write.parquet(f"{folder}/{block}")
    if blocks > 1:
        found = vectors.sparkSession.read.parquet(*[f"{folder}/{block}" for block in range(blocks)])
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _searcher(queries: pd.DataFrame, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"vec_id": [], "vector": []}, dtype=object), *batches])
        wanted = queries.groupby(queries["vector"].map(len))
        for length, share in rows.groupby(rows["vector"].map(len)):
            if length not in wanted.groups:
                continue
            tree = MTree(share["vec_id"].to_numpy(dtype=np.int64), np.stack(share["vector"].to_list()))
            for query in wanted.get_group(length).itertuples():
                found = tree.search(np.asarray(query.vector), k, query.vec_id)
                yield pd.DataFrame([(query.vec_id, i, s) for s, i in found], columns=["query_id", "vec_id", "score"])

    return search


def scaled_floor(embedding: str, factor: int = 1024) -> Column:
    """The embedding as whole numbers ``floor(factor * x)``; null if a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * factor)))
