"""Nearest vectors by largest inner product, found by counting collisions of projections.

All vectors are projected onto many random directions, and each direction keeps its values
sorted. A query opens a window around its own projection in every direction. The windows
widen together; a vector that lies in enough of them is verified by its true inner product.
Once ``k`` vectors are verified, the windows take the width that belongs to the distance of
the worst of them, which no better vector exceeds, and the search ends.

Windows miss a vector now and then. So an exact check follows: every vector whose product could
reach that of the worst found is verified too. What is returned are the true nearest.

Vectors meet queries in blocks of both, so each task holds a bounded number of either. The
work is queries times rows in the worst case: evenly scattered vectors leave wide windows.
There is no limit on how many vectors are verified.

Vectors that are NULL, empty, zero, or hold NULL or non-finite entries take no part; nor do
rows without id. Vectors are compared with those of their own length only. Rows that share
an id count as one, with the best of their products.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from memberpulse.llm.whitening import usable

#: Directions, half a window's width per unit of distance, and chance to miss a vector at the distance searched.
DIRECTIONS = 64
REACH = 1.0
MISSED = 0.03
#: Distances searched one after the other, between vectors of length 1. The last windows hold everything.
#: Unrelated vectors lie about 1.4 apart, so steps are short where their number begins to soar.
DISTANCES = np.array([0.1, 0.2, 0.4, 0.6, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4, 1.6, 1.8, 2, np.inf])
#: Rows and queries that one task compares.
ROWS_IN_BLOCK = 32_768
QUERIES_IN_BLOCK = 1_024
#: Queries whose rough products with a block of rows are held at once.
QUERIES_CHECKED = 64


def least_collisions() -> int:
    """In how many windows a vector at the searched distance lies, but for a share ``MISSED`` of cases."""
    edges = np.linspace(-REACH, REACH, 20_001)
    inside = np.trapezoid(np.exp(-(edges**2) / 2), edges) / np.sqrt(2 * np.pi)
    missed = 0.0
    for count in range(DIRECTIONS + 1):
        missed += comb(DIRECTIONS, count) * inside**count * (1 - inside) ** (DIRECTIONS - count)
        if missed > MISSED:
            return count
    return DIRECTIONS


class CollisionIndex:
    """Sorted projections of a block of vectors.

    Vectors get one more entry that gives them equal lengths, and queries are scaled to that
    length. The nearest vector is then the one with the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.rounded = (vectors / self.longest).astype(np.float32)
        # How far products of rounded vectors may be off, for queries of length 1.
        self.slack = (vectors.shape[1] + 4) * (2.0**-23 * lengths / self.longest + 1e-44)
        last = np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
        values = np.column_stack([vectors / self.longest, last]) @ self.directions
        self.order = np.ascontiguousarray(values.argsort(axis=0).T)
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        self.needed = least_collisions()

    def _windows(self, centre: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """First and last place of the window of every direction (second axis) for each distance (first)."""
        halves = np.concatenate([-distances, distances]) * REACH
        edges = [v.searchsorted(c + halves) for v, c in zip(self.values, centre, strict=True)]
        return np.array(edges).T.reshape(2, len(distances), -1).swapaxes(0, 1)

    def _likeliest(self, places: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
        """Those of ``places`` that can be among the best ``k``, by products that may be off in the last digits."""
        if len(places) <= k:
            return places
        products = self.rounded[places] @ (query / np.linalg.norm(query)).astype(np.float32)
        return places[products >= np.partition(products, -k)[-k] - 1e-4]

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and inner products of the best ``k`` vectors whose id isn't ``own``, best first."""
        length = np.linalg.norm(query)
        centre = (query / length) @ self.directions[:-1]
        low = high = self._windows(centre, np.zeros(1))[0, 0]
        counts = np.zeros(len(self.ids), np.int64)
        verified = self.ids == own
        places, products = np.zeros(0, np.int64), np.zeros(0)
        steps = list(zip(DISTANCES, self._windows(centre, DISTANCES), strict=True))
        for step, (distance, (wider_low, wider_high)) in enumerate(steps):
            edges = zip(self.order, *(e.tolist() for e in (wider_low, low, high, wider_high)), strict=True)
            new = [part for order, a, b, c, d in edges for part in (order[a:b], order[c:d])]
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            low, high = wider_low, wider_high
            met = np.flatnonzero((counts >= self.needed) & ~verified)
            if len(met):
                verified[met] = True
                met = self._likeliest(met, query, k)
                places = np.append(places, met)
                products = np.append(products, (self.vectors[met] * query).sum(axis=1))
                best = np.lexsort((self.ids[places], -products))[:k]
                places, products = places[best], products[best]
            if len(places) == k:
                worst = np.sqrt(max(0.0, 2 - 2 * products[-1] / (length * self.longest)))
                if worst <= distance:
                    break
                if step + 1 < len(steps) and worst < steps[step + 1][0]:
                    steps[step + 1] = (worst, self._windows(centre, np.array([worst]))[0])
        return places, products

    def rough_products(self, queries: np.ndarray) -> np.ndarray:
        """Products of all vectors, in shares of the longest, with ``queries`` (first axis) scaled to length 1."""
        return (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32) @ self.rounded.T

    def completed(
        self, query: np.ndarray, own: int, found: np.ndarray, rough: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Places and inner products of the true best ``k``, given the products ``found`` by the search.

        Rows that share an id take one place; if that leaves too few, all vectors are verified.
        """
        reached = found[-1] / (np.linalg.norm(query) * self.longest) if len(found) == k else -np.inf
        for bound in (reached, -np.inf):
            places = np.flatnonzero((rough + self.slack >= bound) & (self.ids != own))
            products = (self.vectors[places] * query).sum(axis=1)
            best = np.lexsort((self.ids[places], -products))
            best = best[np.sort(np.unique(self.ids[places][best], return_index=True)[1])[:k]]
            if len(best) == k:
                break
        return places[best], products[best]


def _block_search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(rows):
            index = CollisionIndex(*_block(rows))
            asked, owners = _block(queries)
            for start in range(0, len(asked), QUERIES_CHECKED):
                part = slice(start, start + QUERIES_CHECKED)
                rough = index.rough_products(asked[part])
                for query, own, near in zip(asked[part], owners[part], rough, strict=True):
                    places, products = index.completed(query, own, index.search(query, own, k)[1], near, k)
                    found.append((np.full(len(places), own), index.ids[places], products))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "id", "score"])

    return search


def _block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return vectors.reshape(len(rows), -1), rows["id"].to_numpy()


def nearest_vectors(vectors: DataFrame, row_id: str, vector: str, is_query: str, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best matches among all other rows for each query.

    ``is_query`` is a SQL condition on the rows; queries are also candidates of each other.
    Ties go to the smaller id. Queries have fewer matches where there are fewer other rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector)).selectExpr(
        f"CAST({row_id} AS BIGINT) AS id", f"transform({vector}, c -> CAST(c AS DOUBLE)) AS vector",
        f"coalesce({is_query}, false) AS is_query",
    ).where("id IS NOT NULL AND exists(vector, c -> c != 0)")
    n_rows, n_queries = rows.selectExpr("count(*)", "count_if(is_query)").first()
    row_blocks, query_blocks = -(-n_rows // ROWS_IN_BLOCK), -(-n_queries // QUERIES_IN_BLOCK)
    sides = [
        spark.sql(
            f"""
            SELECT size(vector) AS length, {own} AS {mine}, explode(sequence(0, {others} - 1)) AS {theirs}, id, vector
            FROM {{r}} WHERE {condition}
            """,
            r=rows,
        )
        for mine, own, theirs, others, condition in (
            ("query_block", f"pmod(xxhash64(id), {max(query_blocks, 1)})", "row_block", max(row_blocks, 1), "is_query"),
            ("row_block", f"pmod(xxhash64(id, 1), {max(row_blocks, 1)})", "query_block", max(query_blocks, 1), "true"),
        )
    ]
    blocks = ("length", "query_block", "row_block")
    queries, candidates = (side.groupBy(*blocks) for side in sides)
    found = queries.cogroup(candidates).applyInArrow(_block_search(k), "query_id bigint, id bigint, score double")
    return spark.sql(
        f"""
        SELECT * FROM (
          SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank, id, score
          FROM (SELECT query_id, id, max(score) AS score FROM {{f}} GROUP BY query_id, id)
        ) WHERE rank <= {int(k)}
        """,
        f=found,
    )
