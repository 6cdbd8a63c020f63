"""Exact top-k inner product search in a ball tree of sparse vectors (Ram and Gray, 2012), run within a task.

By Cauchy-Schwarz, the score of any vector x in a node is at most q·centre + |q| radius. Terms absent from
the node contribute nothing to q·(x - centre), so they are excluded from |q|. The score of the node's
per-term maxima is a second upper bound. Bounds are rounded up and scores are 64-bit integers, so pruning
never drops a match, including ties.
"""

import heapq
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from plinth.llm.arrays import lengths_to_offsets, concat_ranges

# The margin is well above the relative error of computing an L2 norm in double precision.
_BOUND_SAFETY_FACTOR = 1 + 1e-6


class SparseVectors(NamedTuple):
    """Labelled CSR rows of non-negative 64-bit integers. Term indices are zero-based, and no row is empty."""

    labels: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        lengths = np.diff(self.bounds)[rows]
        entries = concat_ranges(self.bounds[rows], lengths)
        return SparseVectors(
            self.labels[rows],
            lengths_to_offsets(lengths),
            self.terms[entries],
            self.values[entries],
        )

    def on(self, term_mask: np.ndarray) -> Self:
        """Project the rows onto the terms in `term_mask`, reindexing the terms and dropping empty rows."""
        entries = np.flatnonzero(term_mask[self.terms])
        lengths = np.diff(np.searchsorted(entries, self.bounds))
        terms = (np.cumsum(term_mask) - 1)[self.terms[entries]]
        return SparseVectors(
            self.labels[lengths > 0],
            lengths_to_offsets(lengths[lengths > 0]),
            terms,
            self.values[entries],
        )

    def per_row(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.bounds[:-1], axis=-1)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Compute the inner products with a dense vector, or with each row of a dense matrix."""
        return self.per_row(dense.take(self.terms, axis=-1) * self.values)


class LeafMatches(NamedTuple):
    """Query labels, vector labels and scores of one leaf's matches. `scored` counts all pairs evaluated there."""

    queries: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray
    scored: int


class BallTreeNode:
    """A node whose vectors are reindexed to the terms they use out of `num_parent_terms`. Children are built lazily."""

    def __init__(self, vectors: SparseVectors, num_parent_terms: int):
        self.held = np.bincount(vectors.terms, minlength=num_parent_terms) > 0
        self.vectors = vectors = vectors._replace(
            terms=(np.cumsum(self.held) - 1)[vectors.terms]
        )
        # Any point is a valid centre. An integer centroid keeps all distances exact.
        self.centre = (
            np.bincount(vectors.terms, vectors.values) / len(vectors.labels)
        ).astype(np.int64)
        self.peaks = np.zeros_like(self.centre)
        np.maximum.at(self.peaks, vectors.terms, vectors.values)
        self._squared_norms = vectors.per_row(vectors.values**2)
        sq_distances = self._squared_distances(self.centre)
        self._outermost = sq_distances.argmax()
        self.radius = math.isqrt(sq_distances.max()) + 1

    def upper_bounds(self, queries: SparseVectors) -> np.ndarray:
        norms = np.sqrt(queries.per_row(queries.values.astype(float) ** 2))
        centre_scores, max_scores = queries.times(np.stack([self.centre, self.peaks]))
        return np.minimum(
            centre_scores
            + np.ceil(norms * self.radius * _BOUND_SAFETY_FACTOR).astype(np.int64),
            max_scores,
        )

    def halves(self) -> Iterator[Self]:
        """Yield two child nodes, split at the median along the axis between two distant pivot vectors."""
        sq_distances_a = self._squared_distances(self._dense(self._outermost))
        sq_distances_b = self._squared_distances(self._dense(sq_distances_a.argmax()))
        for rows in np.array_split(
            np.argsort(sq_distances_a - sq_distances_b, kind="stable"), 2
        ):
            yield BallTreeNode(self.vectors.take(rows), len(self.centre))

    def scores(self, queries: SparseVectors) -> np.ndarray:
        """Compute the exact score of each query against each vector in this node."""
        vectors = self.vectors
        matrix = np.zeros((len(vectors.labels), len(self.centre)), np.int64)
        matrix[
            np.repeat(np.arange(len(matrix)), np.diff(vectors.bounds)), vectors.terms
        ] = vectors.values
        return queries.times(matrix).T

    def _dense(self, row: int) -> np.ndarray:
        entries = slice(*self.vectors.bounds[row : row + 2])
        point = np.zeros_like(self.centre)
        point[self.vectors.terms[entries]] = self.vectors.values[entries]
        return point

    def _squared_distances(self, point: np.ndarray) -> np.ndarray:
        return self._squared_norms - 2 * self.vectors.times(point) + point @ point


def search(
    root: BallTreeNode, queries: SparseVectors, top_scores: np.ndarray, leaf_size: int
) -> Iterator[LeafMatches]:
    """Yield each query's top-k candidates, leaf by leaf, using best-first branch and bound.

    Row q of `top_scores` holds the current top-k scores of the query labelled q, with the lowest first. It is
    updated in place, so a search of the next tree starts from the pruning thresholds reached in this one.
    """
    heap, tiebreaker = [], itertools.count()

    def push_node(node: BallTreeNode, active_queries: SparseVectors) -> None:
        active_queries = active_queries.on(node.held)
        upper_bounds = node.upper_bounds(active_queries)
        priority = (upper_bounds / top_scores[active_queries.labels, 0]).max(initial=0)
        heapq.heappush(
            heap, (-priority, next(tiebreaker), node, active_queries, upper_bounds)
        )

    push_node(root, queries)
    while heap:
        *_, node, active_queries, upper_bounds = heapq.heappop(heap)
        active_queries = active_queries.take(
            np.flatnonzero(upper_bounds >= top_scores[active_queries.labels, 0])
        )
        if not len(active_queries.labels):
            continue
        if len(node.vectors.labels) > leaf_size:
            for child in node.halves():
                push_node(child, active_queries)
            continue
        scores = node.scores(active_queries)
        num_vectors = len(node.vectors.labels)
        top_scores[active_queries.labels] = np.partition(
            np.hstack([top_scores[active_queries.labels], scores]), num_vectors
        )[:, num_vectors:]
        query_idx, vector_idx = np.nonzero(
            scores >= top_scores[active_queries.labels, :1]
        )
        yield LeafMatches(
            active_queries.labels[query_idx],
            node.vectors.labels[vector_idx],
            scores[query_idx, vector_idx],
            scores.size,
        )
