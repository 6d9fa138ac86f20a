"""One shard of an impact-ordered index over integer vectors, searched score-at-a-time (Anh and Moffat, SIGIR 2006).

Each component is quantised to a small signed *impact*, and rows with the same impact in the same dimension form a
posting *segment*. A query accumulates segments across all dimensions in descending order of absolute contribution.
Unread contributions and quantisation error are both bounded, which gives an upper bound on each row's score. The scan
terminates early once few upper bounds reach a lower bound on the top-k scores, and those rows are rescored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from starcast.llm.hashing import run_starts

MAX_IMPACT = 31

# Postings are row indices of this dtype, which limits the shard size.
POSTING = np.dtype("<u2")
MAX_ROWS = 1 << 16

# After each of these fractions of a query's postings, stop if at most RESCORE_FRACTION of the rows remain candidates.
EARLY_STOP_FRACTIONS = np.array([0.4, 0.65, 0.8, 0.9, 1.0])
RESCORE_FRACTION = 0.03

# Bounds are widened by this fraction of the maximum possible score to allow for floating-point error.
ROUNDING_MARGIN = 1e-9

_LONG = np.iinfo(np.int64)


class Hits(NamedTuple):
    """A shard's top-k results in descending score order, with search cost metrics."""

    ids: np.ndarray
    scores: np.ndarray
    postings_read: int
    rows_rescored: int


@dataclass(frozen=True)
class Shard:
    """Vectors, their ids and their segments. Each segment has a dimension, a dequantised value and a posting list."""

    ids: np.ndarray
    components: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray
    postings: np.ndarray

    SCHEMA = """ids array<long>, components array<long>,
                dimensions array<long>, values array<double>, postings array<binary>"""

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Shard:
        """Index the rows of a matrix, using one quantisation step per dimension and omitting zero impacts."""
        if len(ids) > MAX_ROWS:
            raise ValueError(f"A shard holds at most {MAX_ROWS} rows.")
        steps = np.maximum(np.ceil(np.abs(vectors).max(axis=0) / MAX_IMPACT), 1)
        impacts = np.rint(vectors / steps).astype(np.int64)
        rows, dimensions = np.nonzero(impacts)
        impacts = impacts[rows, dimensions]
        order = np.lexsort((impacts, -np.abs(impacts), dimensions))
        rows, dimensions, impacts = rows[order], dimensions[order], impacts[order]
        starts = np.flatnonzero(run_starts(dimensions) | run_starts(impacts))
        postings = np.array(
            [
                segment.tobytes()
                for segment in np.split(rows.astype(POSTING), starts)[1:]
            ],
            object,
        )
        return cls(
            ids,
            vectors.ravel(),
            dimensions[starts],
            impacts[starts] * steps[dimensions[starts]],
            postings,
        )

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        min_score: float = -np.inf,
    ) -> Hits:
        """Return the top ``k`` rows by inner product, smaller id first on ties. May prune rows below ``min_score``."""
        query = (
            np.pad(query, (0, self._width - len(query)))
            if len(query) < self._width
            else query[: self._width]
        )
        contributions = query[self.dimensions] * self.values
        unread_magnitudes = np.abs(contributions)
        order = np.argsort(-unread_magnitudes)[: np.count_nonzero(unread_magnitudes)]
        cumulative_postings = np.append(0, np.cumsum(self._sizes[order]))
        eligible = self.ids != excluded_id
        # By Cauchy-Schwarz, a row's quantisation error is at most the query norm times its residual norm.
        upper_bounds = np.where(
            eligible, np.linalg.norm(query.astype(float)) * self._residuals, -np.inf
        )
        segments_read = 0
        for stop in np.searchsorted(
            cumulative_postings, EARLY_STOP_FRACTIONS * cumulative_postings[-1]
        ).tolist():
            segments = order[segments_read:stop]
            segments_read = stop
            rows = _decode_postings(self.postings[segments])
            upper_bounds += np.bincount(
                rows,
                np.repeat(contributions[segments], self._sizes[segments]),
                len(upper_bounds),
            )
            unread_magnitudes[segments] = 0
            # A row is in at most one segment per dimension, so each adds at most its largest unread contribution.
            max_gain = np.maximum.reduceat(
                np.where(contributions > 0, unread_magnitudes, 0),
                self._dimension_starts,
            ).sum()
            if np.count_nonzero(eligible) >= k:
                min_score = max(
                    min_score,
                    self._exact_scores(
                        np.argpartition(upper_bounds, -k)[-k:], query
                    ).min(),
                )
            candidates = np.flatnonzero(
                eligible & (np.maximum(upper_bounds + max_gain, _LONG.min) >= min_score)
            )
            if len(candidates) <= max(k, RESCORE_FRACTION * len(upper_bounds)):
                break
        scores = self._exact_scores(candidates, query)
        top_k = np.lexsort((self.ids[candidates], ~scores))[:k]
        return Hits(
            self.ids[candidates[top_k]],
            scores[top_k],
            int(cumulative_postings[segments_read]),
            len(candidates),
        )

    def _exact_scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if np.abs(query).sum(dtype=float) * self._largest < _LONG.max / 2:
            return self._vectors[rows] @ query
        return (
            (self._vectors[rows].astype(object) @ query.astype(object))
            .clip(_LONG.min, _LONG.max)
            .astype(np.int64)
        )

    @cached_property
    def _width(self) -> int:
        return len(self.components) // len(self.ids)

    @cached_property
    def _vectors(self) -> np.ndarray:
        return self.components.reshape(len(self.ids), self._width)

    @cached_property
    def _largest(self) -> float:
        return float(np.abs(self.components).max(initial=0))

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self.postings), np.int64) // POSTING.itemsize

    @cached_property
    def _dimension_starts(self) -> np.ndarray:
        return np.flatnonzero(run_starts(self.dimensions))

    @cached_property
    def _residuals(self) -> np.ndarray:
        residuals = self._vectors.astype(float)
        margin = ROUNDING_MARGIN * np.sqrt(self._width) * self._largest
        posting_coords = _decode_postings(self.postings), np.repeat(
            self.dimensions, self._sizes
        )
        residuals[posting_coords] -= np.repeat(self.values, self._sizes)
        return np.linalg.norm(residuals, axis=1) + margin


def _decode_postings(postings: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(postings.tolist()), POSTING)
