"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Fraction of sequences whose best scores are used to fit the upper tail.
_TAIL_FRACTION = 0.05


class Segment(NamedTuple):
    """Positions ``first`` to ``last`` inclusive, with the cumulative score before and after."""

    first: int
    last: int
    before: float
    after: float


def find_maximal_segments(
    scores: Iterable[tuple[int, float]], drift: float
) -> list[Segment]:
    """Return the best segment and, recursively, the best on either side, ordered by position.

    ``scores`` lists the positive scores by ascending position; all other positions score
    ``-drift``. Runs in time linear in the number of positive scores (Ruzzo and Tompa, ISMB 1999).
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting score.
    # Following these links skips all segments in between.
    prev_lower: list[int] = []
    total, prev_position = 0.0, -1
    for position, score in scores:
        before = total - drift * (position - prev_position - 1)
        total, prev_position = before + score, position
        segment = Segment(position, position, before, total)
        candidate = len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].before >= segment.before:
                candidate = prev_lower[candidate]
            if candidate < 0 or segments[candidate].after >= total:
                break
            segment = segments[candidate]._replace(last=position, after=total)
            merge_start = candidate
            candidate = prev_lower[candidate]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(segment)
        prev_lower.append(candidate)
    return segments


@dataclass(frozen=True)
class ExtremeValueLaw:
    """The null distribution of segment scores.

    A sequence of length ``n`` is expected to contain ``n * exp(log_rate - decay * s)`` segments
    scoring at least ``s`` by chance. The best score then follows a Gumbel distribution (Karlin and
    Altschul, PNAS 1990).
    """

    decay: float
    log_rate: float

    @classmethod
    def fit(cls, best_scores: np.ndarray, lengths: np.ndarray) -> ExtremeValueLaw:
        """Fit the tail of background scores. One synthetic excess of 1 stabilizes small samples."""
        threshold = (
            float(np.quantile(best_scores, 1 - _TAIL_FRACTION))
            if len(best_scores)
            else 0.0
        )
        excesses = np.append(best_scores[best_scores > threshold] - threshold, 1.0)
        decay = len(excesses) / math.fsum(excesses)
        return cls(
            decay, math.log(len(excesses) / (lengths.sum() + 1)) + decay * threshold
        )

    def surprise(self, score: str, length: str) -> str:
        """Return SQL for the surprisal (negative log p-value) of a score at a sequence length."""
        log_expected = f"(ln({length}) + {self.log_rate}D - {self.decay}D * {score})"
        # A tiny expected count approximates the p-value, so stay in log space to avoid underflow.
        return f"-IF({log_expected} < -30, {log_expected}, ln(-expm1(-exp({log_expected}))))"
