"""Maximal-scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A span from `start` up to `end`, with the sequence's cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Find all maximal-scoring segments in linear time, given the sequence's positive-scoring items in order.

    See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences", 1999.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one that starts at a lower cumulative score.
    predecessors: list[int] = []
    for segment in positive_segments:
        prev_index = len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].before >= segment.before:
                prev_index = predecessors[prev_index]
            if prev_index < 0 or segments[prev_index].after >= segment.after:
                break
            segment = Segment(
                segments[prev_index].start,
                segment.end,
                segments[prev_index].before,
                segment.after,
            )
            merge_start = prev_index
            prev_index = predecessors[prev_index]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(segment)
        predecessors.append(prev_index)
    return segments


class NullDistribution(NamedTuple):
    """Null model in which n items contain an expected `rate * n * exp(-decay * s)` segments scoring at least s.

    The maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    def surprise(
        self, score: np.ndarray | float, length: np.ndarray | int
    ) -> np.ndarray | float:
        """Return the negative log of the E-value, the number of segments expected to reach `score` by chance."""
        return self.decay * score - np.log(self.rate * length)


def fit_null_distribution(
    best_scores: np.ndarray, lengths: np.ndarray
) -> NullDistribution:
    """Fit the null distribution by maximum likelihood to each sequence's best score (0 if no item is positive).

    Adds one pseudo-observation with score 1. With no observed segments this gives a decay of 1, the value for
    exact log-odds scores.
    """
    scores, lengths = np.append(best_scores, 0.0), np.append(lengths, 1)
    num_events = np.count_nonzero(scores) + 1
    total_score = scores.sum() + 1
    decays = np.geomspace(0.02, 1, 100)
    exposures = np.array([lengths @ np.exp(-decay * scores) for decay in decays])
    best_index = np.argmax(
        num_events * np.log(decays / exposures) - decays * total_score
    )
    return NullDistribution(
        float(num_events / exposures[best_index]), float(decays[best_index])
    )
