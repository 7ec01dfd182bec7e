"""Exponentially weighted fold over an ordered series, one value after the other.

The recurrence is the unadjusted one (``adjust=False``): the first value
starts the mean; a null multiplies the old weight ``o`` by ``1 - alpha`` and
repeats the outputs; a value ``x`` with ``r = alpha / (o (1 - alpha) + alpha)``
updates

    m <- m + r (x - m)
    v <- (1 - r) (v + r (x - m_old)^2)
    q <- (1 - r)^2 q + r^2
    o <- 1

The mean is ``m``; the bias-corrected deviation is ``sqrt(v / (1 - q))`` when
``q < 1`` and null before the second value.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def span_to_alpha(span: float) -> float:
    if span < 1:
        raise ValueError("span must be at least 1")
    return 2.0 / (span + 1.0)


class WeightedFold:
    """The state of one column, carried from row to row and started anew with each series.

    With ``ignore_nulls`` a null leaves the state as it is, so it does not change the weights of
    later values.
    """

    def __init__(self, alpha: float, ignore_nulls: bool = False) -> None:
        self.alpha, self.null_factor = alpha, 1.0 if ignore_nulls else 1.0 - alpha
        self._restart()

    def _restart(self) -> None:
        self.mean: float | None = None
        self.variance, self.squares, self.old = 0.0, 1.0, 1.0

    def outputs(self, starts: Iterable[bool], values: Iterable[float | None]) -> tuple[list[float | None], list[float | None]]:
        """Mean and deviation after each row; ``starts`` marks the first row of a series."""
        means, deviations = [], []
        alpha, deviation = self.alpha, self._deviation()
        for start, x in zip(starts, values):
            if start:
                self._restart()
                deviation = None
            if x is None:
                self.old *= self.null_factor
            elif self.mean is None:
                self.mean, self.old = x, 1.0
            else:
                r = alpha / (self.old * (1.0 - alpha) + alpha)
                d = x - self.mean
                self.mean += r * d
                self.variance = (1.0 - r) * (self.variance + r * d * d)
                self.squares = (1.0 - r) ** 2 * self.squares + r * r
                self.old = 1.0
                deviation = self._deviation()
            means.append(self.mean)
            deviations.append(deviation)
        return means, deviations

    def _deviation(self) -> float | None:
        return math.sqrt(max(self.variance, 0.0) / (1.0 - self.squares)) if self.squares < 1.0 else None
