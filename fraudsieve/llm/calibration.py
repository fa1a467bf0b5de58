"""Platt scaling: calibrate scores in [0, 1] to probabilities with a non-decreasing sigmoid."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Two pseudo-observations that treat the score as roughly calibrated. They keep the coefficients
# finite under perfect separation, and give a reasonable fit with little or no data.
_PRIOR_OUTCOMES = ((0.0, 0.1, 1), (1.0, 0.9, 1))
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Sigmoid:
    """A logistic calibration model with log odds ``intercept + slope * score``."""

    intercept: float
    slope: float

    @classmethod
    def fit(cls, outcomes: Iterable[tuple[float, int, int]]) -> "Sigmoid":
        """Fit the maximum-likelihood non-decreasing sigmoid to ``score, positives, count`` rows."""
        scores, positives, counts = np.array(
            [*_PRIOR_OUTCOMES, *sorted(outcomes)], float
        ).T
        design = np.stack([np.ones_like(scores), scores])
        model = cls(0.0, 0.0)
        for _ in range(_NEWTON_STEPS):
            probs = model(scores)
            hessian = (design * counts * probs * (1 - probs)) @ design.T
            step = np.linalg.lstsq(hessian, design @ (positives - counts * probs))[0]
            step /= max(1.0, np.abs(step).max())
            model = cls(model.intercept + step[0], model.slope + step[1])
        intercept_only = cls(np.log(positives.sum() / (counts - positives).sum()), 0.0)
        return model if model.slope > 0 else intercept_only

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.intercept - self.slope * scores))
