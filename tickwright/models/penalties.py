"""Solve for ridge, lasso and elastic-net weights from the moments of the training data."""

from __future__ import annotations

import warnings
from typing import NamedTuple

import numpy as np

from tickwright.models.moments import Moments

# Relative margin by which a feature's absolute gradient must exceed l1 to enter the active set.
_ENTRY_MARGIN = 1e-6
# Diagonal jitter keeps the Gram matrix invertible when features are perfectly collinear.
_JITTER = 1e-12


class Penalty(NamedTuple):
    """Regularisation settings for the objective ``MSE / 2 + l1 * |w| + l2 * w^2 / 2``.

    ``ridge`` adds to ``l2``, but is relative to the sum of squared errors instead of their mean.
    """

    l1: float = 0.0
    l2: float = 0.0
    ridge: float = 0.0
    max_iter: int = 1000

    def weights(self, moments: Moments) -> np.ndarray:
        """Return the optimal weights for standardised features. The intercept is the label mean."""
        non_constant = moments.varies
        scale = np.append(moments.spreads, 1.0)
        covariance = moments.comoment / moments.n / np.outer(scale, scale)
        gram = covariance[:-1, :-1][np.ix_(non_constant, non_constant)]
        gram = gram + (self.l2 + self.ridge / moments.n) * np.eye(len(gram))
        label_cov = covariance[:-1, -1][non_constant]
        weights = np.zeros(len(non_constant))
        if self.l1 > 0:
            weights[non_constant] = self._sparse_solution(gram, label_cov)
        elif self.l2 > 0 or self.ridge > 0:
            weights[non_constant] = np.linalg.solve(gram, label_cov)
        else:
            weights[non_constant] = np.linalg.lstsq(gram, label_cov)[0]
        return weights

    def _sparse_solution(self, gram: np.ndarray, label_cov: np.ndarray) -> np.ndarray:
        """Solve the L1 problem with the active-set method of Osborne, Presnell and Turlach.

        With the signs of the non-zero weights fixed, the problem is linear. Features enter the
        active set one at a time, and leave when their weight would change sign. Unlike gradient
        and coordinate descent, this is not slowed down by nearly collinear lagged prices.
        """
        gram = gram + _JITTER * np.eye(len(gram))
        weights = np.zeros(len(gram))
        signs = np.zeros(len(gram))
        sign_feasible = True
        for _ in range(self.max_iter):
            if sign_feasible:
                neg_gradient = np.where(signs == 0, label_cov - gram @ weights, 0.0)
                if np.all(np.abs(neg_gradient) <= self.l1 * (1 + _ENTRY_MARGIN)):
                    break
                entering = np.abs(neg_gradient).argmax()
                signs[entering] = np.sign(neg_gradient[entering])
            active = np.flatnonzero(signs)
            candidate = np.linalg.solve(
                gram[np.ix_(active, active)], (label_cov - self.l1 * signs)[active]
            )
            current = weights[active]
            sign_flips = candidate * signs[active] < 0
            step_sizes = np.divide(
                current, current - candidate, out=np.ones(len(active)), where=sign_flips
            )
            weights[active] = current + step_sizes.min() * (candidate - current)
            sign_feasible = not sign_flips.any()
            if not sign_feasible:
                leaving = active[step_sizes.argmin()]
                weights[leaving] = signs[leaving] = 0.0
        else:
            warnings.warn(
                f"the weights had not settled after {self.max_iter} steps", stacklevel=2
            )
        return weights
