"""Feature order and standardisation parameters for a fitted model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from tickwright.functions.sql import double
from tickwright.models.moments import Moments


@dataclass(frozen=True)
class Scaler:
    """Each feature's training mean and population standard deviation, in input order."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def from_moments(cls, features: Sequence[str], moments: Moments) -> Scaler:
        """Build a scaler from the moments of the training data."""
        return cls(
            tuple(features),
            tuple(moments.centers.tolist()),
            tuple(moments.spreads.tolist()),
        )

    def scaled(self) -> list[str]:
        """Return SQL expressions that standardise each element of the ``features`` array column."""
        return [
            f"(features[{i}] - {double(mean)}) / {double(stddev)}"
            for i, (mean, stddev) in enumerate(zip(self.centers, self.spreads))
        ]

    def terms(self, weights: Sequence[float] | None = None) -> list[dict]:
        """Return one record per feature for a bundle's ``terms`` column."""
        weights = [None] * len(self.features) if weights is None else weights
        return [
            dict(zip(("feature", "center", "spread", "weight"), term))
            for term in zip(self.features, self.centers, self.spreads, weights)
        ]
