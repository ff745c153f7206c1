"""A global linear forecasting model trained on all series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickwright.functions.numbers import total
from tickwright.functions.sql import double, with_columns
from tickwright.models.moments import Moments
from tickwright.models.penalties import Penalty
from tickwright.models.scaling import Scaler


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per standardised feature."""

    scaler: Scaler
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, features: Sequence[str], moments: Moments, penalty: Penalty
    ) -> LinearModel:
        """Fit a model from the moments of the training data."""
        weights = tuple(penalty.weights(moments).tolist())
        return cls(
            Scaler.from_moments(features, moments), float(moments.mean[-1]), weights
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the design matrix."""
        terms = [
            f"{double(w)} * ({x})"
            for w, x in zip(self.weights, self.scaler.scaled())
            if w
        ]
        return with_columns(
            features_df, prediction=total([double(self.intercept), *terms])
        )

    def importances(self) -> list[float]:
        """Return the absolute weights as feature importances."""
        return [abs(weight) for weight in self.weights]
