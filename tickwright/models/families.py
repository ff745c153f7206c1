"""The seven model families, their default hyperparameters, and a trainer that fits them."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tickwright.errors import NoDataError
from tickwright.models.ensembles import Booster
from tickwright.models.linear import LinearModel
from tickwright.models.moments import Moments
from tickwright.models.penalties import Penalty
from tickwright.models.scaling import Scaler
from tickwright.models.trees import BinnedDataset, TreeModel, build_booster

logger = logging.getLogger(__name__)

Model = LinearModel | TreeModel

LINEAR_FAMILIES = {
    "ridge": dict(alpha=1.0),
    "lasso": dict(alpha=0.1, max_iter=1000),
    "elasticnet": dict(alpha=0.1, l1_ratio=0.5, max_iter=1000),
}

_ENSEMBLE_DEFAULTS = dict(
    n_trees=100, row_share=1.0, feature_share=1.0, n_bins=32, seed=42
)
_BOOSTING_DEFAULTS = dict(_ENSEMBLE_DEFAULTS, learning_rate=0.1)
TREE_FAMILIES = {
    "random_forest": dict(_ENSEMBLE_DEFAULTS, max_depth=10, min_leaf_rows=2),
    "gradient_boosting": dict(_BOOSTING_DEFAULTS, max_depth=5, min_leaf_rows=2),
    "boosting_subsampled": dict(
        _BOOSTING_DEFAULTS,
        max_depth=6,
        min_leaf_rows=1,
        row_share=0.8,
        feature_share=0.8,
    ),
    "boosting_colsampled": dict(
        _BOOSTING_DEFAULTS, max_depth=6, min_leaf_rows=20, feature_share=0.8
    ),
}

FAMILIES = {**LINEAR_FAMILIES, **TREE_FAMILIES}


def resolve_family_settings(
    family: str, overrides: Mapping[str, Any] | None = None
) -> dict[str, Any]:
    """Merge overrides into a family's defaults, rejecting unknown families and settings."""
    if family not in FAMILIES:
        raise ValueError(
            f"unknown model family {family!r}; use one of {', '.join(FAMILIES)}"
        )
    if unknown_keys := sorted({*(overrides or ())} - {*FAMILIES[family]}):
        raise ValueError(f"{family} has no setting {', '.join(unknown_keys)}")
    return {**FAMILIES[family], **(overrides or {})}


def build_linear_penalty(family: str, settings: Mapping[str, Any]) -> Penalty:
    """Build the regularisation penalty from a linear family's settings."""
    if family not in LINEAR_FAMILIES:
        raise ValueError(f"{family} is not a linear family")
    alpha = settings["alpha"]
    l1_ratio = settings.get("l1_ratio", 1.0)
    if alpha < 0 or not 0 <= l1_ratio <= 1:
        raise ValueError(
            "alpha must not be negative, and l1_ratio must lie between 0 and 1"
        )
    if family == "ridge":
        return Penalty(ridge=alpha)
    return Penalty(
        l1=alpha * l1_ratio, l2=alpha * (1 - l1_ratio), max_iter=settings["max_iter"]
    )


class Trainer:
    """Fits model families on one training set, reusing preprocessing across fits.

    ``moments`` summarises ``train_df``, and is None if it is empty. Linear families need only the
    moments. The data is only rescanned and binned when a tree family is requested.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        id_columns: Sequence[str],
        moments: Moments | None,
    ):
        self._rows = train_df
        self._features = features
        self._identity = id_columns
        self._moments = moments
        self._binned: dict[int, BinnedDataset] = {}
        self._lock = threading.Lock()
        self._expected: dict[int, list[Booster]] = {}
        self._boosted: dict[tuple[int, Booster], TreeModel] = {}
        self._boosting_lock = threading.Lock()

    def expect(self, settings: Mapping[str, Any]) -> None:
        """Register an upcoming fit so that boosted families can share passes over the data."""
        if booster := build_booster(settings):
            self._expected.setdefault(settings["n_bins"], []).append(booster)

    def fit(self, family: str, settings: Mapping[str, Any]) -> Model:
        """Fit one model family using fully resolved settings."""
        if self._moments is None:
            raise NoDataError("there are no training rows")
        if family in LINEAR_FAMILIES:
            return LinearModel.fit(
                self._features, self._moments, build_linear_penalty(family, settings)
            )
        n_bins = settings["n_bins"]
        with self._lock:
            if n_bins not in self._binned:
                scaler = Scaler.from_moments(self._features, self._moments)
                self._binned[n_bins] = BinnedDataset.of(
                    self._rows, self._identity, scaler, self._moments, n_bins
                )
        if booster := build_booster(settings):
            self._fit_expected(n_bins)
        return self._boosted.get((n_bins, booster)) or self._binned[n_bins].fit(
            settings
        )

    def _fit_expected(self, n_bins: int) -> None:
        """Fit the registered boosters together. On failure, ``fit`` trains each one separately."""
        with self._boosting_lock:
            boosters = self._expected.pop(n_bins, [])
            if len(boosters) < 2:
                return
            try:
                models = self._binned[n_bins].fit_together(boosters)
            except Exception as error:
                logger.warning("boosting the families together failed: %s", error)
            else:
                self._boosted |= {
                    (n_bins, b): model for b, model in zip(boosters, models)
                }
