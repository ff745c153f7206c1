"""Save and load a model together with its feature order and scaler.

A bundle is one row of ``model_bundles``, so the scoring and evaluation jobs can use a newly
trained model directly. For a tree ensemble, the row stores the path to the serialised trees.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Row

from tickwright.models.families import Model
from tickwright.models.linear import LinearModel
from tickwright.models.scaling import Scaler
from tickwright.models.trees import TreeModel
from tickwright.sources.schemas import TABLE_SCHEMAS

BUNDLE_SCHEMA = TABLE_SCHEMAS["model_bundles"]

# Wildcard asset and currency for a global model trained on all series.
ALL_SERIES = "*"


def save_model(
    model: Model,
    model_dir: str,
    name: str,
    family: str,
    run_id: str,
    metrics: Mapping[str, float],
) -> dict[str, Any]:
    """Write any ensemble files under ``model_dir`` and return the model's bundle record."""
    record = dict(
        bundle_id=int(run_id[:15], 16),
        model_name=name,
        coin_id=ALL_SERIES,
        vs_currency=ALL_SERIES,
        run_id=run_id,
        model_type=family,
        saved_at=datetime.now(timezone.utc),
        metrics=dict(metrics),
    )
    if isinstance(model, LinearModel):
        return record | dict(
            intercept=model.intercept, terms=model.scaler.terms(model.weights)
        )
    path = f"{model_dir}/{family}-{uuid.uuid4().hex}"
    model.save(path)
    return record | dict(terms=model.scaler.terms(), ensemble_path=path)


def load_model(bundle: Row) -> Model:
    """Load a model from its bundle row."""
    features, means, stddevs, weights = zip(*bundle.terms)
    scaler = Scaler(features, means, stddevs)
    if bundle.ensemble_path is None:
        return LinearModel(scaler, bundle.intercept, weights)
    return TreeModel.load(scaler, bundle.ensemble_path)
