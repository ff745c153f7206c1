"""Score requests and design matrices with saved model bundles.

A linear bundle is a table row with an intercept and a center, spread and weight per feature, so
thousands of models can be applied with one join and one expression. An ensemble bundle stores the
path to a tree model, which is loaded and applied to the rows matched by the same join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.numbers import is_finite, total
from tickwright.functions.sql import array, named, text, with_columns
from tickwright.models.bundles import ALL_SERIES, load_model
from tickwright.operators.joins import look_up
from tickwright.operators.ranking import top_n_per_key
from tickwright.operators.registry import SERVING_STAGES, get_latest_version_per_stage
from tickwright.operators.runs import metric
from tickwright.sources.schemas import SERIES_KEY

IS_BATCH_REQUEST = "(features IS NULL AND instances IS NOT NULL)"

_MODEL_COLUMNS = ("bundle_id", "intercept", "terms", "ensemble_path")


def is_valid_body(features: str) -> str:
    """Build a SQL predicate for a non-null map of finite numbers. An empty map is valid."""
    return f"coalesce(forall(map_values({features}), v -> {is_finite('v')}), false)"


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the single requests that have a valid body, without deduplicating them."""
    return requests.where(is_valid_body("features")).drop("instances", "logged_at")


def get_latest_bundles(bundles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently saved bundle for each key."""
    return top_n_per_key(bundles, keys, "saved_at DESC, bundle_id DESC")


def get_serving_bundles(bundles: DataFrame) -> DataFrame:
    """Return the scoring columns of the latest bundle for each model name."""
    return get_latest_bundles(bundles, ["model_name"]).select(
        "model_name", *_MODEL_COLUMNS
    )


def describe_bundles(bundles: DataFrame) -> DataFrame:
    """Return the serving bundle's metadata and the bundle count for each model."""
    metadata = f"""struct(
        bundle_id, model_type, saved_at, size(terms) AS n_features,
        array_join(terms.feature, ',') AS feature_names,
        {metric('rmse')} AS rmse, {metric('r2')} AS r2
    )"""
    latest = f"max_by({metadata}, struct(saved_at, bundle_id))"
    models = bundles.groupBy("model_name").agg(
        *named(newest=latest, n_bundles="count(*)")
    )
    return models.selectExpr("model_name", "newest.*", "n_bundles")


def score_requests(requests: DataFrame, bundles: DataFrame) -> DataFrame:
    """Score each single request with its model's latest bundle and record the ``outcome``."""
    serving_bundles = get_serving_bundles(bundles)
    joined = look_up(requests, serving_bundles, ["model_name"], "left")
    outcome = f"""CASE
        WHEN NOT {is_valid_body('features')} THEN 'invalid'
        WHEN bundle_id IS NULL THEN 'no_model'
        ELSE 'scored'
    END"""
    masked_columns = {
        name: f"IF(outcome = 'scored', {name}, NULL)" for name in _MODEL_COLUMNS
    }
    validated = with_columns(with_columns(joined, outcome=outcome), **masked_columns)
    scored = _score_maps(validated, serving_bundles, "features")
    return scored.select(
        "request_id", "model_name", "ts", "outcome", "bundle_id", "prediction"
    )


def align_with_bundles(requests: DataFrame, bundles: DataFrame) -> DataFrame:
    """Order each request's inputs to match its serving bundle; count missing and unused ones."""
    n_unused = "size(array_except(map_keys(features), terms.feature))"
    inputs = (
        "transform(terms, term -> coalesce(try_element_at(features, term.feature), 0D))"
    )
    return look_up(requests, get_serving_bundles(bundles), ["model_name"]).select(
        *("request_id", "model_name", "bundle_id"),
        *named(inputs=inputs, n_missing=_count_missing("features"), n_unused=n_unused),
    )


def build_request_matrix(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert requests to a design matrix for any model's ``predict``. Missing inputs become 0."""
    n_missing = total(
        [f"int(NOT map_contains_key(features, {text(name)}))" for name in features]
    )
    inputs = array(_input_expr("features", name) for name in features)
    return with_columns(requests, n_missing=n_missing, features=inputs)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and validate single and batch requests, normalizing both to ``instances``.

    ``rejection`` holds the rejection reason, or null for an accepted request.
    """
    instances = named(instances="nvl2(features, array(features), instances)")
    normalized = requests.select("request_id", "model_name", "ts", *instances)
    rejection = f"""CASE
        WHEN coalesce(array_size(instances), 0) = 0 THEN 'no_instances'
        WHEN exists(instances, body -> NOT {is_valid_body('body')}) THEN 'invalid'
    END"""
    return with_columns(normalized.dropDuplicates(["request_id"]), rejection=rejection)


def validate_batch_requests(requests: DataFrame, bundles: DataFrame) -> DataFrame:
    """Deduplicate batch requests, join their bundles and add ``rejection`` (null if accepted)."""
    batches = requests.where(IS_BATCH_REQUEST).select(
        "request_id", "model_name", "ts", "instances"
    )
    batches = batches.dropDuplicates(["request_id"])
    rejection = f"""CASE
        WHEN exists(instances, body -> NOT {is_valid_body('body')}) THEN 'invalid'
        WHEN bundle_id IS NULL THEN 'no_model'
    END"""
    joined = look_up(batches, get_serving_bundles(bundles), ["model_name"], "left")
    return with_columns(joined, rejection=rejection)


def score_batches(validated_batches: DataFrame, bundles: DataFrame) -> DataFrame:
    """Score every instance in the accepted batches and count its missing inputs."""
    instances = validated_batches.where("rejection IS NULL").selectExpr(
        "*", "posexplode(instances) AS (instance_no, body)"
    )
    return _score_maps(instances, get_serving_bundles(bundles), "body").select(
        *("request_id", "instance_no", "model_name", "bundle_id", "prediction"),
        *named(n_missing=_count_missing("body")),
    )


def score_serving_stages(
    requests: DataFrame, versions: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Score each request with the latest Staging and Production versions of its model."""
    run_keys = ["model_name", "run_id"]
    serving_versions = get_latest_version_per_stage(versions).where(
        f"stage IN {SERVING_STAGES}"
    )
    run_bundles = get_latest_bundles(bundles.where("run_id IS NOT NULL"), run_keys)
    models = serving_versions.join(run_bundles, run_keys).select(
        "model_name", "stage", "version_no", *_MODEL_COLUMNS
    )
    scored = _score_maps(look_up(requests, models, ["model_name"]), models, "features")
    return scored.select(
        "request_id", "stage", "model_name", "version_no", "bundle_id", "prediction"
    )


def join_series_bundles(series: DataFrame, bundles: DataFrame) -> DataFrame:
    """Join each row of ``series`` to its latest bundle, falling back to the latest pooled bundle.

    Only models trained on the hourly features are considered. Series with no model are dropped.
    """
    latest = get_latest_bundles(bundles.where("feature_set IS NULL"), SERIES_KEY)
    matched = series.join(latest, list(SERIES_KEY))
    pooled = latest.where(
        " AND ".join(f"{key} = {text(ALL_SERIES)}" for key in SERIES_KEY)
    )
    if pooled.isEmpty():
        return matched
    pooled = pooled.drop(*SERIES_KEY).select(F.struct("*")).scalar()
    unmatched = series.join(latest, list(SERIES_KEY), "left_anti").withColumn(
        "pooled", pooled
    )
    return matched.unionByName(unmatched.select(*series.columns, "pooled.*"))


def score_series(
    matrix: DataFrame, features: Sequence[str], bundles: DataFrame
) -> DataFrame:
    """Add ``prediction`` to a design matrix using each series' linear or ensemble bundle."""
    input_exprs = {name: f"features[{i}]" for i, name in enumerate(features)}
    scored = score_matrix(matrix, features, bundles, SERIES_KEY)
    return _score_ensembles(scored, bundles, lambda name: input_exprs.get(name, "0D"))


def score_matrix(
    matrix: DataFrame,
    features: Sequence[str],
    bundles: DataFrame,
    keys: Sequence[str],
    join_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = look_up,
) -> DataFrame:
    """Add ``prediction`` to a design matrix using the linear bundles joined on ``keys``.

    Each bundle is first rewritten as ``base + sum(slopes[i] * (features[i] - pivots[i]))``, so
    scoring uses code-generated arithmetic instead of looking up features by name for every row.
    """

    def filter_terms_expr(name: str) -> str:
        return f"filter(terms, term -> term.feature = {name})"

    names = array(map(text, features))
    slope = "coalesce(term.weight, 0D) / IF(term.spread != 0, term.spread, 1D)"
    dense_bundles = with_columns(
        bundles,
        pivots=f"transform({names}, name -> coalesce(get({filter_terms_expr('name')}, 0).center, 0D))",
        slopes=f"""transform(
            {names}, name -> aggregate({filter_terms_expr('name')}, 0D, (total, term) -> total + {slope})
        )""",
    )
    base_expr = _prediction_expr(
        f"get(pivots, int(array_position({names}, term.feature)) - 1)"
    )
    dense_bundles = with_columns(dense_bundles, base=base_expr).drop(
        "intercept", "terms"
    )
    contributions = (
        f"slopes[{i}] * (features[{i}] - pivots[{i}])" for i in range(len(features))
    )
    scored = with_columns(
        join_fn(matrix, dense_bundles, keys), prediction=total(["base", *contributions])
    )
    return scored.drop("base", "pivots", "slopes")


def _score_maps(df: DataFrame, bundles: DataFrame, map_col: str) -> DataFrame:
    """Add ``prediction`` to rows that have a feature map and are already joined to ``bundles``."""
    linear_prediction = _prediction_expr(f"try_element_at({map_col}, term.feature)")
    scored = with_columns(df, prediction=linear_prediction)
    return _score_ensembles(scored, bundles, lambda name: _input_expr(map_col, name))


def _score_ensembles(
    scored: DataFrame, bundles: DataFrame, input_fn: Callable[[str], str]
) -> DataFrame:
    """Fill in ``prediction`` for the rows whose bundle is an ensemble."""
    ensembles = bundles.where("ensemble_path IS NOT NULL").select(
        "ensemble_path", "terms"
    )
    result = scored.where("ensemble_path IS NULL")
    for bundle in ensembles.distinct().collect():
        model = load_model(bundle)
        matrix = scored.where(f"ensemble_path = {text(bundle.ensemble_path)}").select(
            F.struct("*").alias("row"),
            *named(features=array(map(input_fn, model.scaler.features))),
        )
        scored_row = (
            F.col("row").withField("prediction", F.col("prediction")).alias("row")
        )
        result = result.unionByName(
            model.predict(matrix).select(scored_row).select("row.*")
        )
    return result


def _input_expr(map_col: str, name: str) -> str:
    return f"coalesce(try_element_at({map_col}, {text(name)}), 0D)"


def _count_missing(map_col: str) -> str:
    return (
        f"size(filter(terms, term -> try_element_at({map_col}, term.feature) IS NULL))"
    )


def _prediction_expr(value_expr: str) -> str:
    """Build the SQL expression for a linear prediction.

    Missing inputs default to 0 before scaling. Terms without a scaler are used unscaled.
    """
    centered = f"(coalesce({value_expr}, 0D) - coalesce(term.center, 0D))"
    contribution = f"coalesce(term.weight, 0D) * {centered} / IF(term.spread != 0, term.spread, 1D)"
    return f"intercept + aggregate(terms, 0D, (total, term) -> total + {contribution})"
