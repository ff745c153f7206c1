"""Daily pipeline: chart extraction, quality checks, feature engineering and model retraining."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.numbers import sample_std
from tickwright.functions.sql import all_not_null, named
from tickwright.models.experiment import Experiment, SplitData
from tickwright.operators import bars, charts, profile, quality, splits
from tickwright.operators.features import DEFAULT_SPEC, FeatureSpec, build_features
from tickwright.operators.joins import look_up
from tickwright.operators.quality import DEFAULT_RULES, QualityRules
from tickwright.operators.ranking import top_n_per_key
from tickwright.operators.sequences import get_block_rows
from tickwright.plans.ingest import FETCH_KEY
from tickwright.session import cached, checkpoint, run_concurrently, resolve_output_dir
from tickwright.sources.local import records_to_df
from tickwright.sources.schemas import BAR_COLUMNS, SERIES_KEY
from tickwright.sources.store import AppendTable
from tickwright.sources.tables import read_responses, read_table

logger = logging.getLogger(__name__)

DAILY_EXPERIMENT = "daily-retrain"
DAILY_FAMILIES = ("ridge", "lasso", "elasticnet", "random_forest", "gradient_boosting")
# The daily tree models have no minimum leaf size.
DAILY_OVERRIDES = {
    "random_forest": {"min_leaf_rows": 1},
    "gradient_boosting": {"min_leaf_rows": 1},
}

SAMPLE_ROWS = 100

_PRICE_SUMMARY = {
    "price_mean": "avg(price)",
    "price_std": sample_std("price"),
    "price_min": "min(price)",
    "price_max": "max(price)",
}


def daily_etl_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Extract, validate and build features for each chart response as a separate run.

    Returns ``etl_runs``, with one record per response. Responses that already have a record are
    skipped. First writes ``fetches``, ``raw_snapshots``, ``validation_reports``, ``features``,
    ``feature_manifest``, ``profiles`` and ``samples`` (CSV). Profiling failures are non-fatal;
    ``daily_profile_job`` backfills missing profiles.
    """
    folder = resolve_output_dir(spark, output_dir)
    batch = _DailyBatch(spark, data_dir, folder, rules, spec)
    if batch.was_interrupted():
        batch.run()
        batch = _DailyBatch(spark, data_dir, folder, rules, spec)
    return batch.run()


def daily_profile_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Run ``daily_etl_job`` and profile every feature column of each completed run.

    Backfills runs missing from ``profiles``. ``profile_totals`` has one row per run, with its
    row, column and missing value counts, label statistics and feature categories.
    """
    folder = resolve_output_dir(spark, output_dir)
    key = list(FETCH_KEY)
    runs = daily_etl_job(spark, data_dir, folder, rules, spec)
    profiles = AppendTable(spark, f"{folder}/profiles")
    totals = AppendTable(spark, f"{folder}/profile_totals")
    unprofiled = runs.where("outcome = 'completed'").select(*key)
    if profiles.commits():
        profiled = totals.append_new(
            profile.profile_totals(profiles.read(), key, spec.label), key
        )
        unprofiled = unprofiled.join(profiled, key, "left_anti")
    if not profiles.commits() or not unprofiled.isEmpty():
        features = look_up(
            AppendTable(spark, f"{folder}/features").read(), unprofiled, key, "semi"
        )
        new_profiles = profiles.append(
            profile.group_profiles(features.drop("row_no"), unprofiled)
        )
        totals.append_new(profile.profile_totals(new_profiles, key, spec.label), key)
    return (
        profiles.read()
        .join(runs.select(*key, *SERIES_KEY), key)
        .select(
            *(*key, "column_name", *SERIES_KEY, "column_no", "data_type", "categories"),
            *("non_null_count", "null_count", "null_pct", "mean_value", "std_value"),
            *("min_value", *profile.QUARTILES, "max_value"),
        )
    )


def daily_retrain_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
    spec: FeatureSpec = DEFAULT_SPEC,
    families: Sequence[str] = DAILY_FAMILIES,
    overrides: Mapping[str, Mapping[str, Any]] = DAILY_OVERRIDES,
    seed: int = splits.DEFAULT_SEED,
) -> DataFrame:
    """Run ``daily_etl_job``, train on each series' latest completed run, and keep the best model.

    Uses a random train/test split. A restart skips completed stages and model families.
    """
    folder = resolve_output_dir(spark, output_dir)
    latest = _get_latest_completed_runs(
        daily_etl_job(spark, data_dir, folder, rules, spec), folder
    )
    version, n_rows = latest.selectExpr(
        bars.content_hash(FETCH_KEY), "sum(processed_rows)"
    ).first()

    records = []
    if (n_rows or 0) >= 2:
        row_key = [*FETCH_KEY, "row_no"]
        features = AppendTable(spark, f"{folder}/features").read()
        features = look_up(features, latest.select(*FETCH_KEY), FETCH_KEY, "left_semi")
        matrix = splits.build_design_matrix(
            features, spec.model_features, spec.label, row_key
        )
        experiment = Experiment(spark, folder, DAILY_EXPERIMENT)
        params = dict(
            label_column=spec.label, test_share=splits.DEFAULT_TEST_FRACTION, seed=seed
        )
        with cached(splits.split_pooled_randomly(matrix, row_key, seed=seed)) as split:
            data = SplitData(split, spec.model_features, row_key, version, **params)
            runs = experiment.train_all(data, families, overrides)
        best_run = experiment.keep_best(runs)
        split_sizes = dict(n_train=data.n_train, n_test=data.n_test)
        records = [
            dict(
                run.test_metrics,
                **split_sizes,
                model_type=run.family,
                is_best=run is best_run,
            )
            for run in runs
        ]
    schema = """model_type string, n_train bigint, n_test bigint, rmse double, mae double,
        r2 double, mape_nonzero double, is_best boolean"""
    return records_to_df(spark, records, schema)


def _get_latest_completed_runs(runs: DataFrame, folder: str) -> DataFrame:
    fetches = AppendTable(runs.sparkSession, f"{folder}/fetches").read()
    fetch_times = fetches.select(*FETCH_KEY, "fetched_at")
    completed = runs.where("outcome = 'completed'").join(fetch_times, list(FETCH_KEY))
    return checkpoint(
        top_n_per_key(completed, SERIES_KEY, "fetched_at DESC, response_id DESC")
    )


class _DailyBatch:
    """An incremental ETL batch of the responses that have no run record yet.

    Each stage commits under the batch label and passes its output downstream. A retry reuses the
    label, so it skips completed stages. No stage reads the output of earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        rules: QualityRules,
        spec: FeatureSpec,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.rules, self.spec = rules, spec
        self.records = AppendTable(spark, f"{folder}/etl_runs")
        self.label = f"batch-{len(self.records.commits()) + 1}"

    def was_interrupted(self) -> bool:
        """Return whether a previous attempt already committed this batch's set of responses."""
        return AppendTable(self.spark, f"{self.folder}/fetches").has(self.label)

    def run(self) -> DataFrame:
        """Run the remaining stages and return all run records, including earlier batches."""
        fetches, raw = self._extract()
        attempted = fetches.where("data_source IS NOT NULL").select(
            *FETCH_KEY, "fetched_at"
        )
        report = quality.run_quality_checks(
            raw, "fetched_at", self.rules, FETCH_KEY, attempted
        )
        report = self._store("validation_reports", report)
        valid_bars = quality.filter_passing_rows(
            raw.select(*FETCH_KEY, *BAR_COLUMNS), report, FETCH_KEY
        )
        completed = report.where("passed")
        # Reuse the report's row counts, so bars and features are only counted if a run is large.
        may_be_hot = not completed.where(
            f"n_rows > {get_block_rows(self.spark)}"
        ).isEmpty()
        features = build_features(
            valid_bars, self.spec, FETCH_KEY, may_be_hot=may_be_hot
        )
        features = self._store("features", features)

        columns = [
            name for name in features.columns if name not in (*FETCH_KEY, "row_no")
        ]
        run_stats, _, _ = run_concurrently(
            self.spark,
            partial(self._summarise, features, columns),
            partial(self._profile, features, completed.select(*FETCH_KEY), may_be_hot),
            partial(self._store, "samples", _sample(features), "csv"),
        )
        self.records.append(
            self._run_records(fetches, report, run_stats, columns), self.label
        )
        return self.records.read()

    def _extract(self) -> tuple[DataFrame, DataFrame]:
        responses = read_responses(self.spark, self.data_dir)
        if self.records.commits():
            responses = responses.join(
                self.records.read(), list(FETCH_KEY), "left_anti"
            )
        candles = read_table(self.spark, self.data_dir, "candle_bars")
        is_retry = self.was_interrupted()
        with cached(charts.choose_sources(charts.parse_charts(responses))) as parsed:
            fetches = self._store("fetches", parsed.drop("document"))
            batch_responses = parsed.where(all_not_null(FETCH_KEY))
            if is_retry:
                # Responses that arrived after the first attempt belong to the next batch.
                batch_responses = batch_responses.join(fetches, list(FETCH_KEY), "semi")
            extracted = charts.extract_bars(batch_responses, candles)
            return fetches, self._store(
                "raw_snapshots", bars.with_snapshot_name(extracted)
            )

    def _summarise(self, features: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Write the manifest and return per-run row counts and price stats from the same pass."""
        summary = checkpoint(
            bars.manifest(features, FETCH_KEY, columns, **_PRICE_SUMMARY)
        )
        self._store("feature_manifest", summary.drop(*_PRICE_SUMMARY))
        return summary.select(*FETCH_KEY, *named(n_processed="n_rows"), *_PRICE_SUMMARY)

    def _run_records(
        self,
        fetches: DataFrame,
        report: DataFrame,
        run_stats: DataFrame,
        columns: Sequence[str],
    ) -> DataFrame:
        summary = named(
            outcome="""CASE
                WHEN data_source IS NULL THEN 'extract_failed'
                WHEN passed THEN 'completed'
                ELSE 'gate_failed'
            END""",
            raw_rows="n_rows",
            checks_passed="passed_checks",
            null_pct="try_divide(100D * null_cells, n_rows * size(null_ratios))",
            processed_rows="IF(passed, coalesce(n_processed, 0), NULL)",
            feature_count=f"IF(passed, {len(columns)}, NULL)",
        )
        key = list(FETCH_KEY)
        runs = fetches.join(report, key, "left").join(run_stats, key, "left")
        return runs.select(*key, *SERIES_KEY, "data_source", *summary, *_PRICE_SUMMARY)

    def _store(
        self, table_name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        target = AppendTable(
            self.spark, f"{self.folder}/{table_name}", file_format=file_format
        )
        return target.append(df, self.label)

    def _profile(
        self, features: DataFrame, completed: DataFrame, may_be_hot: bool
    ) -> None:
        """Write the profiles. Failures only log a warning, as no downstream stage needs them."""
        try:
            profiles = profile.group_profiles(
                features.drop("row_no"), completed, may_be_hot
            )
            self._store("profiles", profiles)
        except Exception:
            logger.warning(
                "could not write the profiles of %s", self.label, exc_info=True
            )


def _sample(features: DataFrame) -> DataFrame:
    return top_n_per_key(features, FETCH_KEY, "row_no", SAMPLE_ROWS)
