"""Streaming feature drift statistics for scoring requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import listed, named
from tickwright.operators import drift
from tickwright.operators.drift import DEFAULT_DRIFT, FEATURE_KEY, DriftSettings
from tickwright.operators.joins import look_up
from tickwright.operators.ranking import top_n_per_key
from tickwright.operators.scoring import filter_valid_requests
from tickwright.session import checkpoint, run_concurrently, resolve_output_dir
from tickwright.sources.local import records_to_df
from tickwright.sources.schemas import TABLE_SCHEMAS
from tickwright.sources.store import KeyedTable
from tickwright.sources.tables import read_table, read_table_stream
from tickwright.streaming.runner import (
    append_stream,
    build_min_time_predicate,
    upsert_stream,
    deduplicate_stream,
)


class DriftTracker:
    """Maintains ``drift_flags`` (one row per value) and ``drift_status`` (one row per key).

    The statistics depend on event-time order, so a late value affects all subsequent rows. Each
    flag row stores the state it was evaluated against. A batch resumes from the stored status.
    For a key with late data, it restores the state from the first row after the earliest late
    value and recomputes only from that point. Per-key history is never held in streaming state.
    """

    def __init__(
        self,
        folder: str,
        ranges: DataFrame,
        keys: Sequence[str],
        settings: DriftSettings,
    ):
        spark = ranges.sparkSession
        self._keys, self._settings = list(keys), settings
        self._flag = partial(
            drift.flag_values, ranges=ranges, settings=settings, keys=keys
        )
        empty_requests = records_to_df(spark, [], TABLE_SCHEMAS["scoring_requests"])
        empty_flags = self._flag(
            drift.feature_values(empty_requests, keys), may_be_hot=False
        )
        self.flags = KeyedTable(
            spark,
            f"{folder}/drift_flags",
            ["request_id", "feature"],
            empty_flags.schema,
            time_column="ts",
        )
        self.status = KeyedTable(
            spark,
            f"{folder}/drift_status",
            keys,
            drift.get_latest_status(empty_flags, keys).schema,
        )

    def update(self, requests: DataFrame, label: str) -> None:
        """Update the flags and status from a batch of valid, previously unseen requests."""
        values = drift.feature_values(requests, self._keys)
        if self.status.commits():
            flags = self._continue_with(values)
        else:
            flags = self._flag(
                values, may_be_hot=drift.has_hot_model(requests, self._settings)
            )
        written_flags = self.flags.upsert(flags, label)
        self.status.upsert(drift.get_latest_status(written_flags, self._keys), label)

    def _continue_with(self, values: DataFrame) -> DataFrame:
        sort_key = f"struct({listed(drift.VALUE_ORDER)})"
        min_sort_keys = checkpoint(
            values.groupBy(*self._keys).agg(*named(first_new=f"min({sort_key})"))
        )
        time_predicate = build_min_time_predicate("ts", min_sort_keys, "first_new.ts")

        def filter_stale_flags(flags: DataFrame) -> DataFrame:
            return look_up(
                flags.where(time_predicate), min_sort_keys, self._keys
            ).where(f"{sort_key} > first_new")

        stale_flags = checkpoint(self.flags.read(filter_stale_flags))
        replay_state_columns = named(
            start_mean="prior_mean",
            start_variance="prior_variance",
            start_count="total_count - 1",
            start_ood_count="ood_count - int(is_ood)",
        )
        latest_state_columns = named(
            start_mean="ew_mean",
            start_variance="ew_std * ew_std",
            start_count="total_count",
            start_ood_count="ood_count",
        )
        candidate_states = stale_flags.select(
            *self._keys, *replay_state_columns
        ).unionByName(self.status.read().select(*self._keys, *latest_state_columns))
        initial_states = top_n_per_key(candidate_states, self._keys, "start_count")
        return self._flag(
            values.unionByName(stale_flags.select(*values.columns)),
            starts=initial_states,
        )


def drift_status_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DriftSettings = DEFAULT_DRIFT,
) -> DataFrame:
    """Maintain drift statistics per model, reset and feature. Each reset starts with new state."""
    base_dir = f"{resolve_output_dir(spark, output_dir)}/per_reset"
    keys = ("model_name", "reset_no", "feature")
    tracker = DriftTracker(
        base_dir, read_table(spark, data_dir, "feature_ranges"), keys, settings
    )
    resets_table = KeyedTable(
        spark,
        f"{base_dir}/current_resets",
        ["model_name"],
        "model_name string, current_reset int",
        precedence=["current_reset"],
    )

    def process_batch(requests: DataFrame, label: str) -> None:
        latest_resets = requests.groupBy("model_name").agg(
            *named(current_reset="max(reset_no)")
        )
        run_concurrently(
            spark,
            partial(tracker.update, requests, label),
            partial(resets_table.upsert, latest_resets, label),
        )

    append_stream(
        _read_request_stream(spark, data_dir), f"{base_dir}/requests", process_batch
    )
    status = tracker.status.read()
    return look_up(status, resets_table.read(), ["model_name"]).selectExpr(
        *status.columns, "reset_no = current_reset AS is_current"
    )


def range_ood_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``range_counts``, the number of out-of-range values for each feature."""
    values = drift.feature_values(_read_request_stream(spark, data_dir))
    counts = drift.range_counts(values, read_table(spark, data_dir, "feature_ranges"))
    return upsert_stream(
        counts, f"{resolve_output_dir(spark, output_dir)}/range_counts", FEATURE_KEY
    )


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = filter_valid_requests(
        read_table_stream(spark, data_dir, "scoring_requests")
    )
    return deduplicate_stream(requests, "request_id")
