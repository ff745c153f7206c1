"""Incremental maintenance of episode tables, such as alerts, gaps or incidents, from a stream.

Late data can split, merge or invalidate an episode, but a streaming operator cannot retract its
output. The stream therefore only maintains an aggregate per model and time slot. After each
micro-batch, episodes affected by the changed slots are recomputed from the surrounding slots.
Episodes that ended earlier, and their slots, are not reprocessed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickwright.functions.sql import named
from tickwright.functions.times import seconds_before
from tickwright.operators.joins import look_up
from tickwright.session import checkpoint
from tickwright.sources.store import KeyedTable
from tickwright.streaming.runner import build_min_time_predicate, upsert_into

_MODEL_KEY = ["model_name"]


@dataclass(frozen=True)
class EpisodeSpec:
    """Specification for deriving episodes from time slot aggregates.

    ``derive`` must process each ``model_name`` independently. An episode spans from its ``start``
    column to its ``end`` column, which is null while it is open. A slot only affects results
    within ``reach_seconds`` of its ``slot_time``, except indirectly through an episode.
    """

    name: str
    derive: Callable[[DataFrame], DataFrame]
    slot_keys: Sequence[str]
    slot_time: str
    keys: Sequence[str]
    start: str
    end: str
    reach_seconds: int

    def follow(self, slots: DataFrame, output_dir: str) -> DataFrame:
        """Run the streaming aggregate ``slots`` and return the episodes stored in ``output_dir``."""
        spark = slots.sparkSession
        path = f"{output_dir}/{self.name}"
        keys = [*self.slot_keys, self.slot_time]
        slots_table = KeyedTable(
            spark, f"{path}_slots", keys, slots.schema, time_column=self.slot_time
        )
        schema = self.derive(slots_table.read()).schema
        episodes_table = KeyedTable(spark, path, [*self.keys, self.start], schema)
        progress_table = KeyedTable(
            spark, f"{path}_progress", _MODEL_KEY, precedence=[self.slot_time]
        )

        def refresh_episodes(changed_slots: DataFrame, label: str) -> None:
            if progress_table.commits():
                recomputed, stale = self._revision(
                    changed_slots,
                    progress_table.read(),
                    slots_table,
                    episodes_table.read(),
                )
                episodes_table.upsert(recomputed, label, replacing=stale)
            else:
                episodes_table.upsert(self.derive(changed_slots), label)
            max_slot_time = named(**{self.slot_time: f"max({self.slot_time})"})
            progress_table.upsert(
                changed_slots.groupBy(*_MODEL_KEY).agg(*max_slot_time), label
            )

        upsert_into(slots_table, slots, refresh_episodes)
        return episodes_table.read()

    def _revision(
        self,
        changed_slots: DataFrame,
        progress: DataFrame,
        slots_table: KeyedTable,
        current_episodes: DataFrame,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the recomputed and previous versions of the episodes a batch can affect."""
        # New slots also advance a model's latest slot time, so recompute from its previous value.
        slot_times = changed_slots.selectExpr(
            *_MODEL_KEY, self.slot_time, "true AS changed"
        ).unionByName(progress, allowMissingColumns=True)
        horizon_expr = seconds_before(f"min({self.slot_time})", self.reach_seconds)
        horizons = slot_times.groupBy(*_MODEL_KEY).agg(
            *named(horizon=horizon_expr, changed="any(changed)")
        )
        horizons = checkpoint(horizons.where("changed").drop("changed"))

        def filter_affected_episodes(episodes: DataFrame) -> DataFrame:
            is_affected = f"{self.end} IS NULL OR {self.end} >= horizon"
            return (
                look_up(episodes, horizons, _MODEL_KEY)
                .where(is_affected)
                .drop("horizon")
            )

        stale_episodes = checkpoint(filter_affected_episodes(current_episodes))
        starts_by_model = horizons.union(
            stale_episodes.select(*_MODEL_KEY, self.start)
        ).groupBy(*_MODEL_KEY)
        lower_bound_expr = seconds_before("min(horizon)", self.reach_seconds)
        lower_bounds = checkpoint(starts_by_model.agg(*named(since=lower_bound_expr)))
        time_predicate = build_min_time_predicate(self.slot_time, lower_bounds, "since")

        def filter_required_slots(slots: DataFrame) -> DataFrame:
            slots_with_bounds = look_up(
                slots.where(time_predicate), lower_bounds, _MODEL_KEY
            )
            return slots_with_bounds.where(f"{self.slot_time} >= since").drop("since")

        return (
            filter_affected_episodes(
                self.derive(slots_table.read(filter_required_slots))
            ),
            stale_episodes,
        )
