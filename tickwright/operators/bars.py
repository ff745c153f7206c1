"""Resampling, snapshot versioning, deduplication and upserts for stored bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tickwright.functions.numbers import nan_to_null
from tickwright.functions.sql import (
    array,
    instant,
    listed,
    named,
    quoted,
    struct,
    with_columns,
)
from tickwright.functions.times import (
    DAY,
    HOUR,
    floor_time,
    seconds_before,
    format_utc_timestamp,
)
from tickwright.operators.features import clean_bars
from tickwright.operators.joins import broadcast_if_small, look_up
from tickwright.operators.ranking import top_n_per_key
from tickwright.sources.schemas import (
    BAR_COLUMNS,
    BAR_SORT_COLUMNS,
    MEASURE_COLUMNS,
    SERIES_KEY,
)

BAR_KEY = (*SERIES_KEY, "ts")
SNAPSHOT_KEY = (*SERIES_KEY, "extraction_time")

# Among bars with the same key, the one that ranks highest by these columns takes precedence.
FETCH_PRECEDENCE = ("extraction_time", "response_id", "point_no")

MAX_HOURLY_LOOKBACK_DAYS = 90


def get_latest_extraction_time(bars: DataFrame) -> datetime | None:
    """Return the latest extraction time in UTC, or None for an empty table."""
    latest_time = bars.selectExpr("max(extraction_time)").toArrow()[0][0].as_py()
    return latest_time and latest_time.astimezone(timezone.utc)


def replace_nan_with_null(bars: DataFrame) -> DataFrame:
    """Replace NaN with null in the measure columns."""
    return with_columns(bars, **{name: nan_to_null(name) for name in MEASURE_COLUMNS})


def downsample_bars(bars: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Return each bucket's last bar, nulls included, and its bar count. Supports streaming."""
    last_bar = f"max(struct({listed(BAR_SORT_COLUMNS)}))"
    buckets = (
        clean_bars(bars)
        .groupBy(*bucket_keys)
        .agg(*named(last=last_bar, n_bars="count(*)"))
    )
    measures = (f"last.{name} AS {name}" for name in MEASURE_COLUMNS)
    return buckets.selectExpr(*bucket_keys, "last.ts AS last_ts", *measures, "n_bars")


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Downsample to one bar per series and UTC hour. Supports streaming."""
    bucketed = with_columns(
        bars.where("ts IS NOT NULL"), bucket_start="window(ts, '1 hour')"
    )
    downsampled = downsample_bars(bucketed, [*SERIES_KEY, "bucket_start"])
    return with_columns(downsampled, bucket_start="bucket_start.start")


def get_recent_bars(
    bars: DataFrame, lookbacks: Sequence[int], as_of: datetime | None
) -> DataFrame:
    """Return bars per series and lookback ending at ``as_of``: hourly up to 90 days, else daily."""
    end = instant(as_of) if as_of else "timestamp(NULL)"

    def in_lookback(days: int) -> str:
        return f"ts >= {seconds_before(end, days * DAY)}"

    def to_bucket(days: int) -> str:
        grain = HOUR if days <= MAX_HOURLY_LOOKBACK_DAYS else DAY
        start = floor_time("ts", grain)
        return struct(
            lookback_days=str(days), bucket_start=start, inside=in_lookback(days)
        )

    recent = bars.where(f"{in_lookback(max(lookbacks))} AND ts <= {end}")
    bucketed = recent.selectExpr(
        "*", f"inline({array(map(to_bucket, lookbacks))})"
    ).where("inside")
    return downsample_bars(bucketed, ["lookback_days", *SERIES_KEY, "bucket_start"])


def flag_snapshots(
    bars: DataFrame, snapshots: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column marking the bars in ``snapshots``, whose keys must be unique."""
    snapshot_lookup = broadcast_if_small(with_columns(snapshots, _listed="true"))
    return look_up(bars, snapshot_lookup, SNAPSHOT_KEY, "left").select(
        *bars.columns, *named(**{flag_column: "_listed IS NOT NULL"})
    )


def get_latest_snapshot_bars(bars: DataFrame) -> DataFrame:
    """Return the bars from each series' latest extraction, regardless of its age."""
    latest = bars.groupBy(*SERIES_KEY).agg(
        *named(extraction_time="max(extraction_time)")
    )
    return look_up(bars, latest, SNAPSHOT_KEY, "left_semi").select(*bars.columns)


def with_snapshot_name(bars: DataFrame, prefix: str = "raw") -> DataFrame:
    """Prepend ``snapshot_name``: asset and UTC extraction time, e.g. ``raw_abc_20250130_000512``."""
    name = f"concat_ws('_', '{prefix}', coin_id, {format_utc_timestamp('extraction_time')})"
    return bars.selectExpr(f"{name} AS snapshot_name", "*")


def content_hash(columns: Sequence[str]) -> str:
    """Build a SQL aggregate that hashes a multiset of rows, regardless of order or partitioning.

    Row hashes are summed exactly; unlike XOR, a sum also detects a row that is added twice.
    Spark's hash skips nulls, so each value is preceded by a null indicator.
    """
    hash_inputs = ", ".join(
        f"isnull({quoted(name)}), {quoted(name)}" for name in columns
    )
    hash_sum = f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0)))"
    return f"md5(concat_ws(':', count(*), {hash_sum}))"


def manifest(
    df: DataFrame,
    keys: Sequence[str] = SNAPSHOT_KEY,
    hash_columns: Sequence[str] = ("ts", *MEASURE_COLUMNS),
    **aggregates: str,
) -> DataFrame:
    """Compute each snapshot's row count, time range, content hash and any extra ``aggregates``."""
    return df.groupBy(*keys).agg(
        *named(
            n_rows="count(*)",
            first_ts="min(ts)",
            last_ts="max(ts)",
            content_hash=content_hash(hash_columns),
            **aggregates,
        )
    )


def get_changed_versions(
    current: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the manifest rows with new or changed content, assigning the next ``version_no``."""
    previous = known.select(*keys, "version_no", *named(known_hash="content_hash"))
    changed = current.join(previous, list(keys), "left").where(
        "NOT content_hash <=> known_hash"
    )
    return changed.select(
        *current.columns, *named(version_no="coalesce(version_no, 0) + 1")
    )


def deduplicate_fetched_bars(fetched: DataFrame) -> DataFrame:
    """Keep the latest bar per series and timestamp, by fetch time, response and array position."""
    order_by = ", ".join(f"{name} DESC" for name in FETCH_PRECEDENCE)
    valid_bars = fetched.where("ts IS NOT NULL").select(
        *BAR_COLUMNS, "response_id", "point_no"
    )
    return top_n_per_key(valid_bars, BAR_KEY, order_by)


def deduplicate_stored_bars(stored: DataFrame) -> DataFrame:
    """Deduplicate overlapping snapshots, keeping the latest extraction per series and timestamp."""
    order_by = ", ".join(
        f"{name} DESC" for name in ("extraction_time", *MEASURE_COLUMNS)
    )
    valid_bars = clean_bars(stored).where("ts IS NOT NULL").select(*BAR_COLUMNS)
    return with_columns(
        top_n_per_key(valid_bars, BAR_KEY, order_by),
        response_id="bigint(NULL)",
        point_no="int(NULL)",
        merge_action="'kept'",
    )


def build_history_upserts(
    history: DataFrame, stored: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``history`` from stored and fetched bars, with ``merge_action``.

    A stored bar has a null ``response_id`` and nulls sort lowest, so a fetched bar wins ties.
    """
    incoming = with_columns(
        deduplicate_fetched_bars(fetched), merge_action="'inserted'"
    )
    incoming = with_columns(
        incoming.unionByName(deduplicate_stored_bars(stored)), is_held="false"
    )
    bar_struct = f"struct({listed([*FETCH_PRECEDENCE, *MEASURE_COLUMNS])})"
    aggregates = named(
        winner=f"max({bar_struct})",
        was_stored="bool_or(merge_action != 'inserted')",
        held_bar=f"max(IF(is_held, {bar_struct}, NULL))",
        held_action="max(IF(is_held, merge_action, NULL))",
    )
    candidates = with_columns(history, is_held="true").unionByName(incoming)
    action = (
        "IF(winner.response_id IS NULL, 'kept', IF(was_stored, 'updated', 'inserted'))"
    )
    merged = with_columns(
        candidates.groupBy(*BAR_KEY).agg(*aggregates), merge_action=action
    )
    changed = merged.where("NOT (winner <=> held_bar AND merge_action <=> held_action)")
    return changed.select(*BAR_KEY, "winner.*", "merge_action").select(*history.columns)
