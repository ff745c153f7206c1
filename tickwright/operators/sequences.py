"""Skew-aware window operations: row numbering, lag/lead, running totals and forward fills.

A window partitioned by key processes each key in a single task. That is the cheapest plan for
regular keys, but it does not scale to a key that holds a third of the table. Rows are therefore
counted per key first:

* Regular keys use plain windows: one shuffle and one sort.
* Hot keys are range-partitioned, numbered from per-partition offsets, and split into blocks of
  ``spark.tickwright.blockRows`` rows. Windows run per block. Dependencies between blocks are
  handled by replicating adjacent rows or by joining one carry-over value per block.

Both paths give the same result. Without hot keys, the only overhead is the count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import double, listed, named, quoted, with_columns
from tickwright.operators.joins import broadcast_if_small, look_up
from tickwright.session import checkpoint

BLOCK_ROWS_SETTING = "spark.tickwright.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

POSITION = "_position"
_LENGTH = "_length"
_BLOCK = "_block"

_MAX_UNSPLIT_BLOCKS = 20
_MAX_SORT_PARTITIONS = 100_000

# Maximum natural log of the ratio between two discount weights in a block. The weights are
# centered on 1, so this keeps them between 1e-110 and 1e110.
_MAX_LOG_WEIGHT_SPAN = 505
# A discount factor below exp(-_LOG_UNDERFLOW) underflows to zero in double precision.
_LOG_UNDERFLOW = 746


def get_block_rows(spark: SparkSession) -> int:
    """Return the configured number of rows per block for hot keys."""
    block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    if block_rows < 2:
        raise ValueError(f"{BLOCK_ROWS_SETTING} must be at least 2")
    return block_rows


def max_discounted_block_rows(decay: float) -> int:
    """Return the largest block size at which ``with_discounted_sum`` cannot overflow."""
    return max(2, int(_MAX_LOG_WEIGHT_SPAN / -math.log(decay)))


def has_hot_key(
    df: DataFrame, keys: Sequence[str], block_rows: int | None = None
) -> bool:
    """Check whether any key needs splitting. Reads only key columns, with map-side aggregation."""
    return _compute_hot_key_threshold(df, keys, block_rows) is not None


class _RunningAggregate(NamedTuple):
    """SQL templates for a running aggregate that can be computed block by block."""

    running: str
    whole_block: str
    combine: str


_SUM = _RunningAggregate(
    "sum({})", "sum({})", "coalesce({carried} + {own}, {own}, {carried})"
)
_LAST_NON_NULL = _RunningAggregate(
    "last({}, true)",
    f"max_by({{0}}, {POSITION}) FILTER (WHERE {{0}} IS NOT NULL)",
    "coalesce({own}, {carried})",
)


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Expressions may reference the zero-based ``POSITION`` column.

    ``whole`` holds the rows of regular keys, and ``blocked`` holds the rows of hot keys, split
    into blocks. ``longest`` is the row count of the largest hot key.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block_rows: int
    longest: int
    whole: DataFrame | None
    blocked: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        may_be_hot: bool = True,
        costly: bool = False,
        block_rows: int | None = None,
    ) -> Sequences:
        """Order ``df`` within each key by the ``order_by`` columns, ascending with nulls last.

        Detecting and splitting hot keys reads ``df`` more than once, so set ``costly`` to
        checkpoint an expensive input first. If ``has_hot_key`` was already called on the source
        table, pass its result as ``may_be_hot``; False skips checkpointing, detection and
        splitting. An explicit ``block_rows`` is a hard limit: every key with more rows is split.
        """
        df = checkpoint(df) if may_be_hot and costly else df
        threshold = (
            _compute_hot_key_threshold(df, keys, block_rows) if may_be_hot else None
        )
        block_rows = block_rows or get_block_rows(df.sparkSession)
        hot_df, max_key_rows = None, 0
        if threshold is not None:
            df, hot_df, max_key_rows = _split_off_hot_keys(
                df, keys, order_by, threshold, block_rows
            )
        position = f"row_number() OVER ({_window_spec(keys, order_by)}) - 1L"
        regular_df = with_columns(df, **{POSITION: position})
        return cls(
            tuple(keys), tuple(order_by), block_rows, max_key_rows, regular_df, hot_df
        )

    def rows(self, position: str | None = None) -> DataFrame:
        """Return all rows as one DataFrame, with row positions in column ``position`` if given."""
        parts = [part for part in (self.whole, self.blocked) if part is not None]
        df = reduce(
            DataFrame.unionByName, [part.drop(_BLOCK, _LENGTH) for part in parts]
        )
        return (
            df.withColumnRenamed(POSITION, position) if position else df.drop(POSITION)
        )

    def with_columns(self, **expressions: str) -> Sequences:
        """Add columns that depend only on the current row."""
        add_columns = partial(with_columns, **expressions)
        return self._apply(add_columns, add_columns)

    def where(self, condition: str) -> Sequences:
        """Filter rows by ``condition`` and renumber their positions without re-sorting."""

        def filter_regular_keys(regular_df: DataFrame) -> DataFrame:
            position = f"row_number() OVER ({self._key_window}) - 1L"
            return with_columns(regular_df.where(condition), **{POSITION: position})

        def filter_hot_keys(hot_df: DataFrame) -> DataFrame:
            counts = hot_df.groupBy(*self.keys, _BLOCK).agg(
                *named(_n=f"count_if({condition})")
            )
            counts = checkpoint(counts)
            offsets = (
                self._of_summaries(counts).with_running_sums(_upto="_n").rows(_BLOCK)
            )
            lengths = counts.groupBy(*self.keys).agg(*named(_kept="sum(_n)"))
            position = f"_upto - _n + row_number() OVER ({self._block_window}) - 1"
            filtered = self._with_carried(
                hot_df.where(condition),
                look_up(offsets, lengths, self.keys),
                {POSITION: position, _LENGTH: "_kept"},
            )
            return with_columns(
                filtered, **{_BLOCK: f"{POSITION} DIV {self.block_rows}"}
            )

        return self._apply(filter_regular_keys, filter_hot_keys)

    def with_length(self, name: str) -> Sequences:
        """Add a column with the row count of each key."""
        count = f"count(*) OVER (PARTITION BY {listed(self.keys)})"
        return self._apply(
            lambda regular_df: with_columns(regular_df, **{name: count}),
            lambda hot_df: with_columns(hot_df, **{name: _LENGTH}),
        )

    def with_neighbours(
        self,
        window_fn: Callable[[DataFrame, str], DataFrame],
        before: int,
        after: int = 0,
    ) -> Sequences:
        """Add columns that depend on at most ``before`` preceding and ``after`` following rows.

        ``window_fn`` receives a DataFrame and the ``PARTITION BY ... ORDER BY ...`` clause to use.
        """

        def apply_per_block(hot_df: DataFrame) -> DataFrame:
            first_block = f"greatest({POSITION} - {after}, 0) DIV {self.block_rows}"
            last_block = f"({POSITION} + {before}) DIV {self.block_rows}"
            replicated = with_columns(
                hot_df, **{_BLOCK: f"explode(sequence({first_block}, {last_block}))"}
            )
            windowed = window_fn(replicated, self._block_window)
            return windowed.where(f"{_BLOCK} = {POSITION} DIV {self.block_rows}")

        return self._apply(lambda df: window_fn(df, self._key_window), apply_per_block)

    def with_previous(self, **expressions: str) -> Sequences:
        """Add the value of each expression, lagged by one row."""

        def add_lags(df: DataFrame, window: str) -> DataFrame:
            lagged = {
                name: f"lag({expr}) OVER ({window})"
                for name, expr in expressions.items()
            }
            return with_columns(df, **lagged)

        return self.with_neighbours(add_lags, before=1)

    def with_running_sums(self, **expressions: str) -> Sequences:
        """Add cumulative sums up to and including the current row."""
        return self._scan(_SUM, expressions)

    def with_last_known(self, **expressions: str) -> Sequences:
        """Forward-fill each expression with its last non-null value, with unbounded lookback."""
        return self._scan(_LAST_NON_NULL, expressions)

    def with_discounted_sum(self, name: str, term: str, decay: float) -> Sequences:
        """Add the sum of ``term`` over all preceding rows, weighted by ``decay^distance``.

        This solves a linear recurrence without a row-by-row loop: within a block it is a running
        sum of ``term[j] / decay^j``, times ``decay^i``. Each block's total is then propagated to
        subsequent blocks until its discount factor underflows to 0.
        """
        if self.block_rows > max_discounted_block_rows(decay):
            raise ValueError(
                f"blocks of {self.block_rows} rows overflow at a decay of {decay}"
            )
        size, base = self.block_rows, double(decay)
        offset = f"({POSITION} % {size})"
        weight = f"pow({base}, {size // 2} - {offset})"

        def local_sum_expr(window: str) -> str:
            frame = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            return f"coalesce(sum(({term}) * {weight}) OVER ({frame}), 0) / {weight}"

        def sum_per_block(hot_df: DataFrame) -> DataFrame:
            max_blocks = min(
                self._n_blocks, math.ceil(_LOG_UNDERFLOW / (-math.log(decay) * size))
            )
            carry_df = (
                hot_df.groupBy(*self.keys, _BLOCK)
                .agg(
                    *named(_total=f"sum(({term}) * pow({base}, {size - 1} - {offset}))")
                )
                .selectExpr("*", f"explode(sequence(1, {max_blocks})) AS _ahead")
                .groupBy(*self.keys, *named(**{_BLOCK: f"{_BLOCK} + _ahead"}))
                .agg(
                    *named(
                        _carried=f"sum(_total * pow({base}, (_ahead - 1) * {size}L))"
                    )
                )
            )
            expr = f"{local_sum_expr(self._block_window)} + coalesce(_carried, 0) * pow({base}, {offset} + 1)"
            return self._with_carried(hot_df, carry_df, {name: expr})

        return self._apply(
            lambda df: with_columns(df, **{name: local_sum_expr(self._key_window)}),
            sum_per_block,
        )

    def _scan(
        self, agg: _RunningAggregate, expressions: Mapping[str, str]
    ) -> Sequences:
        def running_exprs(window: str) -> dict[str, str]:
            frame = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
            return {
                name: f"{agg.running.format(e)} {frame}"
                for name, e in expressions.items()
            }

        def scan_per_block(hot_df: DataFrame) -> DataFrame:
            totals = {
                f"_carried_{n}": agg.whole_block.format(e)
                for n, e in expressions.items()
            }
            summaries = hot_df.groupBy(*self.keys, _BLOCK).agg(*named(**totals))
            cumulative = self._of_summaries(summaries)._scan(
                agg, {name: name for name in totals}
            )
            carry_df = with_columns(
                cumulative.rows(_BLOCK), **{_BLOCK: f"{_BLOCK} + 1"}
            )
            combined_exprs = {
                name: agg.combine.format(carried=f"_carried_{name}", own=local_expr)
                for name, local_expr in running_exprs(self._block_window).items()
            }
            return self._with_carried(hot_df, carry_df, combined_exprs)

        return self._apply(
            lambda df: with_columns(df, **running_exprs(self._key_window)),
            scan_per_block,
        )

    def _of_summaries(self, summaries: DataFrame) -> Sequences:
        """Build sequences from per-block summary rows, splitting again if they exceed one block."""
        df = summaries.withColumnRenamed(_BLOCK, POSITION)
        template = replace(
            self, order=(POSITION,), longest=self._n_blocks, whole=None, blocked=None
        )
        if self._n_blocks <= self.block_rows:
            return replace(template, whole=df)
        hot_df = with_columns(df, **{_BLOCK: f"{POSITION} DIV {self.block_rows}"})
        return replace(template, blocked=hot_df)

    def _with_carried(
        self, hot_df: DataFrame, carry_df: DataFrame, expressions: Mapping[str, str]
    ) -> DataFrame:
        """Join each block to its carry-over row and add the columns in ``expressions``.

        ``carry_df`` derives from ``hot_df``, so without the checkpoint each step would double the
        size of the query plan.
        """
        join_keys = [*self.keys, _BLOCK]
        joined = hot_df.join(checkpoint(carry_df), join_keys, "left")
        carry_columns = [name for name in carry_df.columns if name not in join_keys]
        joined = joined.select(*hot_df.columns, *carry_columns)
        return with_columns(joined, **expressions).drop(*carry_columns)

    def _apply(
        self,
        regular_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> Sequences:
        return replace(
            self,
            whole=None if self.whole is None else regular_fn(self.whole),
            blocked=None if self.blocked is None else hot_fn(self.blocked),
        )

    @property
    def _n_blocks(self) -> int:
        return math.ceil(self.longest / self.block_rows)

    @property
    def _key_window(self) -> str:
        return _window_spec(self.keys, self.order)

    @property
    def _block_window(self) -> str:
        return _window_spec((*self.keys, _BLOCK), (POSITION,))


def _window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    order_clause = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
    return f"PARTITION BY {listed(keys)} ORDER BY {order_clause}"


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*named(_n="count(*)"))


def _compute_hot_key_threshold(
    df: DataFrame, keys: Sequence[str], hard_limit: int | None
) -> int | None:
    """Return the row count above which a key is hot, or None if there are no hot keys.

    Splitting sorts a key's rows twice. It is worth the cost when the key exceeds both the block
    size and the average rows per core, or when it spans more than ``_MAX_UNSPLIT_BLOCKS`` blocks.
    """
    total_rows, max_key_rows = (
        _count_rows_per_key(df, keys).selectExpr("sum(_n)", "max(_n)").first()
    )
    if total_rows is None:
        return None
    block_rows = get_block_rows(df.sparkSession)
    rows_per_core = total_rows // df.sparkSession.sparkContext.defaultParallelism
    threshold = hard_limit or min(
        max(block_rows, rows_per_core), _MAX_UNSPLIT_BLOCKS * block_rows
    )
    return threshold if max_key_rows > threshold else None


def _split_off_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    threshold: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Return regular-key rows, hot-key rows split into blocks, and the largest key's row count."""
    key_counts = checkpoint(_count_rows_per_key(df, keys).where(f"_n > {threshold}"))
    n_keys, n_rows, max_key_rows = key_counts.selectExpr(
        "count(*)", "sum(_n)", "max(_n)"
    ).first()
    hot_keys = broadcast_if_small(key_counts.drop("_n"), n_keys)
    regular_df = df.join(hot_keys, list(keys), "left_anti").select(*df.columns)
    hot_df = df.join(hot_keys, list(keys), "left_semi").select(*df.columns)
    n_partitions = min(math.ceil(n_rows / block_rows), _MAX_SORT_PARTITIONS)
    numbered = _assign_row_positions(hot_df, keys, order_by, n_keys, n_partitions)
    return (
        regular_df,
        with_columns(numbered, **{_BLOCK: f"{POSITION} DIV {block_rows}"}),
        max_key_rows,
    )


def _assign_row_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_keys: int,
    n_partitions: int,
) -> DataFrame:
    """Add each row's position and its key's row count, using a distributed sort."""
    # _serial is a tiebreaker that lets the range partitioner split long runs of identical rows.
    # Both it and the sampled range bounds are nondeterministic, so each is checkpointed. This
    # keeps rows and offsets consistent even after executor loss.
    with_ids = checkpoint(with_columns(df, _serial="monotonically_increasing_id()"))
    sort_cols = [
        with_ids[name].asc_nulls_last() for name in (*keys, *order_by, "_serial")
    ]
    sorted_df = with_ids.repartitionByRange(
        n_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    partitioned = checkpoint(
        with_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    key_window = f"PARTITION BY {listed(keys)}"
    offsets = checkpoint(
        partitioned.groupBy(*keys, "_slice")
        .agg(*named(_n="count(*)", _first="min(_serial)"))
        .select(
            *keys,
            "_slice",
            *named(_shift=f"sum(_n) OVER ({key_window} ORDER BY _slice) - _n - _first"),
            *named(**{_LENGTH: f"sum(_n) OVER ({key_window})"}),
        )
    )
    # Keys and partitions are contiguous in sort order, giving at most n_keys + n_partitions pairs.
    joined = partitioned.join(
        broadcast_if_small(offsets, n_keys + n_partitions), [*keys, "_slice"]
    )
    return joined.select(*df.columns, _LENGTH, *named(**{POSITION: "_serial + _shift"}))
