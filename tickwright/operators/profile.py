"""Data profiling for raw bars (per series) and wide feature tables (per column).

Wide tables are unpivoted to long format, one row per cell. This keeps the generated code small and
lets a single map-side aggregation handle any number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from tickwright.functions.numbers import is_finite, nan_to_null, sample_std
from tickwright.functions.sql import (
    array,
    double,
    named,
    quoted,
    struct,
    text,
    with_columns,
)
from tickwright.operators.features import as_double_array
from tickwright.operators.histograms import left_closed_bins, summarise_bins
from tickwright.operators.joins import (
    broadcast_if_small,
    look_up,
    estimate_num_partitions,
)
from tickwright.operators.quantiles import (
    SKETCH_ACCURACY,
    column_brackets,
    exact_quantile,
    quantiles_within_brackets,
    with_ranks,
)
from tickwright.operators.ranking import top_n_per_key
from tickwright.operators.sequences import Sequences, get_block_rows, has_hot_key
from tickwright.session import checkpoint
from tickwright.sources.local import records_to_df
from tickwright.sources.schemas import MEASURE_COLUMNS, SERIES_KEY

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A column belongs to every category with a keyword that is a substring of its name.
CATEGORY_KEYWORDS = {
    "lag": ("lag",),
    "rolling": ("rolling",),
    "time": ("hour", "day", "week", "month", "is_"),
    "technical": ("rsi", "macd", "bb_", "ema", "sma", "momentum", "volatility"),
}
BASE_COLUMNS = ("ts", "price", "market_cap")

_MEASURE_KEY = (*SERIES_KEY, "column_no")
_MOMENTS = {
    "n_values": "count(cell_value)",
    "mean_value": "avg(cell_value)",
    "std_value": sample_std("cell_value"),
    "min_value": "min(cell_value)",
    "max_value": "max(cell_value)",
}
_SUMMARY_COLUMNS = (
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    *QUARTILES,
    "max_value",
)


def categorize_column(name: str) -> str:
    """Return the comma-separated feature categories for a column name."""
    categories = [
        category
        for category, keywords in CATEGORY_KEYWORDS.items()
        if any(kw in name for kw in keywords)
    ]
    if name in BASE_COLUMNS:
        categories.append("base")
    return ",".join(categories) or "other"


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns not listed in ``exclude``."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def profile_missing_values(
    df: DataFrame,
    null_pct_threshold: float = 5.0,
    groups: DataFrame | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per column with its position, data type, null counts and categories.

    If ``groups`` (a DataFrame of keys) is given, each key is profiled, including keys with no rows.
    ``extra_aggs`` are computed in the same pass and must return arrays with one element per column.
    """
    keys = [] if groups is None else groups.columns
    dtypes = df.drop(*keys).dtypes
    non_null_counts = array(f"count({quoted(c)})" for c, _ in dtypes)
    counts_df = df.groupBy(*keys).agg(
        *named(n_rows="count(*)", filled=non_null_counts, **extra_aggs)
    )
    if keys:
        counts_df = with_columns(
            groups.join(counts_df, keys, "left"),
            n_rows="coalesce(n_rows, 0)",
            filled=f"coalesce(filled, array_repeat(0L, {len(dtypes)}))",
        )
    column_metadata = array(
        struct(
            column_name=text(name),
            column_no=str(column_no),
            data_type=text(dtype),
            categories=text(categorize_column(name)),
        )
        for column_no, (name, dtype) in enumerate(dtypes, start=1)
    )
    total_missing = (
        "aggregate(filled, 0L, (total, n) -> total + n_rows - n) AS total_missing"
    )
    null_count = "(n_rows - filled[column_no - 1])"
    null_pct = f"try_divide(100D * {null_count}, n_rows)"
    return (
        counts_df.selectExpr("*", total_missing)
        .selectExpr("*", f"inline({column_metadata})")
        .selectExpr(
            *keys,
            "column_name",
            "column_no",
            "data_type",
            f"{null_count} AS null_count",
            "filled[column_no - 1] AS non_null_count",
            f"{null_pct} AS null_pct",
            f"coalesce({null_pct} > {double(null_pct_threshold)}, false) AS flagged",
            "total_missing",
            "categories",
            *(f"{name}[column_no - 1] AS {name}" for name in extra_aggs),
        )
    )


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column per key."""
    moments_df = (
        _unpivot_columns(df, columns, keys)
        .groupBy(*keys, "column_no")
        .agg(*named(**_MOMENTS))
    )
    return moments_df.selectExpr(*keys, _column_name_expr(columns), *_MOMENTS)


def group_profiles(
    df: DataFrame, groups: DataFrame, may_be_hot: bool = True
) -> DataFrame:
    """Profile each non-key column for every key in ``groups``.

    Combines ``profile_missing_values`` with moments and exact quartiles. If no key exceeds the
    block size, pass ``may_be_hot=False`` to skip the count that detects hot keys.
    """
    keys = groups.columns
    columns = get_numeric_columns(df, exclude=keys)
    if may_be_hot and has_hot_key(df, keys):
        counts_df = profile_missing_values(df, groups=groups)
        summary_df = _summarize_by_rank(df, columns, keys)
        stats_df = summary_df.selectExpr(
            *keys, _column_name_expr(columns), *_SUMMARY_COLUMNS[1:]
        )
    else:
        quartiles_expr = _array_summary_expr(df, columns, keys)
        counts_df = profile_missing_values(df, groups=groups, _quartiles=quartiles_expr)
        counts_df = counts_df.select("*", "_quartiles.*").drop("_quartiles")
        stats_df = compute_column_moments(df, columns, keys)
    profiles = counts_df.join(stats_df, [*keys, "column_name"], "left")
    return profiles.select(
        *profiles.drop(*_SUMMARY_COLUMNS).columns, *_SUMMARY_COLUMNS[1:]
    )


def profile_totals(profiles: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Aggregate ``group_profiles`` output per key into totals, label statistics and categories."""
    label_aggs = {
        f"label_{name}": f"max(IF(column_name = {text(label)}, {name}_value, NULL))"
        for name in ("mean", "std", "min", "max")
    }
    total_aggs = named(
        n_rows="max(null_count + non_null_count)",
        n_columns="count(*)",
        total_missing="sum(null_count)",
        **label_aggs,
        listed="sort_array(collect_list(struct(column_no, column_name, categories)))",
    )
    category_cols = (
        "filter(listed, each -> find_in_set(kind, each.categories) > 0).column_name"
    )
    category_struct = struct(
        category="kind", n_columns=f"size({category_cols})", columns=category_cols
    )
    category_names = array(map(text, [*CATEGORY_KEYWORDS, "base", "other"]))
    totals_df = profiles.groupBy(*keys).agg(*total_aggs)
    return with_columns(
        totals_df, categories=f"transform({category_names}, kind -> {category_struct})"
    ).drop("listed")


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments and exact quartiles of each column over all rows, in three passes."""
    long_df = _unpivot_columns(df, columns).where("cell_value IS NOT NULL")
    moments_df = long_df.groupBy("column_no").agg(*named(**_MOMENTS))
    moments_by_column = {row.column_no: row.asDict() for row in moments_df.collect()}
    column_stats = [
        moments_by_column.get(i, {"column_no": i, "n_values": 0})
        for i in range(len(columns))
    ]
    non_null_counts = [moments["n_values"] for moments in column_stats]
    brackets_df = column_brackets(
        df, columns, non_null_counts, list(QUARTILES.values())
    )
    for column_no, brackets in brackets_df.collect():
        column_stats[column_no]["brackets"] = brackets
    schema = StructType([*moments_df.schema, brackets_df.schema["brackets"]])
    sketches_df = records_to_df(df.sparkSession, column_stats, schema)
    quartiles_df = quantiles_within_brackets(
        long_df, sketches_df, "column_no", "cell_value", QUARTILES
    )
    summary_df = sketches_df.join(quartiles_df, "column_no", "left")
    return summary_df.selectExpr(_column_name_expr(columns), *_SUMMARY_COLUMNS)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each column in one pass, with a rank error of at most 0.05%."""
    probabilities = array(double(pct / 100) for pct in percentiles)
    sketches_df = (
        _unpivot_columns(df, columns)
        .groupBy("column_no")
        .agg(
            *named(
                n_values="count(cell_value)",
                estimates=f"percentile_approx(cell_value, {probabilities}, {SKETCH_ACCURACY})",
            )
        )
    )
    return sketches_df.selectExpr(
        "*", "posexplode(estimates) AS (i, estimate)"
    ).selectExpr(
        _column_name_expr(columns),
        f"{array(map(str, percentiles))}[i] AS pct",
        "n_values",
        "estimate",
    )


def approx_distinct_counts(
    df: DataFrame, key: str, log2_entries: int = 14
) -> DataFrame:
    """Compute non-null and approximate distinct counts of each non-key column, grouped by ``key``.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect it. It is
    exact up to its nominal number of entries; beyond that, the error is about 0.8% by default.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name != key}
    value_exprs = (
        nan_to_null(quoted(name)) if dtype == "double" else quoted(name)
        for name, dtype in dtypes.items()
    )
    hashes = array(f"nvl2({expr}, xxhash64({expr}), NULL)" for expr in value_exprs)
    long_df = df.selectExpr(key, f"posexplode({hashes}) AS (column_no, cell_hash)")
    estimate_expr = (
        f"theta_sketch_estimate(theta_sketch_agg(cell_hash, {log2_entries}))"
    )
    counts_df = long_df.groupBy(key, "column_no").agg(
        *named(n_values="count(cell_hash)", distinct_estimate=estimate_expr)
    )
    return counts_df.selectExpr(
        key, _column_name_expr(list(dtypes)), "n_values", "distinct_estimate"
    )


def compute_series_statistics(bars: DataFrame) -> DataFrame:
    """Compute the time range, moments and exact quartiles per series and measure.

    Moments and quartiles use finite values only.
    """
    range_aggs = {"n_rows": "count(*)", "first_ts": "min(ts)", "last_ts": "max(ts)"}
    quartile_aggs = {
        name: exact_quantile("cell_value", q) for name, q in QUARTILES.items()
    }
    ranked_df = with_ranks(_sort_measures_by_value(bars))
    stats_df = ranked_df.groupBy(*_MEASURE_KEY).agg(*named(**_MOMENTS, **quartile_aggs))
    joined_df = _aggregate_per_measure(bars, range_aggs).join(
        stats_df, list(_MEASURE_KEY), "left"
    )
    return _with_measure_names(
        joined_df.fillna(0, ["n_values"]), *range_aggs, *_SUMMARY_COLUMNS
    )


def compute_series_distributions(bars: DataFrame) -> DataFrame:
    """Compute distribution statistics per series and measure.

    Includes counts of missing, infinite, distinct, zero and negative values, the 5th and 95th
    percentiles, and bias-corrected skewness and kurtosis.
    """
    invalid_aggs = {
        "n_missing": f"count_if({nan_to_null('{0}')} IS NULL)",
        "n_infinite": "count_if(abs({0}) = double('inf'))",
    }
    count_aggs = {
        "n_values": "count(*)",
        "n_distinct": "count_if(NOT cell_value <=> next_lower)",
        "n_zero": "count_if(cell_value = 0)",
        "n_negative": "count_if(cell_value < 0)",
    }
    n = "double(count(*))"
    is_constant = "min(cell_value) = max(cell_value)"
    skewness = f"sqrt({n} * ({n} - 1)) / ({n} - 2) * skewness(cell_value)"
    kurtosis = (
        f"({n} - 1) / (({n} - 2) * ({n} - 3)) * (({n} + 1) * kurtosis(cell_value) + 6)"
    )
    shape_aggs = {
        "p05": exact_quantile("cell_value", 0.05),
        "p95": exact_quantile("cell_value", 0.95),
        "skewness": f"CASE WHEN {n} < 3 THEN NULL WHEN {is_constant} THEN 0D ELSE {skewness} END",
        "kurtosis": f"CASE WHEN {n} < 4 THEN NULL WHEN {is_constant} THEN 0D ELSE {kurtosis} END",
    }
    ranked_df = with_ranks(
        _sort_measures_by_value(bars).with_previous(next_lower="cell_value")
    )
    stats_df = ranked_df.groupBy(*_MEASURE_KEY).agg(*named(**count_aggs, **shape_aggs))
    joined_df = _aggregate_per_measure(bars, invalid_aggs).join(
        stats_df, list(_MEASURE_KEY), "left"
    )
    return _with_measure_names(
        joined_df.fillna(0, list(count_aggs)), *invalid_aggs, *count_aggs, *shape_aggs
    )


def get_most_frequent_values(bars: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent finite values per series and measure, with relative frequencies.

    Ties are broken by ascending value.
    """
    counts_df = _value_counts(bars)
    top_values_df = top_n_per_key(
        counts_df, _MEASURE_KEY, "frequency DESC, cell_value", limit, "value_rank"
    )
    totals_df = _aggregate_per_measure(
        bars, {"n_values": f"count_if({is_finite('{0}')})"}
    )
    output_exprs = (
        "value_rank",
        "cell_value",
        "frequency",
        "frequency / n_values AS share",
    )
    return _with_measure_names(
        top_values_df.join(totals_df, list(_MEASURE_KEY)), *output_exprs
    )


def compute_series_histograms(bars: DataFrame, n_bins: int) -> DataFrame:
    """Compute an equal-width histogram per series and measure, omitting empty bins."""
    binned_df = left_closed_bins(
        _unpivot_finite_measures(bars), _MEASURE_KEY, "cell_value", n_bins
    )
    bins_df = summarise_bins(
        binned_df, _MEASURE_KEY, n_bins, keep_empty=False, n_values="count(*)"
    )
    return _with_measure_names(bins_df, "bin_no", "bin_low", "bin_width", "n_values")


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    return df.selectExpr(
        *keys, f"posexplode({as_double_array(columns)}) AS (column_no, cell_value)"
    )


def _array_summary_expr(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> str:
    """Build an aggregate expression returning an array of quartiles, one entry per non-key column.

    Quartiles are null for columns not in ``columns``. Each column's values are collected into a
    single sorted array, so use this only for groups of bounded size.
    """
    sorted_arrays = array(
        (
            f"sort_array(collect_list(double({quoted(c)})))"
            if c in columns
            else "array(double(NULL))"
        )
        for c in df.drop(*keys).columns
    )
    quartile_exprs = {}
    for name, q in QUARTILES.items():
        position = f"{double(q)} * (size(ordered) - 1)"
        lower, upper = (
            f"get(ordered, int({round_fn}({position})))"
            for round_fn in ("floor", "ceil")
        )
        quartile_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )
    return f"transform({sorted_arrays}, ordered -> {struct(**quartile_exprs)})"


def _summarize_by_rank(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute moments and exact quartiles for groups of any size, ranking hot keys in blocks."""
    long_df = _unpivot_columns(df, columns, keys).where("cell_value IS NOT NULL")
    group_keys = [*keys, "column_no"]
    quartile_aggs = {
        name: exact_quantile("cell_value", q) for name, q in QUARTILES.items()
    }
    ranked_df = with_ranks(Sequences.of(long_df, group_keys, ["cell_value"]))
    return ranked_df.groupBy(*group_keys).agg(*named(**_MOMENTS, **quartile_aggs))


def _column_name_expr(columns: Sequence[str]) -> str:
    return f"{array(map(text, columns))}[column_no] AS column_name"


def _with_measure_names(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*SERIES_KEY, _column_name_expr(MEASURE_COLUMNS), *columns)


def _aggregate_per_measure(bars: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Aggregate per series and measure without unpivoting; ``{0}`` is the measure placeholder."""
    measure_aggs = array(
        struct(
            column_no=str(i),
            **{name: sql.format(measure) for name, sql in templates.items()},
        )
        for i, measure in enumerate(MEASURE_COLUMNS)
    )
    per_series_df = bars.groupBy(*SERIES_KEY).agg(*named(measures=measure_aggs))
    return per_series_df.selectExpr(*SERIES_KEY, "inline(measures)")


def _unpivot_finite_measures(bars: DataFrame) -> DataFrame:
    return _unpivot_columns(bars, MEASURE_COLUMNS, SERIES_KEY).where(
        is_finite("cell_value")
    )


def _value_counts(bars: DataFrame) -> DataFrame:
    """Compute the ``frequency`` of each finite value, bounding the number of values per task.

    Measures have high cardinality, so map-side aggregation during the scan would hold a whole file
    split in memory. Bars are repartitioned first instead. A series that fits in one block is counted
    directly. Hot series are salted, and their partial counts are repartitioned by value and summed.
    """
    spark = bars.sparkSession
    block_rows = get_block_rows(spark)
    hot_keys = bars.groupBy(*SERIES_KEY).count().where(f"count > {block_rows}")
    hot_keys = checkpoint(
        with_columns(hot_keys, _n_parts=f"ceil(count / {block_rows})")
    )
    n_hot_keys, n_hot_rows = hot_keys.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    joined_df = look_up(
        bars, broadcast_if_small(hot_keys.drop("count"), n_hot_keys), SERIES_KEY, "left"
    )

    def count_values(
        df: DataFrame, keys: Sequence[str], n_partitions: int
    ) -> DataFrame:
        long_df = _unpivot_columns(
            df.select(*keys, *MEASURE_COLUMNS).repartition(n_partitions, *keys),
            MEASURE_COLUMNS,
            keys,
        )
        grouped = long_df.where(is_finite("cell_value")).groupBy(
            *keys, "column_no", "cell_value"
        )
        return grouped.agg(*named(frequency="count(*)"))

    n_partitions = estimate_num_partitions(spark, bars.count() - n_hot_rows, block_rows)
    unsalted_counts = count_values(
        joined_df.where("_n_parts IS NULL"), SERIES_KEY, n_partitions
    )
    if not n_hot_keys:
        return unsalted_counts
    n_partitions = estimate_num_partitions(spark, n_hot_rows, block_rows)
    salted_df = with_columns(
        joined_df.where("_n_parts IS NOT NULL"), _part="pmod(xxhash64(*), _n_parts)"
    )
    partial_counts = count_values(
        salted_df, [*SERIES_KEY, "_n_parts", "_part"], n_partitions
    )
    salted_by_value_df = with_columns(
        partial_counts, _part="pmod(xxhash64(cell_value), _n_parts)"
    )
    partition_keys = [*_MEASURE_KEY, "_part"]
    grouped = salted_by_value_df.repartition(n_partitions, *partition_keys).groupBy(
        *partition_keys, "cell_value"
    )
    return unsalted_counts.unionByName(
        grouped.agg(*named(frequency="sum(frequency)")).drop("_part")
    )


def _sort_measures_by_value(bars: DataFrame) -> Sequences:
    is_skewed = has_hot_key(bars, SERIES_KEY)
    return Sequences.of(
        _unpivot_finite_measures(bars), _MEASURE_KEY, ["cell_value"], is_skewed
    )
