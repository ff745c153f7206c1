"""Design matrices and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tickwright.functions.numbers import total
from tickwright.functions.sql import array, listed, named, quoted, with_columns
from tickwright.operators.features import as_double_array
from tickwright.operators.joins import broadcast_if_small, look_up
from tickwright.operators.sequences import Sequences
from tickwright.session import checkpoint
from tickwright.sources.schemas import SERIES_KEY

DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 42


def build_design_matrix(
    df: DataFrame, features: Sequence[str], label_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols``, a ``features`` array and a ``label``. Expects no missing values."""
    columns = named(
        features=as_double_array(features), label=f"double({quoted(label_col)})"
    )
    return df.select(*keep_cols, *columns)


def build_zero_filled_matrix(
    df: DataFrame, features: Sequence[str], label_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Build a design matrix from labeled rows, imputing null features with 0.

    ``n_filled`` counts the imputed values in each row.
    """
    columns = named(
        features=array(f"coalesce(double({quoted(name)}), 0D)" for name in features),
        label=quoted(label_col),
        n_filled=total([f"int({quoted(name)} IS NULL)" for name in features]),
    )
    return df.where(f"{quoted(label_col)} IS NOT NULL").select(*keep_cols, *columns)


def split_by_time(
    series: Sequences, test_share: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Add ``split_pos`` and ``split_name``, holding out each series' latest rows for testing."""
    split_expr = (
        f"IF(split_pos < _n - {_ceil_fraction_expr(test_share, '_n')}, 'train', 'test')"
    )
    return with_columns(_with_split_position(series), split_name=split_expr).drop("_n")


def find_test_boundaries(
    df: DataFrame, test_share: float = DEFAULT_TEST_FRACTION, may_be_hot: bool = True
) -> DataFrame:
    """Return each series' first test ``row_no`` under ``split_by_time``, as ``first_test_row``.

    Only the key columns are read, so a wide stored table can be split without sorting full rows.
    """
    series = Sequences.of(
        df.select(*SERIES_KEY, "row_no"), SERIES_KEY, ["row_no"], may_be_hot
    )
    test_df = split_by_time(series, test_share).where("split_name = 'test'")
    return test_df.groupBy(*SERIES_KEY).agg(*named(first_test_row="min(row_no)"))


def split_stored_by_time(
    df: DataFrame, test_share: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Add ``split_name`` to a stored table as ``split_by_time`` would, sorting only key columns."""
    boundaries = broadcast_if_small(checkpoint(find_test_boundaries(df, test_share)))
    split_expr = "IF(row_no < first_test_row, 'train', 'test')"
    return with_columns(
        look_up(df, boundaries, SERIES_KEY), split_name=split_expr
    ).drop("first_test_row")


def split_randomly(
    df: DataFrame,
    id_cols: Sequence[str],
    test_share: float = DEFAULT_TEST_FRACTION,
    keys: Sequence[str] = SERIES_KEY,
    seed: int = DEFAULT_SEED,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add ``n_test`` and ``split_name``, with exact split sizes per key (or globally if no keys).

    Rows are ordered by a seeded hash of ``id_cols``, which must uniquely identify a row. The split
    is therefore independent of file layout and partitioning, and deterministic across task retries.
    """
    hashed = with_columns(df, _draw=f"xxhash64({seed}L, {listed(id_cols)})", _pool="0")
    shuffled = Sequences.of(
        hashed, keys or ["_pool"], ["_draw", *id_cols], may_be_hot, costly=True
    )
    n_test = _ceil_fraction_expr(test_share, "_n")
    split_cols = named(
        n_test=n_test, split_name=f"IF(split_pos < {n_test}, 'test', 'train')"
    )
    return _with_split_position(shuffled).select(*df.columns, *split_cols)


def split_pooled_randomly(
    df: DataFrame,
    id_cols: Sequence[str],
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name`` as ``split_randomly`` would with no keys. Requires integer ``id_cols``.

    Only the ID columns are sorted to find the last test row, which avoids shuffling the wide rows.
    """
    sort_key = array([f"xxhash64({seed}L, {listed(id_cols)})", *map(quoted, id_cols)])
    split_ids = split_randomly(df.select(*id_cols), id_cols, test_share, (), seed)
    cutoff = (
        split_ids.where("split_name = 'test'").selectExpr(f"max({sort_key})").first()[0]
        or []
    )
    is_test = f"{sort_key} <= {array(f'{value}L' for value in cutoff)}"
    return with_columns(df, split_name=f"IF({is_test}, 'test', 'train')")


def with_cv_segments(series: Sequences, n_folds: int) -> DataFrame:
    """Split each series into ``n_folds + 1`` consecutive segments, numbered from 0 in ``segment``.

    Cross-validation fold ``i`` trains on segments 0 to ``i`` and tests on segment ``i + 1``.
    Remainder rows go to the first segment. Series with fewer rows than segments are dropped.
    """
    fold_size = f"(_n DIV {n_folds + 1})"
    numbered = _with_split_position(series).where(f"{fold_size} > 0")
    segment = f"int(greatest({n_folds} - (_n - 1 - split_pos) DIV greatest({fold_size}, 1), 0))"
    return with_columns(numbered, segment=segment).drop("_n", "split_pos")


def _with_split_position(series: Sequences) -> DataFrame:
    return series.with_length("_n").rows("split_pos")


def _ceil_fraction_expr(fraction: float, count: str) -> str:
    """Build SQL for ``ceil(fraction * count)``, using integer math so rounding cannot add a row."""
    if not 0 < fraction < 1:
        raise ValueError("the test share must lie between 0 and 1")
    ratio = Fraction(fraction).limit_denominator(10_000)
    return f"(({count} * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator})"
