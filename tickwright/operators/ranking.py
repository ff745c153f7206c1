"""Select the top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickwright.functions.sql import listed, with_columns


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked by the SQL ``order_by`` clause.

    If ``rank_column`` is given, the 1-based row number is added under that name.

    Filtering directly on ``row_number`` lets Spark apply the limit in every map task, so a hot
    key sends at most ``limit`` rows per task through the shuffle.
    """
    row_number = f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order_by})"
    top_rows = with_columns(df, _rank=row_number).where(f"_rank <= {limit}")
    return (
        top_rows.withColumnRenamed("_rank", rank_column)
        if rank_column
        else top_rows.drop("_rank")
    )
