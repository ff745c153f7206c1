"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import os
import random
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.sources import store
from tickwright.sources.schemas import TABLE_SCHEMAS
from tickwright.statements import load_statement

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
NAN, INF = math.nan, math.inf


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(**offset: float) -> datetime:
    """Return a UTC timestamp offset from the start of 2025, e.g. ``at(hours=3)``."""
    return START + timedelta(**offset)


def random_walk(n_bars: int, coin: str = "coin", seed: int = 0) -> list[dict]:
    """Generate valid hourly bars for one series, all with the same extraction time."""
    rng = random.Random(seed)
    price = 45_000.0
    bars = []
    for hour in range(n_bars):
        price += rng.gauss(0, 100)
        measures = dict(
            market_cap=rng.uniform(8e11, 9e11), volume=rng.uniform(1e9, 2e9)
        )
        timestamps = dict(ts=at(hours=hour), extraction_time=at(days=4))
        bars.append(
            dict(coin_id=coin, vs_currency="usd", price=price, **measures, **timestamps)
        )
    return bars


def metric_scrapes(*offsets_s: int) -> list[dict]:
    """Build successful metric scrape logs for one model at offsets in seconds from ``START``."""
    base_row = dict(
        model_name="m", endpoint="/metrics", http_method="GET", status_code=200
    )
    return [
        dict(base_row, line_id=offset_s, ts=at(seconds=offset_s))
        for offset_s in offsets_s
    ]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_input_file(
    data_dir: Path, table_name: str, rows: list[dict] | pa.Table
) -> str:
    """Append a Parquet part file to an input table and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(data_dir)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a small DataFrame as dicts with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    if order_by:
        table = table.sort_by([(name, "ascending") for name in order_by])
    return table.to_pylist()


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column of a small DataFrame, sorted by the given columns."""
    return [record[name] for record in records(df, *order_by)]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scanned_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Record the table name of each file scan planned by actions within a ``with`` block."""
    table_names = []

    def track_scans(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            table_names.extend(
                re.findall(r"/(\w+)(?:\.parquet|/\d{6}-[\w.-]+)\]", plan)
            )
            return action(df, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    full_path_conf = {"spark.sql.maxMetadataStringLength": 10_000}
    with pytest.MonkeyPatch.context() as patch, settings(spark, full_path_conf):
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(df_class, name, track_scans(getattr(df_class, name)))
        patch.setattr(store, "write_files", track_scans(store.write_files))
        yield table_names


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, parameter: str, check: Callable
) -> Iterator[dict]:
    """Run ``check`` concurrently for each value of ``parameter`` in the module's selected tests.

    Jobs on tiny tables spend most of their time waiting, so running a few concurrently greatly
    reduces the total runtime. Each test then only retrieves the result of its own future.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    test_params = (test.callspec.params for test in tests if hasattr(test, "callspec"))
    values = dict.fromkeys(
        params[parameter] for params in test_params if parameter in params
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {value: pool.submit(check, value) for value in values}
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL and return the result."""
    return run_sql(load_statement(query_name), str(data_dir))


def assert_matches_sql(query, spark: SparkSession, data_dir, *args) -> pa.Table:
    """Run a query, assert that its result matches the reference SQL, and return the result."""
    result = query(spark, str(data_dir), *map(str, args)).toArrow()
    assert_same_table(result, run_reference_sql(query.__name__, data_dir))
    return result


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match within float tolerance, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sort_fields = sorted(
        (field for field in actual.schema if not pa.types.is_nested(field.type)),
        key=lambda field: pa.types.is_floating(field.type),
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for i, (actual_value, expected_value) in enumerate(
            zip(_to_python_values(actual[name]), _to_python_values(expected[name]))
        ):
            if not _close(actual_value, expected_value):
                row = actual.slice(i, 1).to_pylist()[0]
                raise AssertionError(
                    f"{name} is {actual_value!r}, expected {expected_value!r}, in {row}"
                )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {normalize_type(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_python_values(values: pa.ChunkedArray) -> list:
    return (
        values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
    ).to_pylist()


def _close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-12)
    return got == wanted
