"""Session-scoped fixtures for the Spark session and shared input table directories."""

import json

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import at, write_input_file, random_walk, sample_dir
from tickwright.operators.charts import CHART_ARRAYS
from tickwright.session import build_session

# Disable the optimising JIT compiler: its overhead outweighs the speedup on tiny inputs.
JIT_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The UTC+05:45 offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JIT_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the sample data directory for the smallest scale factor."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Write small tables of mostly edge-case rows and return their directory."""
    input_dir = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables().items():
        write_input_file(input_dir, name, rows)
    return str(input_dir)


@pytest.fixture(scope="session")
def learnable(spark, tmp_path_factory):
    """Write the edge-case tables plus random walks at varied price scales, as bars and charts."""
    tables = generate_edge_case_tables()
    for walk_id, scale in enumerate((1e-6, 0.1, 0.4, 1.0), start=1):
        bars = random_walk(150, f"walk-{walk_id}", seed=walk_id)
        bars = [bar | {"price": bar["price"] * scale} for bar in bars]
        chart = {
            array_name: [[bar["ts"].timestamp() * 1000, bar[measure]] for bar in bars]
            for measure, array_name in CHART_ARRAYS.items()
        }
        response = dict(
            response_id=-walk_id, endpoint="market_chart", fetched_at=at(days=7)
        )
        response |= dict(http_status=200, payload=json.dumps(chart))
        tables["market_bars"] += bars
        tables["source_responses"].append(bars[0] | response)
    input_dir = tmp_path_factory.mktemp("learnable")
    for name, rows in tables.items():
        write_input_file(input_dir, name, rows)
    return str(input_dir)
