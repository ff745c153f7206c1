"""Fixtures that make small inputs exercise the code paths used for large inputs."""

import pytest

ARROW_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(ARROW_BATCH_ROWS_CONF, "7")
    yield
    spark.conf.unset(ARROW_BATCH_ROWS_CONF)
