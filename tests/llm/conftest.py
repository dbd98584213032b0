"""Fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tickerloom.session import default_settings


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Split small inputs across many partitions and Arrow batches to mimic large inputs."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with default_settings(spark, spark_conf):
        yield
