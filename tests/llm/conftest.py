"""Small tables for the corpus operators."""

import pytest


@pytest.fixture
def table(spark):
    """Rows as a DataFrame over several partitions."""

    def make(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return make
