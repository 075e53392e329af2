"""Shared Spark session and test data fixtures."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.session import get_spark
from tests.tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = get_spark(
        "bidloom-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and tuples."""

    def make_df(ddl, rows):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return make_df


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, with enough clicks to train a model."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small edge-case tables: nulls, ties, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write and checkpoint during the test."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    return plans
