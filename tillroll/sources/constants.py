"""Small literal DataFrames that can be evaluated without starting a Python worker."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def constant_rows(spark: SparkSession, rows: list[dict[str, object]]) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as those a report must include even for empty input."""
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer recognize it as empty and prune it from plans."""
    return spark.createDataFrame([], schema).limit(0)
