"""Feature scaling helpers for values that span orders of magnitude."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col


def signed_log(expr: str) -> str:
    """Return SQL for a log transform that preserves zero and sign, since dirty totals and gaps can be negative."""
    return f"(signum({expr}) * log1p(abs({expr})))"


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and variance 1; constant columns become 0. Reads ``df`` twice."""
    moments = df.selectExpr(
        *(f"struct(avg({column}), stddev_pop({column}))" for column in columns)
    ).first()
    scaled = {
        column: (col(column) - (mean or 0)) * (1 / stddev if stddev else 0)
        for column, (mean, stddev) in zip(columns, moments)
    }
    return df.withColumns(scaled)


def feature_vector(columns: Sequence[str]) -> Column:
    return array_to_vector(array(*columns))
