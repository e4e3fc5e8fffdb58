"""Helpers for evaluating named SQL conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in input order."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return expr(f"array_except(array({name_exprs}), array(string(NULL)))")
