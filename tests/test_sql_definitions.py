"""Tests that each query with a plain SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from tests.support.tables import assert_same_rows
from tillroll.cli import COMMANDS
from tillroll.sql_definitions import get_sql_definitions


@pytest.mark.parametrize("name", get_sql_definitions())
def test_query_matches_sql_definition(spark, dataset, name):
    assert_same_rows(
        COMMANDS[name](spark, dataset.folder), dataset.sql(get_sql_definitions()[name])
    )
