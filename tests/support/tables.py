"""Write small tables, query them with DuckDB, and compare results."""

from collections import Counter
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillroll.schema import EXPORT_FILES, RAW_EXPORTS, WAREHOUSE, Table
from tillroll.sources.constants import create_empty_df
from tillroll.sources.editions import Edition

ALL_TABLES = (*WAREHOUSE, EXPORT_FILES, *RAW_EXPORTS)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in table.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    assert set(rows_by_table) <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def add_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add any columns of the table schema that ``df`` lacks, filled with nulls."""
    return df.unionByName(
        create_empty_df(df.sparkSession, table.schema), allowMissingColumns=True
    )


def make_export_rows(file_path: str, *lines: str) -> list[dict]:
    """Build raw table rows from the lines of one export file."""
    return [
        {"file_path": file_path, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]


class Dataset:
    """A folder of Parquet tables, read with DuckDB and PyArrow independently of Spark."""

    def __init__(self, folder: str):
        self.folder = folder

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for table in ALL_TABLES:
            connection.read_parquet(f"{self.folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection

    def sql(self, query: str) -> list[dict]:
        result = self._database.sql(query)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]

    def rows(self, *table_names: str) -> list[dict]:
        return [
            row
            for name in table_names
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row[column] for column in columns or row) for row in collect_dicts(df)
    ]


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""
    actual_counts = Counter(
        map(
            _normalize_value,
            collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))
    missing = list((expected_counts - actual_counts).elements())
    unexpected = list((actual_counts - expected_counts).elements())
    assert (
        not missing and not unexpected
    ), f"{len(missing)} rows missing, like {missing[:3]}; {len(unexpected)} unexpected, like {unexpected[:3]}"


def assert_files_sorted(edition: Edition, table: Table) -> None:
    """Assert that rows are sorted by ``table.layout`` across all part files, read in file name order."""
    part_files = sorted(Path(edition.path_of(table.name)).glob("part-*"))
    rows = [
        row
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]
    sort_keys = [
        [(row[column] is not None, row[column]) for column in table.layout]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted(
                (name, _normalize_value(field_value))
                for name, field_value in value.items()
            )
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
