"""Read the warehouse and export tables with their declared schemas."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll import schema
from tillroll.operators.rows import ensure_min_partitions, union_all
from tillroll.schema import Table
from tillroll.session import configure
from tillroll.sources.editions import Editions
from tillroll.sources.files import read_parquet
from tillroll.sources.keyed_table import KeyedTable

# A job's input: a directory with one ``NAME.parquet`` per table, the output directory of another
# job, or a mapping of table names to DataFrames (catalog tables, for example).
Source = str | Mapping[str, DataFrame]


def keyed(table: Table) -> KeyedTable:
    """Return a ``KeyedTable`` that merges on the first key column, replacing all rows with that key together."""
    return KeyedTable(table.name, table.schema, table.key[:1], table.layout)


class Tables:
    """Lazy access to the tables of one source."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = configure(spark)
        self.source = source

    def path_of(self, table: Table) -> str:
        """Return the path of the latest snapshot. A published edition takes precedence over a standalone file."""
        return self._stored(table)[0]

    def read(self, table: Table) -> DataFrame:
        """Read a table, applying any changes written by merges and streams."""
        if isinstance(self.source, Mapping):
            return self.source[table.name].select(table.columns)
        return self._read_folder(table, table.schema)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table with its stored schema rather than its declared schema."""
        return (
            self.source[table.name]
            if isinstance(self.source, Mapping)
            else self._read_folder(table, None)
        )

    def _read_folder(self, table: Table, schema: str | None) -> DataFrame:
        path, has_changes = self._stored(table)
        if has_changes:
            return keyed(table).read(Editions(self.spark, self.source))
        return read_parquet(self.spark, [path], schema)

    def _stored(self, table: Table) -> tuple[str, bool]:
        snapshot_paths, change_paths = keyed(table).stored_paths(
            Editions(self.spark, self.source)
        )
        return (
            snapshot_paths[0]
            if snapshot_paths
            else f"{self.source}/{table.name}.parquet"
        ), bool(change_paths)

    def export_lines(self, *raw_tables: Table) -> DataFrame:
        """Return the lines of the given raw tables (default: all), tagged with ``source_table`` and ready to parse."""
        lines = union_all(
            self.read(table).withColumn("source_table", lit(table.name))
            for table in raw_tables or schema.RAW_EXPORTS
        )
        return ensure_min_partitions(lines, "file_path", "line_no")

    @cached_property
    def export_files(self) -> DataFrame:
        return self.read(schema.EXPORT_FILES)

    @cached_property
    def users(self) -> DataFrame:
        return self.read(schema.DIM_USER)

    @cached_property
    def cpgs(self) -> DataFrame:
        return self.read(schema.DIM_CPG)

    @cached_property
    def brands(self) -> DataFrame:
        return self.read(schema.DIM_BRAND)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read(schema.DIM_DATE)

    @cached_property
    def receipts(self) -> DataFrame:
        return self.read(schema.FACT_RECEIPT)

    @cached_property
    def items(self) -> DataFrame:
        return self.read(schema.FACT_RECEIPT_ITEM)
