"""Atomic, versioned publishing of a job's tables on plain Parquet.

Every run writes a new numbered directory, an *edition*, and commits it by writing a completion marker last::

    output/
      edition-00000001-run/table=findings/part-*.parquet
      edition-00000001-run/_COMPLETE
      edition-00000002-run/table=findings/...              (uncommitted, so never read)

Readers load each table from the latest committed edition that contains it. A rerun therefore replaces earlier
output atomically, an interrupted run leaves the previous output visible, and a job may read and write the same
directory. Nothing is overwritten or deleted; ``plans.superseded_tables`` lists what an operator may remove.
Only one job may write to an output directory at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.concurrency import map_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import create_scratch_dir

_COMPLETION_MARKER = "_COMPLETE"

# Suffix added to a keyed table's name when an edition contains only its changed keys.
CHANGES = ".changes"


class Edition:
    """A version of a job's output, containing the tables written by one run."""

    def __init__(self, spark: SparkSession, output_dir: str, number: int, label: str):
        self.spark = spark
        self.number = number
        self.label = label
        self.path = f"{output_dir}/edition-{number:08d}-{quote(label, safe='')}"
        self._schemas: dict[str, StructType] = {}
        self._final_contents: set[str] = set()

    def path_of(self, table: str) -> str:
        return f"{self.path}/table={table}"

    def is_complete(self) -> bool:
        """Return whether the edition is committed. A committed edition is immutable, so its listing is cached."""
        if not self._final_contents and _COMPLETION_MARKER in (
            contents := files.list_names(self.spark, self.path)
        ):
            self._final_contents = contents
        return bool(self._final_contents)

    def holds(self, table: str) -> bool:
        if self._final_contents:
            return f"table={table}" in self._final_contents
        return files.exists(self.spark, self.path_of(table))

    def tables(self) -> list[str]:
        """Return the table names in a committed edition."""
        return sorted(
            name.removeprefix("table=")
            for name in self._final_contents
            if name.startswith("table=")
        )

    def read(self, table: str) -> DataFrame:
        return files.read_parquet(
            self.spark, [self.path_of(table)], self._schemas.get(table)
        )

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path_of(table))
        self._schemas[table] = df.schema
        return self.read(table)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return DataFrames backed by the written files."""
        written_dfs = map_concurrently(
            self.spark, lambda table: self.write(table, tables[table]), tables
        )
        return dict(zip(tables, written_dfs))

    def write_split(self, df: DataFrame, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Write all of ``tables`` in a single pass by partitioning ``df`` on its ``table`` column."""
        df.write.mode("append").partitionBy("table").parquet(self.path)
        empty_df = df.drop("table").limit(0)
        for table in tables:
            self._schemas[table] = empty_df.schema
            if not self.holds(table):
                self.write(table, empty_df)
        return {table: self.read(table) for table in tables}


class Editions:
    """A versioned output directory. Defaults to a scratch directory that lasts until the application exits."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or create_scratch_dir(spark)
        self._known: list[Edition] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the edition listing instead of refreshing it on every read. Only safe for the directory's writer."""
        self._known = list(self._listed())[::-1]
        try:
            yield
        finally:
            self._known = None

    def _started(self) -> Iterator[Edition]:
        return self._listed() if self._known is None else reversed(self._known)

    def _listed(self) -> Iterator[Edition]:
        for name in files.list_names_descending(self.spark, self.folder, "edition-*-*"):
            _, number, label = name.split("-", 2)
            yield Edition(self.spark, self.folder, int(number), unquote(label))

    def newest_first(self) -> Iterator[Edition]:
        """Iterate over committed editions, newest first."""
        return (edition for edition in self._started() if edition.is_complete())

    def holding(self, table: str) -> Iterator[Edition]:
        """Iterate over committed editions that contain ``table``, newest first."""
        return (edition for edition in self.newest_first() if edition.holds(table))

    def read(self, table: str) -> DataFrame:
        """Read the latest published version of a table."""
        for edition in self.newest_first():
            if edition.holds(table):
                return edition.read(table)
            if edition.holds(table + CHANGES):
                raise ValueError(
                    f"{table} was last updated by key; read it through Tables or its KeyedTable."
                )
        raise FileNotFoundError(
            f"No complete edition in {self.folder} has the table {table}."
        )

    def read_appended(self, table: str, schema: str | StructType) -> DataFrame:
        """Read an append-only table across all committed editions."""
        return files.read_parquet(
            self.spark,
            [edition.path_of(table) for edition in self.holding(table)],
            schema,
        )

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[Edition]:
        """Start an edition and commit it only if the ``with`` block exits without an exception."""
        number = next((edition.number for edition in self._started()), 0) + 1
        edition = Edition(self.spark, self.folder, number, label)
        yield edition
        files.create_file(self.spark, f"{edition.path}/{_COMPLETION_MARKER}")
        if self._known is not None:
            self._known.append(edition)

    def publish_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables as one edition and return DataFrames backed by the written files."""
        with self.publish() as edition:
            return edition.write_all(tables)

    def publish_once(
        self, label: str, write_fn: Callable[[Edition], object]
    ) -> Edition:
        """Publish idempotently: reuse a committed edition with this label, or write a new one with ``write_fn``."""
        for edition in self.newest_first():
            if edition.label == label:
                return edition
        with self.publish(label) as edition:
            write_fn(edition)
        return edition
