"""A table that is updated by key without being rewritten on every update."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from tillroll.operators.joins import lookup
from tillroll.operators.rows import cluster_for_write, union_all
from tillroll.sources import files
from tillroll.sources.editions import CHANGES, Edition, Editions

# Minimum size counted per change set, since even a small one costs readers a file listing and a task.
MIN_CHANGE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class KeyedTable:
    """A full snapshot plus subsequent change sets, merged on read.

    An update replaces all rows for each key it contains. A row that fails the SQL predicate ``visible`` acts as a
    tombstone for its key. Rows are clustered by ``layout`` so that narrow range scans can skip most files.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    layout: tuple[str, ...] = ()
    visible: str = "true"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def exists(self, editions: Editions) -> bool:
        return bool(self.stored_paths(editions)[0])

    def read(self, editions: Editions, predicate: Column | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first update.

        ``predicate`` is pushed down to the scans. If a stored row matches it, so must later rows with the same key.
        """

        def scan(paths: list[str], schema: str) -> DataFrame:
            df = files.read_parquet(editions.spark, paths, schema)
            return df if predicate is None else df.filter(predicate)

        snapshot_paths, change_paths = self.stored_paths(editions)
        snapshot = scan(snapshot_paths, self.schema)
        return (
            self._reconcile(snapshot, scan(change_paths, self._changes_schema))
            if change_paths
            else snapshot
        )

    def replace(self, edition: Edition, df: DataFrame) -> None:
        """Overwrite the table with a new snapshot of the visible rows in ``df``."""
        edition.write(self.name, self._laid_out(df.filter(self.visible)))

    def add_changes(
        self, edition: Edition, updates: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Write only a change set: upsert ``updates`` and delete keys in ``removed`` that are not in ``updates``."""
        edition.write(
            self.name + CHANGES,
            self._laid_out(self._as_changes(edition, updates, removed)),
        )

    def upsert(
        self,
        editions: Editions,
        edition: Edition,
        updates: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert like ``add_changes``, but compact the change sets into the snapshot once they reach its size.

        A rewrite therefore costs about as much as the updates that triggered it, regardless of table size.
        """
        snapshot_paths, change_paths = self.stored_paths(editions)
        change_bytes = sum(
            max(files.size_in_bytes(editions.spark, path), MIN_CHANGE_BYTES)
            for path in change_paths
        )
        if not snapshot_paths:
            self.replace(edition, updates)
        elif change_bytes + MIN_CHANGE_BYTES < files.size_in_bytes(
            editions.spark, snapshot_paths[0]
        ):
            self.add_changes(edition, updates, removed)
        else:
            self.replace(
                edition,
                self._reconcile(
                    self.read(editions), self._as_changes(edition, updates, removed)
                ),
            )

    def stored_paths(self, editions: Editions) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of subsequent change sets.

        A standalone ``NAME.parquet`` is treated as older than all editions.
        """
        change_paths = []
        for edition in editions.newest_first():
            if edition.holds(self.name):
                return [edition.path_of(self.name)], change_paths
            if edition.holds(self.name + CHANGES):
                change_paths.append(edition.path_of(self.name + CHANGES))
        fallback_path = f"{editions.folder}/{self.name}.parquet"
        return (
            [fallback_path] if files.exists(editions.spark, fallback_path) else []
        ), change_paths

    @property
    def _changes_schema(self) -> str:
        return f"{self.schema}, _edition bigint, _visible boolean"

    def _as_changes(
        self, edition: Edition, updates: DataFrame, removed: DataFrame | None
    ) -> DataFrame:
        changes = [updates.withColumn("_visible", expr(self.visible))]
        if removed is not None:
            changes.append(removed.select(*self.key, lit(False).alias("_visible")))
        return union_all(changes).withColumn(
            "_edition", lit(edition.number).cast("bigint")
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return cluster_for_write(df, self.layout) if self.layout else df

    def _reconcile(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge changes into a snapshot, aggregating only changed keys. Struct keys make the joins null-safe."""
        snapshot, changes = (
            df.withColumn("_key", struct(*self.key)) for df in (snapshot, changes)
        )
        latest_editions = changes.groupBy("_key").agg(
            F.max("_edition").alias("_newest")
        )
        latest_rows = lookup(changes, latest_editions, "_key").filter(
            "_edition = _newest AND _visible"
        )
        return union_all(
            [lookup(snapshot, latest_editions, "_key", "left_anti"), latest_rows]
        ).select(self.columns)
