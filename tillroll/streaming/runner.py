"""Read export lines as a stream and publish each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from posixpath import split

from pyspark.sql import DataFrame

from tillroll.operators.rows import union_all
from tillroll.schema import Table
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.files import escape_glob
from tillroll.sources.tables import Tables


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default it processes all available data and stops.

    Set ``every`` to a processing-time interval, such as ``"1 minute"``, to run until stopped.
    """

    every: str | None = None
    max_files_per_batch: int = 1000


DEFAULT_TRIGGER_CONFIG = TriggerConfig()


def read_raw_stream(
    tables: Tables, schedule: TriggerConfig, *raw_tables: Table
) -> DataFrame:
    """Read the Parquet files of the given raw tables as a single stream of lines."""
    spark = tables.spark
    reader = spark.readStream.option("maxFilesPerTrigger", schedule.max_files_per_batch)
    # By default, Spark silently skips files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    streams = []
    for table in raw_tables:
        parent_dir, name = split(tables.path_of(table))
        # A glob pattern lets the path refer to either a single file or a directory.
        streams.append(
            reader.schema(table.schema).parquet(f"{escape_glob(parent_dir)}/{{{name}}}")
        )
    # Repartition for parallelism: a batch is often a single file, and parsing costs far more than the shuffle.
    return union_all(streams).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path", "line_no"
    )


def run_stream(
    name: str,
    stream: DataFrame,
    output: Editions,
    schedule: TriggerConfig,
    process_batch: Callable[[DataFrame, Edition], object],
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and an edition to write its tables to.

    The edition is published only when ``process_batch`` returns, and Spark replays uncommitted batches.
    A replay therefore either starts from the same table state as the first attempt or is skipped. Progress is
    checkpointed under the stream's ``name``, so other streams and jobs may use the directory between its runs.
    """
    prefix = f"{name}-batch-"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"{prefix}{batch_id}"
        published_labels = (
            edition.label
            for edition in output.newest_first()
            if edition.label.startswith(prefix)
        )
        if next(published_labels, None) == label:
            # Already published, but stateful operators must still process the batch to commit their state.
            batch.write.format("noop").mode("append").save()
            return
        with output.publish(label) as edition:
            process_batch(batch, edition)

    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    with output.listed_once():
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .option("checkpointLocation", f"{output.folder}/_checkpoint/{name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
