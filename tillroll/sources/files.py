"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.constants import create_empty_df


def _resolve_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names_descending(
    spark: SparkSession, directory: str, pattern: str
) -> Iterator[str]:
    """Yield entry names matching a glob pattern in descending order, or nothing if the directory doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def list_names(spark: SparkSession, directory: str) -> set[str]:
    fs, hadoop_path = _resolve_path(spark, directory)
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file; fail if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, decompressing it as Spark's text reader would."""
    sc = spark.sparkContext
    fs, hadoop_path = _resolve_path(spark, path)
    codec_factory_cls = getattr(
        sc._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_cls(sc._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


def create_temporary_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent_dir}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory before exit, but only if ``create_temporary_folder`` created it in this application."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType | None = None
) -> DataFrame:
    """Read Parquet paths without glob expansion. ``paths`` may be empty if a schema is provided."""
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(escape_glob, paths))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
