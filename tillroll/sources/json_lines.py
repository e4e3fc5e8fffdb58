"""Read and write JSON-lines files as rows of ``file_path``, ``line_no`` and ``line``.

A file may be plain or compressed. It may also be a directory of ``part-*`` files, which is how Spark writes
one large file from many tasks; the parts are then treated as one logical file, ordered by part number.
"""

import re
from collections.abc import Sequence
from posixpath import basename, relpath
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from tillroll.concurrency import map_concurrently
from tillroll.operators.joins import broadcast_if_small
from tillroll.schema import RAW_RECEIPTS
from tillroll.session import configure
from tillroll.sources import files
from tillroll.sources.constants import constant_rows, create_empty_df

_BYTE_ORDER_MARK = "\ufeff"
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*$"
_FILE_PARTITION_PATTERN = r"/file_path=([^/]*)$"


def read_json_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all lines, including blank ones, with zero-based line numbers per file.

    Large files are read in parallel splits. A first pass counts the lines in each split; a line number is
    then the line count of the preceding splits plus the offset within its own, so the text is neither sorted
    nor shuffled. A byte-order mark (BOM) is preserved in its line. A missing path raises an error.
    """
    if not paths:
        return create_empty_df(spark, RAW_RECEIPTS.schema)
    _pin_split_size(configure(spark))
    text_df = spark.read.text(
        [files.escape_glob(path) for path in dict.fromkeys(paths)]
    )
    lines = text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "value AS line",
    )
    splits = (
        lines.groupBy("uri", "split_start")
        .agg(count("*").alias("line_count"), F.min("row_id").alias("first_row_id"))
        .withColumn("file_path", _file_path(col("uri")))
        .transform(_with_skipped_boms, text_df.inputFiles())
    )
    part_number = regexp_extract("uri", _PART_FILE_PATTERN, 1).try_cast("bigint")
    file_window = Window.partitionBy("file_path").orderBy(
        part_number, "uri", "split_start"
    )
    first_line_no = F.sum("line_count").over(file_window) - col("line_count")
    split_offsets = broadcast_if_small(
        splits.withColumn("first_line_no", first_line_no)
    )
    line_no = """if(row_id - first_row_id BETWEEN 0 AND line_count - 1,
                    row_id - first_row_id + first_line_no,
                    raise_error('The files or their split settings changed while they were being read.'))"""
    return lines.join(split_offsets, ["uri", "split_start"], "left").selectExpr(
        "file_path",
        f"{line_no} AS line_no",
        "if(row_id = first_row_id, concat_ws('', mark, line), line) AS line",
    )


def write_json_lines(lines: DataFrame, folder: str) -> None:
    """Write each file's lines in order, as part files under ``folder/file_path=NAME``.

    Range partitioning spreads a large file over many tasks. Reading the parts restores the original file names.
    """
    (
        lines.repartitionByRange("file_path", "line_no")
        .sortWithinPartitions("file_path", "line_no")
        .select("file_path", "line")
        .write.partitionBy("file_path")
        .text(folder)
    )


def list_file_paths(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the ``file_path`` of each file that ``read_json_lines`` would read, including empty files."""
    listing = (
        spark.read.text([files.escape_glob(path) for path in paths]).inputFiles()
        if paths
        else []
    )
    return {_listed_file_path(uri) for uri in listing}


def find_json_lines(spark: SparkSession, folder: str) -> dict[str, str]:
    """List data files recursively, mapping each path relative to ``folder`` to its logical file name."""
    root = urlsplit(files.qualify_path(spark, folder), allow_fragments=False).path
    listing = (
        spark.read.option("recursiveFileLookup", True)
        .text(files.escape_glob(folder))
        .inputFiles()
    )
    return {
        relpath(unquote(urlsplit(uri).path), root): basename(_listed_file_path(uri))
        for uri in listing
    }


def _with_skipped_boms(splits: DataFrame, listing: Sequence[str]) -> DataFrame:
    """Add a ``mark`` column with the BOM that Spark's reader silently strips from the start of a file or part."""
    spark = splits.sparkSession
    bom_bytes = _BYTE_ORDER_MARK.encode()
    paths = list(map(_normalize_listed_path, listing))
    headers = map_concurrently(
        spark, lambda path: files.read_first_bytes(spark, path, len(bom_bytes)), paths
    )
    bom_rows = [
        {"path": path, "split_start": 0, "mark": _BYTE_ORDER_MARK}
        for path, header in zip(paths, headers)
        if header == bom_bytes
    ]
    if not bom_rows:
        return splits.withColumn("mark", lit(None).cast("string"))
    splits_with_path = splits.withColumn(
        "path", regexp_replace(_unquote(col("uri")), "^([^/]*):///", "$1:/")
    )
    return splits_with_path.join(
        constant_rows(spark, bom_rows), ["path", "split_start"], "left"
    ).drop("path")


def _normalize_listed_path(uri: str) -> str:
    """Percent-decode a URI from a file listing and collapse the triple slash used for local paths."""
    return unquote(uri).replace(":///", ":/", 1)


def _listed_file_path(uri: str) -> str:
    """Return the logical file path for a listed URI. This is the Python equivalent of ``_file_path``."""
    base_path = re.sub(_PART_FILE_PATTERN, "", _normalize_listed_path(uri))
    partition_match = re.search(_FILE_PARTITION_PATTERN, base_path)
    return unquote(partition_match[1]) if partition_match else base_path


def _file_path(uri: Column) -> Column:
    """Return the logical file path. A part file maps to its directory or its ``file_path`` partition value."""
    base_path = regexp_replace(_unquote(uri), _PART_FILE_PATTERN, "")
    partition_value = _unquote(regexp_extract(base_path, _FILE_PARTITION_PATTERN, 1))
    return when(base_path.rlike(_FILE_PARTITION_PATTERN), partition_value).otherwise(
        base_path
    )


def _unquote(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _pin_split_size(spark: SparkSession) -> None:
    """Pin the split size so both passes see the same splits; the default varies with the number of executors."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
