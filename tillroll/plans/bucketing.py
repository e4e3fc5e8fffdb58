"""Bucket both fact tables by receipt, so that queries can join or aggregate items without shuffling them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, spark_partition_id

from tillroll.operators.rows import union_all
from tillroll.schema import FACTS
from tillroll.sources.tables import Source, Tables


def bucket_facts_by_receipt(
    spark: SparkSession,
    source: Source,
    database: str,
    buckets: int = 4096,
    files_per_bucket: int = 16,
) -> DataFrame:
    """Copy both fact tables to new catalog tables bucketed by ``receipt_id``, and return their row counts.

    The declared layout sorts receipts by user, so joining them to items shuffles both tables. Querying these
    copies instead (a source may map names to ``spark.table`` results) avoids shuffling the items. Each bucket is
    written by several tasks, so a hot receipt id doesn't cause a straggler. The target tables must not exist.
    """
    tables = Tables(spark, source)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    bucket = pmod(F.hash("receipt_id"), lit(buckets))
    row_counts = []
    for fact in FACTS:
        name = f"{database}.{fact.name}"
        (
            tables.read(fact)
            .withColumn("share", spark_partition_id() % files_per_bucket)
            .repartition(buckets * files_per_bucket, bucket, "share")
            .drop("share")
            .write.bucketBy(buckets, "receipt_id")
            .saveAsTable(name)
        )
        row_counts.append(
            spark.table(name).select(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
        )
    return union_all(row_counts)
