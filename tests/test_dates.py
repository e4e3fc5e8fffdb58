"""Test date ID parsing against Python's ``datetime.date``."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.tables import collect_tuples
from tillroll.functions.dates import real_date


def as_date(date_id: int) -> date | None:
    try:
        return (
            date(date_id // 10000, date_id // 100 % 100, date_id % 100)
            if len(str(date_id)) == 8
            else None
        )
    except ValueError:
        return None


def test_date_id_parsing_matches_python(spark, source):
    ids = [
        year * 10000 + mmdd
        for year in (999, 1000, 1582, 1900, 2000, 2023, 9999, 10000)
        for mmdd in range(1400)
    ]
    ids += [0, -20240101, 2**63 - 1, -(2**63)]
    receipts_df = spark.read.parquet(
        f"{source(fact_receipt=[{'scan_date_id': n} for n in ids])}/fact_receipt.parquet"
    )
    dates_df = receipts_df.select(
        "scan_date_id", real_date("scan_date_id").alias("day")
    )
    assert dict(collect_tuples(dates_df)) == {
        date_id: as_date(date_id) for date_id in ids
    }
    assert (
        dates_df.filter(col("day").isNotNull() & (F.year("day") == 2000)).count() == 366
    )
