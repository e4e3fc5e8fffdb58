"""Forecasts of daily scan volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from tillroll.clock import to_date_id
from tillroll.functions.dates import date_sequence, real_date
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# Half-life, in days, of the exponential decay weights used to fit the trend.
TREND_HALF_LIFE = 120


def daily_scan_forecast(
    spark: SparkSession,
    source: Source,
    train_from: date = date(2023, 1, 1),
    train_until: date = date(2024, 10, 23),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily receipt counts per category after ``train_until``, alongside the ``actual`` counts.

    Each category's model is a recency-weighted linear trend multiplied by a day-of-week seasonal factor.
    Both have closed-form solutions, so all categories are fitted at once by aggregation.
    """
    end_date = train_until + timedelta(days=horizon_days)
    volumes = materialize(_daily_volumes(Tables(spark, source), train_from, end_date))
    series = (
        volumes.filter(col("scan_date") <= train_until)
        .select("category")
        .distinct()
        .withColumn(
            "scan_date",
            explode(date_sequence(f"DATE '{train_from}'", f"DATE '{end_date}'")),
        )
        .join(volumes, ["category", "scan_date"], "left")
        .fillna({"actual": 0})
        .withColumns(
            {
                "day": datediff("scan_date", lit(train_until)),
                "weekday": dayofweek("scan_date"),
            }
        )
    )
    return (
        _with_forecast(series)
        .filter("day > 0")
        .select("category", "scan_date", "actual", "forecast")
    )


def _daily_volumes(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    scans = tables.receipts.filter(
        col("scan_date_id").between(to_date_id(start_date), to_date_id(end_date))
    )
    categories = (
        tables.brands.filter("category IS NOT NULL")
        .select("brand_id", "category")
        .distinct()
    )
    receipt_categories = (
        lookup(tables.items, categories, "brand_id")
        .select("receipt_id", "category")
        .distinct()
    )
    return (
        lookup(
            receipt_categories,
            scans.select("receipt_id", "scan_date_id").distinct(),
            "receipt_id",
        )
        .groupBy("category", "scan_date_id")
        .agg(count("*").alias("actual"))
        .select("category", real_date("scan_date_id").alias("scan_date"), "actual")
    )


def _with_forecast(series: DataFrame) -> DataFrame:
    """Fit on rows with ``day <= 0`` and add ``forecast`` to every row. Window partitions hold one row per day."""
    by_category = Window.partitionBy("category")
    observed = when(col("day") <= 0, col("actual"))
    weekday_factor = avg(observed).over(
        Window.partitionBy("category", "weekday")
    ) / avg(observed).over(by_category)
    seasonal = series.withColumn(
        "factor", coalesce(weekday_factor, lit(1.0))
    ).withColumns(
        {
            "level": try_divide(observed, "factor"),
            "weight": expr(
                f"if(day <= 0 AND factor > 0, factor * pow(2, day / {TREND_HALF_LIFE}), NULL)"
            ),
        }
    )
    moments = {
        "mean_day": "day",
        "mean_level": "level",
        "mean_day_level": "day * level",
        "mean_day_day": "day * day",
    }
    weighted_means = {
        name: F.sum(expr(f"weight * {term}")).over(by_category)
        / F.sum("weight").over(by_category)
        for name, term in moments.items()
    }
    slope = "coalesce(try_divide(mean_day_level - mean_day * mean_level, mean_day_day - mean_day * mean_day), 0)"
    forecast = expr(f"greatest(mean_level + {slope} * (day - mean_day), 0) * factor")
    return seasonal.withColumns(weighted_means).withColumn("forecast", forecast)
