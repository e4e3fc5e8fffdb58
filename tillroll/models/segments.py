"""Segment users by scanning behaviour."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, log1p

from tillroll.clock import to_date_id, now
from tillroll.concurrency import map_concurrently
from tillroll.functions.dates import real_date
from tillroll.functions.money import money_sum
from tillroll.models.features import feature_vector, standardize
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

RFM_COLUMNS = ("recency_days", "receipt_count", "total_spend")

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 3


def user_segments(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    n_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster users by the recency, frequency and monetary value (RFM) of their scans up to ``as_of``.

    K-means runs on log-transformed, standardized features so that heavy users don't dominate the
    clustering. Segment numbers are arbitrary labels.
    """
    as_of = as_of or now()
    users = materialize(_compute_rfm(Tables(spark, source).receipts, as_of))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    log_features = {f"log_{column}": log1p(column) for column in RFM_COLUMNS}
    scaled = standardize(users.withColumns(log_features), list(log_features))
    dataset = scaled.withColumn("features", feature_vector(list(log_features)))
    estimators = [
        KMeans(
            k=n_segments,
            seed=seed + offset,
            maxIter=50,
            tol=0.005,
            predictionCol="segment",
        )
        for offset in range(_NUM_INITIALIZATIONS)
    ]
    models = map_concurrently(
        spark, lambda estimator: estimator.fit(dataset), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(dataset).select(*users.columns, "segment")


def _compute_rfm(receipts: DataFrame, as_of: datetime) -> DataFrame:
    """Compute RFM metrics per user.

    Receipts are deduplicated per user using their maximum total; null or negative totals count as 0.
    """
    return (
        receipts.filter(col("scan_date_id") <= to_date_id(as_of))
        .withColumn("scan_date", real_date("scan_date_id"))
        .dropna(subset=["user_id", "receipt_id", "scan_date"])
        .groupBy("user_id", "receipt_id")
        .agg(
            F.max("scan_date").alias("scan_date"),
            expr("greatest(max(total_spent), 0) AS spend"),
        )
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of.date()), F.max("scan_date")).alias("recency_days"),
            count("*").alias("receipt_count"),
            money_sum("spend").alias("total_spend"),
        )
    )
