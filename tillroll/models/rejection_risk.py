"""Predict the rejection risk of new receipts."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from tillroll.functions.dates import real_date
from tillroll.functions.money import item_spend
from tillroll.functions.sketches import row_fingerprint
from tillroll.models.features import feature_vector, signed_log
from tillroll.quality.checks import DEFAULT_THRESHOLDS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# Use only features available at scan time. Nulls are imputed as 0.
FEATURES = {
    "scan_delay": signed_log("gap_days"),
    "scanned_late": f"gap_days > {DEFAULT_THRESHOLDS.max_scan_gap_days}",
    "scanned_before_purchase": "gap_days < 0",
    "undated": "gap_days IS NULL",
    "spend": signed_log("total_spent"),
    "high_spend": f"total_spent > {DEFAULT_THRESHOLDS.max_total_spent}",
    "total_above_items": f"total_spent - calculated_total > {DEFAULT_THRESHOLDS.total_tolerance}",
    "total_below_items": f"calculated_total - total_spent > {DEFAULT_THRESHOLDS.total_tolerance}",
    "basket_size": "log1p(item_rows)",
    "no_items": "item_rows IS NULL",
    "count_differs": "purchased_item_count <> item_rows",
    "has_doubtful_item": "doubtful_items > 0",
    "has_corrected_item": "corrected_items > 0",
    "unbranded_share": "unbranded_items / item_rows",
}


def rejection_risk_model(
    spark: SparkSession, source: Source, train_before: int = 20240801
) -> DataFrame:
    """Train on receipts scanned before the date id ``train_before`` and predict rejection ``risk`` for the rest.

    The model is a logistic regression on ``FEATURES``. Only accepted and rejected receipts without conflicting
    duplicate rows are used. The true label is returned as ``rejected`` for model evaluation.
    """
    tables = Tables(spark, source)
    examples = materialize(
        _build_examples(_get_labelled_receipts(tables.receipts), tables.items)
    )
    dataset = examples.withColumns(
        {"features": feature_vector(list(FEATURES)), "label": F.expr("int(rejected)")}
    )
    is_training = col("scan_date_id") < train_before
    train_df = dataset.filter(is_training)
    test_df = dataset.filter(~is_training)

    n_train, n_rejected = train_df.selectExpr("count(*)", "count_if(rejected)").first()
    if 0 < n_rejected < n_train:
        # With so few features, iteratively reweighted least squares needs far fewer passes than a gradient method.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, tol=0.001, predictionCol="risk"
        )
        scored = regression.fit(train_df).transform(test_df)
    else:
        # A classifier needs both classes in the training set; fall back to the Laplace-smoothed rejection rate.
        scored = test_df.withColumn("risk", lit((n_rejected + 1) / (n_train + 2)))
    return scored.select("receipt_id", "rejected", "risk")


def _get_labelled_receipts(receipts: DataFrame) -> DataFrame:
    label = F.expr(
        "CASE receipt_status WHEN 'REJECTED' THEN true WHEN 'ACCEPTED' THEN false END"
    )
    columns = (
        "rejected",
        "purchase_date_id",
        "scan_date_id",
        "total_spent",
        "purchased_item_count",
    )
    return (
        receipts.withColumns(
            {"rejected": label, "fingerprint": row_fingerprint(receipts.columns)}
        )
        .groupBy("receipt_id")
        .agg(
            F.expr("min(fingerprint) = max(fingerprint) AS rows_agree"),
            *(F.max(name).alias(name) for name in columns),
        )
        .filter("rows_agree")
        .dropna(subset=["receipt_id", "scan_date_id", "rejected"])
    )


def _build_examples(receipts: DataFrame, items: DataFrame) -> DataFrame:
    baskets = items.groupBy("receipt_id").agg(
        count("*").alias("item_rows"),
        F.sum(item_spend()).alias("calculated_total"),
        count_if("needs_review").alias("doubtful_items"),
        count("user_flagged_barcode").alias("corrected_items"),
        F.expr("count_if(brand_id IS NULL) AS unbranded_items"),
    )
    return (
        receipts.join(baskets, "receipt_id", "left")
        .withColumn(
            "gap_days",
            datediff(real_date("scan_date_id"), real_date("purchase_date_id")),
        )
        .selectExpr(
            "receipt_id",
            "scan_date_id",
            "rejected",
            *(
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in FEATURES.items()
            ),
        )
    )
