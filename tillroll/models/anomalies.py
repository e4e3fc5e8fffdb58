"""Score receipt anomalies relative to the user and basket, rather than against fixed thresholds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillroll.functions.dates import real_date
from tillroll.functions.money import item_spend
from tillroll.models.features import signed_log, standardize
from tillroll.operators.joins import lookup
from tillroll.quality.items import median_prices
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# Behavioural signals are compared with the user's other receipts.
BEHAVIOUR_SIGNALS = {
    "spend": signed_log("total_spent"),
    "basket_size": "log1p(coalesce(item_rows, 0))",
    "scan_delay": signed_log("datediff(scan_date, purchase_date)"),
    "daily_volume": "ln(scans_that_day)",
}

# Inconsistencies use the global baseline, so repeating them can't make them normal. Only positive deviations count.
INCONSISTENCY_SIGNALS = {
    "item_price": "oddest_price",
    "total_gap": f"abs({signed_log('total_spent')} - {signed_log('calculated_total')})",
    "account": "double(NOT coalesce(scan_date >= signed_up, is_known_user, false))",
}

SIGNALS = BEHAVIOUR_SIGNALS | INCONSISTENCY_SIGNALS

# Each user's baseline is shrunk towards the global baseline, a prior weighted as this many receipts.
PRIOR_RECEIPTS = 10
_MIN_PRICES_PER_BARCODE = 5


def receipt_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score and its main contributing signal for every receipt id.

    Each of the ``SIGNALS`` becomes a column ``NAME_z``: its z-score against the baseline, or 0 if unknown.
    User baselines are leave-one-out, so an outlier can't mask itself. ``anomaly_score`` is the L2 norm of the
    z-scores, and ``main_reason`` is the signal with the largest absolute z-score.
    """
    signals = standardize(
        materialize(_compute_signals(Tables(spark, source))), list(SIGNALS)
    )
    baselines = signals.groupBy("user_id").agg(
        *(_moments(name).alias(f"{name}_of_user") for name in BEHAVIOUR_SIGNALS)
    )
    z_scores = {
        name: (
            _deviation_from_user_baseline(name)
            if name in BEHAVIOUR_SIGNALS
            else f"greatest({name}, 0)"
        )
        for name in SIGNALS
    }
    score = f"sqrt({' + '.join(f'{name}_z * {name}_z' for name in SIGNALS)})"
    magnitudes = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in SIGNALS
    )
    return (
        lookup(signals, baselines, "user_id", "left")
        .selectExpr(
            "receipt_id",
            "user_id",
            *(f"coalesce({z}, 0) AS {name}_z" for name, z in z_scores.items()),
        )
        .selectExpr(
            "receipt_id",
            "user_id",
            f"{score} AS anomaly_score",
            f"if({score} > 0, greatest({magnitudes}).name, NULL) AS main_reason",
            *(f"{name}_z" for name in SIGNALS),
        )
    )


def _moments(signal: str) -> Column:
    return F.expr(
        f"struct(count({signal}) AS n, sum({signal}) AS total, sum({signal} * {signal}) AS squares)"
    )


def _deviation_from_user_baseline(signal: str) -> str:
    """Return SQL for a signal's z-score against the user's leave-one-out baseline.

    The signal is standardized, so the prior has mean 0 and variance 1. Receipts without a user use the prior alone.
    """
    effective_n = f"({signal}_of_user.n - 1 + {PRIOR_RECEIPTS})"
    mean = f"(({signal}_of_user.total - {signal}) / {effective_n})"
    mean_square = f"({signal}_of_user.squares - {signal} * {signal} + {PRIOR_RECEIPTS}) / {effective_n}"
    return f"coalesce(try_divide({signal} - {mean}, sqrt(greatest({mean_square} - {mean} * {mean}, 0))), {signal})"


def _compute_signals(tables: Tables) -> DataFrame:
    receipts = (
        tables.receipts.filter("receipt_id IS NOT NULL")
        .groupBy("receipt_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max("total_spent").alias("total_spent"),
            F.max(real_date("purchase_date_id")).alias("purchase_date"),
            F.max(real_date("scan_date_id")).alias("scan_date"),
        )
    )
    baskets = (
        lookup(
            tables.items,
            median_prices(tables.items, _MIN_PRICES_PER_BARCODE),
            "barcode",
            "left",
        )
        .groupBy("receipt_id")
        .agg(
            count("*").alias("item_rows"),
            F.sum(item_spend()).alias("calculated_total"),
            F.expr(
                f"max(abs({signed_log('final_price')} - {signed_log('median_price')})) AS oddest_price"
            ),
        )
    )
    daily_scans = tables.receipts.groupBy(
        "user_id", real_date("scan_date_id").alias("scan_date")
    ).agg(count_distinct("receipt_id").alias("scans_that_day"))
    accounts = tables.users.groupBy("user_id").agg(
        F.expr("date(min(created_date)) AS signed_up"), lit(True).alias("is_known_user")
    )
    enriched = lookup(
        receipts.join(baskets, "receipt_id", "left"),
        daily_scans,
        ["user_id", "scan_date"],
        "left",
    )
    return lookup(enriched, accounts, "user_id", "left").selectExpr(
        "receipt_id",
        "user_id",
        *(f"{expr} AS {name}" for name, expr in SIGNALS.items()),
    )
