"""Build a Type 2 slowly changing user dimension to preserve the history that merges overwrite."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from tillroll.exports.staging import DELIVERY_ORDER
from tillroll.exports.typed import parse_users
from tillroll.functions.dates import epoch_days
from tillroll.operators.joins import lookup
from tillroll.operators.rows import latest_per_key, union_all
from tillroll.schema import RAW_USERS
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

TRACKED_COLUMNS = ("active", "role", "sign_up_source", "state")

_BEFORE_ANY_DAY = -(1 << 31)


def dim_user_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish each version of a user's attributes, valid from its first login until the next version's first login.

    Observations come from stored rows and all exported records, ordered by ``last_login`` with nulls first. They are
    deduplicated per user and login, keeping the last exported record, or else the stored row with the greatest
    tracked values. Reverting to earlier values creates a new version.

    Observations are sorted within each day, and only daily summaries are sorted across days, so no task has to sort
    all logins of a skewed user such as a kiosk account.
    """
    tables = Tables(spark, source)
    users = union_all(
        [tables.users, parse_users(tables.export_lines(RAW_USERS))]
    ).filter("user_id IS NOT NULL")
    users = users.select(
        "user_id",
        "last_login",
        *DELIVERY_ORDER,
        struct(*TRACKED_COLUMNS).alias("tracked")
    )
    observations = latest_per_key(
        users, ["user_id", "last_login"], [*DELIVERY_ORDER, "tracked"]
    )

    day_window = Window.partitionBy("user_id", "day").orderBy("last_login")
    runs = materialize(
        observations.withColumn(
            "day", coalesce(expr(epoch_days("last_login")), lit(_BEFORE_ANY_DAY))
        )
        .withColumn(
            "is_change", ~col("tracked").eqNullSafe(lag("tracked").over(day_window))
        )
        .filter("is_change")
        .withColumns(
            {
                "place": row_number().over(day_window),
                "next_in_day": lead("last_login").over(day_window),
            }
        )
    )
    versions = (
        lookup(runs, _get_change_days(runs), ["user_id", "day"])
        .filter("place > continued")
        .selectExpr(
            "user_id",
            "int(earlier_versions + place - continued) AS version",
            "tracked.*",
            "last_login AS valid_from",
            "coalesce(next_in_day, next_after_day) AS valid_to",
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
    with Editions(spark, output_dir).publish() as edition:
        return edition.write("dim_user_history", versions)


def _get_change_days(runs: DataFrame) -> DataFrame:
    """Return one summary row for each day on which a user has a new version.

    A run is a sequence of consecutive observations with the same tracked values. ``continued`` is 1 if the day's
    first run continues a version from an earlier day, otherwise 0.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    return (
        runs.groupBy("user_id", "day")
        .agg(
            count("*").alias("runs"),
            expr("min_by(tracked, place) AS opening"),
            expr("max_by(tracked, place) AS closing"),
            expr(
                "array(min(if(place = 1, last_login, NULL)), min(if(place = 2, last_login, NULL))) AS starts"
            ),
        )
        .withColumn(
            "continued",
            col("opening").eqNullSafe(lag("closing").over(user_window)).cast("int"),
        )
        .withColumn("versions", expr("runs - continued"))
        .filter("versions > 0")
        .select(
            "user_id",
            "day",
            "continued",
            (F.sum("versions").over(user_window) - col("versions")).alias(
                "earlier_versions"
            ),
            lead(expr("starts[continued]")).over(user_window).alias("next_after_day"),
        )
    )
