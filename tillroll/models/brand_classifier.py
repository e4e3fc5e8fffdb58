"""Predict an item's brand from its description, so unbranded items can be included in brand reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, length, md5

from tillroll.functions.text import STEM_LENGTH, tokenize
from tillroll.operators.joins import lookup
from tillroll.operators.rows import mode_per_key, ensure_min_partitions
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables


def item_brand_classifier(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Predict a brand for every unlabelled description, and for a holdout set used to measure accuracy.

    The model is a decision list: each feature, such as a word or a description prefix, maps to its most
    frequent brand, and a description is classified by its most reliable feature. The model is a table with
    one row per feature, so its cost is independent of the number of brands. Labelled descriptions whose length
    is a multiple of ``holdout_modulus`` are held out from training.

    Publishes ``predictions`` and ``proposed_items``, the unbranded item rows with a ``proposed_brand_id``.
    """
    items = Tables(spark, source).items
    labelled = mode_per_key(
        items.filter("trim(description) <> ''"), ["description"], "brand_id"
    )
    descriptions = ensure_min_partitions(
        materialize(labelled.selectExpr("description", "brand_id AS known_brand_id")),
        "description",
    )
    is_training = col("known_brand_id").isNotNull() & (
        length("description") % holdout_modulus != 0
    )
    train_df = descriptions.filter(is_training)
    with Editions(spark, output_dir).publish() as edition:
        predictions = edition.write(
            "predictions", _predict(train_df, descriptions.filter(~is_training))
        )
        proposals = train_df.unionByName(
            predictions, allowMissingColumns=True
        ).selectExpr(
            "description",
            "coalesce(known_brand_id, predicted_brand_id) AS proposed_brand_id",
        )
        proposed_items = lookup(
            items.filter("brand_id IS NULL"), proposals, "description", "left"
        )
        edition.write(
            "proposed_items", proposed_items.select(*items.columns, "proposed_brand_id")
        )
    return predictions


def _predict(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Fit the decision list on ``train_df`` and predict brands for ``inference_df``.

    A description with no known feature falls back to the brand with the most training descriptions.
    """
    decision_list = mode_per_key(
        _extract_features(train_df), ["clue"], "known_brand_id"
    ).selectExpr(
        "clue", "known_brand_id AS brand_id", "votes / (total_votes + 1) AS reliability"
    )
    decisions = (
        lookup(_extract_features(inference_df), decision_list, "clue")
        .groupBy("text_id")
        .agg(expr("min_by(brand_id, struct(-reliability, brand_id)) AS decision"))
    )
    fallback_brand = (
        train_df.groupBy("known_brand_id")
        .count()
        .orderBy(desc("count"), "known_brand_id")
        .limit(1)
    )
    predicted_brand = coalesce(
        "decision", fallback_brand.select("known_brand_id").scalar()
    )
    return (
        inference_df.withColumn("text_id", md5("description"))
        .join(decisions, "text_id", "left")
        .select(
            "description", "known_brand_id", predicted_brand.alias("predicted_brand_id")
        )
    )


def _extract_features(descriptions: DataFrame) -> DataFrame:
    """Return one row per description and feature: every word, word stem and up to four description prefixes."""
    prefixes = f"""array(left(get(words, 0), 4), left(get(words, 0), {STEM_LENGTH}), get(words, 0),
                         concat(get(words, 0), ' ', get(words, 1)))"""
    features = f"""array_distinct(concat(
        words,
        transform(words, word -> left(word, {STEM_LENGTH})),
        transform(array_compact({prefixes}), opening -> concat('^', opening))
    ))"""
    return descriptions.select(
        md5("description").alias("text_id"),
        "known_brand_id",
        tokenize("description").alias("words"),
    ).selectExpr("text_id", "known_brand_id", f"explode({features}) AS clue")
