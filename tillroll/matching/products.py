"""Build a product catalogue from receipt item descriptions and scanned barcodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    md5,
)

from tillroll.functions.text import abbreviation_key, unabbreviated_name, tokenize
from tillroll.matching.barcodes import resolve_barcode_corrections
from tillroll.operators.joins import lookup
from tillroll.operators.rows import mode_per_key
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# A barcode on at least this many item rows is unlikely to be a misread, so it isn't merged on an ambiguous match.
MIN_TRUSTED_ITEM_COUNT = 10


def product_entity_resolution(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Resolve abbreviated descriptions and misread barcodes to products, and return the catalogue.

    1. A barcode that users correct more often than they accept is replaced by its correction.
    2. Each description gets a *signature* (blocking key): its brand plus a key shared by its abbreviations.
    3. Barcodes with the same most frequent signature are match candidates. They are merged if their unabbreviated
       names also match, which keeps "butter" and "batter" separate. The most scanned barcode is the ``product_id``.
    4. A barcode with only abbreviated descriptions is assigned to the most scanned product with its signature,
       unless there are several and the barcode has at least ``MIN_TRUSTED_ITEM_COUNT`` item rows. Items without a
       barcode are matched in the same way.

    Matching uses equi-joins, never pairwise comparison. Each barcode has only one signature, so a vague or
    garbled description can't merge products transitively. Publishes ``products`` and ``product_aliases``, which
    maps each combination of barcode, description and brand id in the item fact table to its product.
    """
    tables = Tables(spark, source)
    brand_names = tables.brands.groupBy("brand_id").agg(
        F.min("name").alias("brand_name")
    )
    variants = materialize(
        _with_signatures(_get_item_variants(tables.items), brand_names)
    )
    with Editions(spark, output_dir).publish() as edition:
        aliases = edition.write("product_aliases", _assign_products(variants))
        return edition.write("products", _build_catalogue(aliases, brand_names))


def _get_item_variants(items: DataFrame) -> DataFrame:
    """Return the distinct item variants with their ``item_count`` and corrected ``final_barcode``."""
    votes = items.filter("barcode IS NOT NULL").selectExpr(
        "barcode", "coalesce(user_flagged_barcode, barcode) AS successor"
    )
    variants = items.groupBy("barcode", "description", "brand_id").agg(
        count("*").alias("item_count")
    )
    corrected = lookup(
        variants,
        resolve_barcode_corrections(votes).filter("hops > 0").drop("hops"),
        "barcode",
        "left",
    )
    final_barcode = expr("nullif(trim(coalesce(final_barcode, barcode)), '')")
    return materialize(corrected.withColumn("final_barcode", final_barcode))


def _with_signatures(variants: DataFrame, brand_names: DataFrame) -> DataFrame:
    """Add ``signature`` and ``name`` hashes, imputing a missing brand from the barcode or else the description."""
    df = variants
    for key in ("final_barcode", "description"):
        brand_modes = mode_per_key(variants, [key], "brand_id", "item_count")
        df = lookup(
            df, brand_modes.selectExpr(key, f"brand_id AS brand_of_{key}"), key, "left"
        )
    df = df.withColumn(
        "likely_brand",
        coalesce("brand_id", "brand_of_final_barcode", "brand_of_description"),
    )
    brand_words = brand_names.select(
        col("brand_id").alias("likely_brand"),
        tokenize("brand_name").alias("brand_words"),
    )
    signature = concat(
        expr("concat(coalesce(likely_brand, ''), ':')"),
        abbreviation_key("words", "brand_words"),
    )
    return (
        lookup(df, brand_words, "likely_brand", "left")
        .withColumn("words", tokenize("description"))
        .withColumns(
            {
                "signature": md5(signature),
                "name": md5(unabbreviated_name("words", "brand_words")),
            }
        )
        .select(*variants.columns, "signature", "name")
    )


def _assign_products(variants: DataFrame) -> DataFrame:
    """Assign each variant a ``product_id``, which is null if it has neither a barcode nor a description."""
    barcoded = variants.filter("final_barcode IS NOT NULL")
    signatures = mode_per_key(
        barcoded, ["final_barcode"], "signature", "item_count"
    ).drop("votes")
    names = mode_per_key(
        barcoded, ["final_barcode", "signature"], "name", "item_count"
    ).drop("votes", "total_votes")
    barcodes = materialize(
        signatures.join(names, ["final_barcode", "signature"], "left")
    )

    most_scanned = (
        "min_by(final_barcode, struct(name IS NULL, -total_votes, final_barcode))"
    )
    by_name = barcodes.groupBy("signature", "name").agg(
        expr(f"{most_scanned} AS namesake")
    )
    by_signature = barcodes.groupBy("signature").agg(
        expr(f"{most_scanned} AS leader"),
        expr("min(name) < max(name) AS is_ambiguous"),
        count("name").alias("named"),
    )
    by_barcode = barcodes.selectExpr(
        "final_barcode", "struct(signature, name, total_votes) AS main"
    )
    enriched = lookup(variants, by_barcode, "final_barcode", "left").withColumns(
        {
            column: expr(f"if(main IS NULL, {column}, main.{column})")
            for column in ("signature", "name")
        }
    )
    is_standalone = f"if(name IS NULL, is_ambiguous AND main.total_votes >= {MIN_TRUSTED_ITEM_COUNT}, named > 0)"
    fallback_id = "coalesce(final_barcode, concat('text-', md5(concat(signature, coalesce(name, only_name, '')))))"
    unique_names = variants.groupBy("signature").agg(
        expr("if(min(name) = max(name), min(name), NULL) AS only_name")
    )
    matched = lookup(enriched, by_name, ["signature", "name"], "left")
    return lookup(
        matched,
        unique_names.join(by_signature, "signature", "left"),
        "signature",
        "left",
    ).selectExpr(
        "barcode",
        "description",
        "brand_id",
        f"coalesce(namesake, if({is_standalone}, NULL, leader), {fallback_id}) AS product_id",
        "item_count",
    )


def _build_catalogue(aliases: DataFrame, brand_names: DataFrame) -> DataFrame:
    """Return one row per product, named by its most frequent description, with all-uppercase ones ranked last."""
    resolved = aliases.filter("product_id IS NOT NULL")
    preferred_name = "min_by(name, struct(name IS NULL, name = upper(name), -items, length(name), name))"
    names = (
        resolved.groupBy("product_id", expr("nullif(trim(description), '') AS name"))
        .agg(F.sum("item_count").alias("items"))
        .groupBy("product_id")
        .agg(
            expr(preferred_name).alias("preferred_name"),
            count("name").alias("description_count"),
        )
    )
    barcode_counts = resolved.groupBy("product_id").agg(
        count_distinct("barcode").alias("barcode_count")
    )
    brands = mode_per_key(resolved, ["product_id"], "brand_id", "item_count")
    products = names.join(barcode_counts, "product_id").join(brands, "product_id")
    return lookup(products, brand_names, "brand_id", "left").selectExpr(
        "product_id",
        "preferred_name",
        "brand_id",
        "brand_name",
        "barcode_count",
        "description_count",
        "total_votes AS item_count",
    )
