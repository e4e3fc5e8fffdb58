"""Detect brands that are duplicated under multiple ids."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, expr, translate, trim

from tillroll.operators.graphs import connected_components, build_group_edges
from tillroll.operators.joins import lookup
from tillroll.sources.tables import Source, Tables

IDENTIFYING_COLUMNS = ("brand_code", "barcode", "name")


def brand_duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster brand ids linked, directly or transitively, by a shared code, barcode or name.

    Values are trimmed and compared ignoring ASCII case. The minimum id in a cluster becomes its
    ``canonical_brand_id``; ``cluster_items`` is the number of item rows a merge would affect.
    """
    tables = Tables(spark, source)
    brands = tables.brands.filter("brand_id IS NOT NULL")
    normalized_value = translate(trim("value"), ascii_uppercase, ascii_lowercase)
    identifiers = (
        brands.unpivot("brand_id", list(IDENTIFYING_COLUMNS), "column", "value")
        .filter(normalized_value != "")
        .select(
            "brand_id", concat_ws(":", "column", normalized_value).alias("identifier")
        )
    )
    clusters = connected_components(
        build_group_edges(identifiers, "identifier", "brand_id")
    )
    members = (
        brands.select("brand_id")
        .distinct()
        .join(clusters.withColumnRenamed("node", "brand_id"), "brand_id", "left")
        .selectExpr("brand_id", "coalesce(component, brand_id) AS canonical_brand_id")
    )
    cluster_totals = (
        members.join(tables.items.groupBy("brand_id").count(), "brand_id", "left")
        .groupBy("canonical_brand_id")
        .agg(
            count("*").alias("cluster_size"),
            expr("coalesce(sum(count), 0) AS cluster_items"),
        )
    )
    return lookup(members, cluster_totals, "canonical_brand_id").select(
        "brand_id", "canonical_brand_id", "cluster_size", "cluster_items"
    )
