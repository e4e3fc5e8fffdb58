"""Tests for product entity resolution. The brands and descriptions used here are fictional."""

import numpy as np

from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples
from tillroll import Editions
from tillroll.matching.products import product_entity_resolution


def test_every_item_variant_maps_to_one_product(spark, dataset, output_dir):
    products = collect_dicts(
        product_entity_resolution(spark, dataset.folder, output_dir).select(
            "product_id", "item_count"
        )
    )
    aliases_df = Editions(spark, output_dir).read("product_aliases")
    variants_sql = "SELECT barcode, description, brand_id, count(*) AS item_count FROM fact_receipt_item GROUP BY ALL"
    assert_same_rows(aliases_df.drop("product_id"), dataset.sql(variants_sql))
    assert aliases_df.filter("product_id IS NULL AND trim(barcode) <> ''").isEmpty()
    item_counts_df = (
        aliases_df.dropna(subset="product_id").groupBy("product_id").sum("item_count")
    )
    assert_same_rows(item_counts_df.toDF("product_id", "item_count"), products)


def test_abbreviations_and_misread_barcodes_resolve_to_correct_product(spark, source):
    def make_items(count, barcode, description, brand_id="b", corrected_to=None):
        row = {"barcode": barcode, "description": description, "brand_id": brand_id}
        return [row | {"user_flagged_barcode": corrected_to}] * count

    source_dir = source(
        dim_brand=[{"brand_id": "b", "name": "Sunnyvale Farms"}],
        fact_receipt_item=[
            *make_items(3, "100", "Sunnyvale Farms mini rolls, 1 l"),
            *make_items(5, "100", "SUNNYVA MN RLLS 1L", brand_id=None),
            *make_items(1, "100", " ROLLS  1 L"),
            *make_items(1, "177", "SUNNYVA MN RLLS 1L"),
            *make_items(1, "188", None, corrected_to="177"),
            *make_items(1, None, "Sunnyvale Farms mini rolls, 1 l", brand_id=None),
            *make_items(2, "200", "Sunnyvale Farms rustic rolls, 1 l"),
            *make_items(1, "200", " ROLLS  1 L"),
        ],
    )
    assert sorted(collect_tuples(product_entity_resolution(spark, source_dir))) == [
        ("100", "Sunnyvale Farms mini rolls, 1 l", "b", "Sunnyvale Farms", 3, 3, 12),
        ("200", "Sunnyvale Farms rustic rolls, 1 l", "b", "Sunnyvale Farms", 1, 2, 3),
    ]


def test_products_with_colliding_abbreviations_are_not_merged(
    spark, source, output_dir
):
    variants = [
        (40, "1", "Acme butter 8 oz", "1"),
        (9, "1", "ACME BTTR 8OZ", "1"),
        (50, "2", "Acme batter 8 oz", "2"),
        (1, "misread", "Acme Butter, 8oz", "1"),
        (1, "vague", "ACME BTTR 8OZ", "2"),
        (30, "3", "ACME BTTR 8OZ", "3"),
        (1, None, "acme butter 8 oz", "1"),
        (40, "4", "Acme beans 1 lb", "4"),
        (50, "5", "Acme buns 1 lb", "5"),
        (40, "6", "Chocolate 1 lb", "6"),
        (50, "7", "Chocolatier 1 lb", "7"),
    ]
    items = [
        {"barcode": code, "description": text, "brand_id": "b"}
        for n, code, text, _ in variants
        for _ in range(n)
    ]
    product_entity_resolution(spark, source(fact_receipt_item=items), output_dir)
    aliases_df = Editions(spark, output_dir).read("product_aliases")
    assert set(
        collect_tuples(aliases_df, "item_count", "barcode", "description", "product_id")
    ) == set(variants)


def test_description_matching_recovers_held_out_user_corrections(
    spark, sample, source, output_dir, record_property
):
    items = sample.rows("fact_receipt_item")
    uncorrected = [row | {"user_flagged_barcode": None} for row in items]
    source_dir = source(
        fact_receipt_item=uncorrected, dim_brand=sample.rows("dim_brand")
    )
    product_entity_resolution(spark, source_dir, output_dir)
    aliases_df = (
        Editions(spark, output_dir).read("product_aliases").dropna(subset="barcode")
    )
    product_by_barcode = dict(collect_tuples(aliases_df, "barcode", "product_id"))
    corrections = {(row["barcode"], row["user_flagged_barcode"]) for row in items}
    recall = np.mean(
        [
            product_by_barcode[a] == product_by_barcode[b]
            for a, b in corrections
            if a != b and {a, b} <= product_by_barcode.keys()
        ]
    )
    confirmed_barcodes = {a for a, b in corrections if a == b and a is not None}
    distinct_ratio = len(
        {product_by_barcode[barcode] for barcode in confirmed_barcodes}
    ) / len(confirmed_barcodes)
    record_property("recall_and_kept_apart", (recall, distinct_ratio))
    assert recall >= 0.85
    assert distinct_ratio >= 0.9
