"""Recommend brands that a user is likely to buy but hasn't purchased yet."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitmap_or_agg,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from tillroll.analytics.grains import receipt_brands
from tillroll.concurrency import map_concurrently
from tillroll.operators.joins import lookup
from tillroll.operators.key_filter import KeyFilter
from tillroll.operators.rows import union_all
from tillroll.shipping import ship_library
from tillroll.sources.constants import create_empty_df
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

_CANDIDATE_SCHEMA = "user_id string, brand_id string, score double"
_RESULT_SCHEMA = "user_id string, position int, brand_id string, score double"

_FACTOR_COLUMNS = [f"factor_{index}" for index in range(16)]
_ITERATIONS = 3

# Round scores so that floating-point summation order can't break ties between brands.
_SCORE_DIGITS = 8

# Brands are scored one page at a time, and each broadcast holds only one page's factors. Brands are hashed into
# pages of about this size, half the capacity of the purchased-brands bitmap.
BRANDS_PER_PAGE = 16384
_USERS_PER_BATCH = 256


@dataclass(frozen=True)
class _PurchaseMatrix:
    """Sparse user-brand matrix, represented as ``own + holders @ shared`` with numeric brand keys.

    ``own`` holds the ``weight`` per ``user_id`` and ``brand`` for receipts scanned by a single user. For every other
    ``receipt_id``, ``holders`` lists its users and ``shared`` lists its brands.
    """

    own: DataFrame
    holders: DataFrame
    shared: DataFrame

    def per_user(self, brands: DataFrame) -> DataFrame:
        """Return the weighted sum of brand vectors for each user."""
        receipts = _sum_terms(
            "receipt_id", _compute_product_terms(self.shared, brands, "brand")
        )
        return _sum_terms(
            "user_id",
            _compute_product_terms(self.own, brands, "brand"),
            _compute_product_terms(self.holders, receipts, "receipt_id"),
        )

    def per_brand(self, users: DataFrame) -> DataFrame:
        """Return the weighted sum of user vectors for each brand."""
        terms = _compute_product_terms(
            union_all([self.own, self.holders]), users, "user_id"
        )
        sums = materialize(
            terms.groupBy("brand", "receipt_id").agg(
                *(F.sum(name).alias(name) for name in _FACTOR_COLUMNS)
            )
        )
        brand_sums = sums.filter("brand IS NOT NULL").drop("receipt_id")
        receipt_sums = sums.filter("brand IS NULL").drop("brand")
        return _sum_terms(
            "brand",
            brand_sums,
            _compute_product_terms(self.shared, receipt_sums, "receipt_id"),
        )


def brand_recommendations(
    spark: SparkSession,
    source: Source,
    train_before: int = 20240901,
    top: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Recommend the ``top`` brands that each user hadn't purchased before the scan date id ``train_before``.

    Latent factors are the leading singular vectors of the user-brand matrix, computed by subspace iteration from a
    seeded hash of the brand ids. Every step is a sum, so the model is independent of partitioning, and popular
    brands are aggregated across many tasks. Purchases are weighted by log receipt count, and heavy buyers are
    down-weighted so that a kiosk account can't dominate the factors.

    The full matrix is never materialized. Receipt ids shared by multiple users are stored separately, so each
    costs O(users + brands) rather than O(users * brands). Brand ids are replaced with shorter numeric keys to
    reduce shuffle size.
    """
    tables = Tables(spark, source)
    brand_ids = tables.items.select("brand_id").dropna().distinct()
    brand_keys = materialize(
        brand_ids.withColumn("brand", monotonically_increasing_id())
    )
    purchases = _build_purchase_matrix(tables, brand_keys, train_before)
    purchased_brands = (
        union_all([purchases.own, purchases.shared]).select("brand").distinct()
    )
    brands = materialize(purchased_brands.join(brand_keys, "brand"))
    n_pages = -(-brands.count() // BRANDS_PER_PAGE)
    if not n_pages:
        return create_empty_df(spark, _RESULT_SCHEMA)

    brands = brands.selectExpr(
        "brand",
        *(
            f"hash({seed}, '{name}', brand_id) / 2e9 AS {name}"
            for name in _FACTOR_COLUMNS
        ),
    )
    for _ in range(_ITERATIONS):
        user_factors = purchases.per_user(brands.withColumn("size", lit(1.0)))
        scaled_factors = user_factors.selectExpr(
            "user_id", *(f"{name} / sqrt(size) AS {name}" for name in _FACTOR_COLUMNS)
        )
        brands, factor_weights = _orthonormalize(
            materialize(purchases.per_brand(scaled_factors))
        )

    factors = array(
        *(
            col(name) * float(weight)
            for name, weight in zip(_FACTOR_COLUMNS, factor_weights)
        )
    )
    index_in_page = (
        row_number().over(Window.partitionBy("page").orderBy("brand_id")) - 1
    )
    pages = brands.join(brand_keys, "brand").select(
        "brand",
        "brand_id",
        factors.alias("factors"),
        pmod(xxhash64("brand_id"), n_pages).alias("page"),
    )
    users = purchases.per_user(brands).select(
        "user_id", array(*_FACTOR_COLUMNS).alias("factors")
    )
    users, pages = map_concurrently(
        spark, materialize, [users, pages.withColumn("place", index_in_page)]
    )
    candidates = union_all(
        _recommend_from_page(users, pages.filter(col("page") == page), purchases, top)
        for page in range(n_pages)
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "brand_id")
    return (
        candidates.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select("user_id", "position", "brand_id", "score")
    )


def _build_purchase_matrix(
    tables: Tables, brand_keys: DataFrame, train_before: int
) -> _PurchaseMatrix:
    """Build the matrix with each user's rows co-located, so their brand vectors are summed before the shuffle."""
    scans = (
        tables.receipts.filter(col("scan_date_id") < train_before)
        .select("receipt_id", "user_id")
        .dropna()
    )
    sole_user = expr("if(min(user_id) = max(user_id), min(user_id), NULL) AS user_id")
    receipts = materialize(scans.groupBy("receipt_id").agg(sole_user))
    shared = receipts.filter("user_id IS NULL").selectExpr("receipt_id", "1 AS weight")
    receipt_users = lookup(
        KeyFilter(shared, "receipt_id").passing(scans), shared, "receipt_id"
    ).distinct()

    items = lookup(tables.items, brand_keys, "brand_id").withColumn(
        "brand_id", col("brand")
    )
    brand_weights = (
        lookup(receipt_brands(items), receipts, "receipt_id")
        .selectExpr(
            "user_id",
            "if(user_id IS NULL, receipt_id, NULL) AS receipt_id",
            "brand_id AS brand",
        )
        .groupBy("user_id", "receipt_id", "brand")
        .agg(expr("1 + ln(count(*)) AS weight"))
        .repartition("user_id", "receipt_id")
        .sortWithinPartitions("user_id", "receipt_id", "brand")
    )
    receipt_users, brand_weights = map_concurrently(
        tables.spark, materialize, [receipt_users, brand_weights]
    )
    return _PurchaseMatrix(
        own=brand_weights.filter("user_id IS NOT NULL").drop("receipt_id"),
        holders=receipt_users,
        shared=materialize(brand_weights.filter("user_id IS NULL").drop("user_id")),
    )


def _compute_product_terms(
    matrix: DataFrame, vectors: DataFrame, join_key: str
) -> DataFrame:
    """Multiply each ``weight`` of a sparse matrix by the vector matching ``join_key``, keeping the other keys."""
    scaled = {
        name: col("weight") * col(name) for name in vectors.drop(join_key).columns
    }
    return (
        lookup(matrix, vectors, join_key).withColumns(scaled).drop(join_key, "weight")
    )


def _sum_terms(group_key: str, *terms: DataFrame) -> DataFrame:
    df = union_all(terms)
    return df.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in df.drop(group_key).columns)
    )


def _orthonormalize(brands: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return an orthonormal basis for the brand factors and the square roots of their relative singular values.

    Both are 0 for directions in which the data is rank-deficient.
    """
    dot_products = ", ".join(
        f"sum({left} * {right})"
        for row, left in enumerate(_FACTOR_COLUMNS)
        for right in _FACTOR_COLUMNS[: row + 1]
    )
    gram = np.zeros((len(_FACTOR_COLUMNS), len(_FACTOR_COLUMNS)))
    gram[np.tril_indices_from(gram)] = brands.selectExpr(
        f"array({dot_products})"
    ).first()[0]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    tolerance = eigenvalues.max() * 1e-9
    transform = (
        eigenvectors
        * (eigenvalues > tolerance)
        / np.sqrt(np.maximum(eigenvalues, tolerance))
    )
    basis_exprs = (
        " + ".join(
            f"{coef:.17e} * {name}" for coef, name in zip(column, _FACTOR_COLUMNS)
        )
        for column in transform.T
    )
    factor_weights = (
        eigenvalues * (eigenvalues > tolerance) / eigenvalues.max()
    ) ** 0.25
    return (
        brands.selectExpr("brand", *basis_exprs).toDF("brand", *_FACTOR_COLUMNS),
        factor_weights,
    )


def _recommend_from_page(
    users: DataFrame, page: DataFrame, purchases: _PurchaseMatrix, top: int
) -> DataFrame:
    """Return each user's top unpurchased brands from one page, scored by a task-local matrix product."""
    spark = users.sparkSession
    brand_batches = page.toArrow().sort_by("place").combine_chunks().to_batches()
    if not brand_batches or not brand_batches[0].num_rows:
        return create_empty_df(spark, _CANDIDATE_SCHEMA)
    bit_positions = page.select("brand", "place")
    bitmap = bitmap_construct_agg("place").alias("bought")
    own_bitmaps = (
        lookup(purchases.own, bit_positions, "brand", "left")
        .groupBy("user_id")
        .agg(bitmap)
    )
    receipt_bitmaps = (
        lookup(purchases.shared, bit_positions, "brand")
        .groupBy("receipt_id")
        .agg(bitmap)
    )
    shared_bitmaps = lookup(purchases.holders, receipt_bitmaps, "receipt_id", "left")
    purchased = (
        union_all([own_bitmaps, shared_bitmaps])
        .groupBy("user_id")
        .agg(bitmap_or_agg("bought").alias("bought"))
    )
    ship_library(spark)
    score_batches = partial(
        _select_top_unpurchased, spark.sparkContext.broadcast(brand_batches[0]), top
    )
    return users.join(purchased, "user_id").mapInArrow(score_batches, _CANDIDATE_SCHEMA)


def _select_top_unpurchased(
    page: Broadcast, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_factor_matrix(record_batch: pa.RecordBatch) -> np.ndarray:
        return (
            record_batch["factors"].flatten().to_numpy().reshape(len(record_batch), -1)
        )

    brands = page.value
    for batch in batches:
        for start in range(0, len(batch), _USERS_PER_BATCH):
            users = batch.slice(start, _USERS_PER_BATCH)
            bitmaps = np.frombuffer(
                b"".join(users["bought"].to_pylist()), np.uint8
            ).reshape(len(users), -1)
            scores = (to_factor_matrix(users) @ to_factor_matrix(brands).T).round(
                _SCORE_DIGITS
            )
            scores[
                np.unpackbits(
                    bitmaps, axis=1, count=len(brands), bitorder="little"
                ).view(bool)
            ] = -np.inf
            for _ in range(top):
                best_idx = np.arange(len(users)), scores.argmax(axis=1)
                columns = [
                    users["user_id"],
                    brands["brand_id"].take(best_idx[1]),
                    scores[best_idx],
                ]
                yield pa.record_batch(columns, ["user_id", "brand_id", "score"]).filter(
                    np.isfinite(scores[best_idx])
                )
                scores[best_idx] = -np.inf
