"""Exact frequent itemset mining over baskets.

Both operators take ``basket_items``: rows of non-null ``basket`` and ``item``. Duplicates don't affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    size,
    sort_array,
)

from tillroll.operators.joins import broadcast_if_small, lookup
from tillroll.operators.rows import prevent_filter_pushdown, union_all
from tillroll.sources.scratch import materialize

# Upper bound on the average number of a basket's items per slice (one side of a tile).
TILE_WIDTH = 64
MAX_DEFERRED_BASKETS = 16


def frequent_pairs(
    basket_items: DataFrame, min_count: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_count`` baskets.

    The result includes ``pair_count`` and the per-item counts ``count_a`` and ``count_b``. Baskets are never
    truncated. Three optimizations avoid quadratic work in a single task while keeping the counts exact:

    - Items that appear in fewer than ``min_count`` rows are pruned first.
    - The largest baskets, fewer than ``min_count`` of them, can't make a pair frequent on their own.
      They are deferred rather than exploded, and only add to the counts of pairs found in other baskets.
    - All other large baskets are split into tiles of bounded size and distributed across the cluster.

    Pairs are aggregated map-side, so only partial counts are shuffled.
    """
    basket_items = lookup(
        basket_items,
        _find_wide_baskets(basket_items, min_count, tile_width),
        "basket",
        "left",
    )
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(
            count("*").alias("rows"),
            expr("collect_set(if(set_aside, basket, NULL)) AS aside"),
        )
        .filter(col("rows") >= min_count)
    )
    pair_counts = _count_pairs_by_tile(
        lookup(
            basket_items.filter("set_aside IS NOT TRUE"),
            frequent_items,
            "item",
            "left_semi",
        )
    )
    total_counts = materialize(
        _join_both_items(pair_counts, frequent_items, "aside")
        .selectExpr(
            "item_a",
            "item_b",
            "count + array_size(array_intersect(aside_a, aside_b)) AS pair_count",
        )
        .filter(col("pair_count") >= min_count)
    )
    item_counts = total_counts.filter("item_a = item_b").selectExpr(
        "item_a AS item", "pair_count AS count"
    )
    pairs = _join_both_items(
        total_counts.filter("item_a < item_b"), item_counts, "count"
    )
    return pairs.select("item_a", "item_b", "pair_count", "count_a", "count_b")


def frequent_sets(
    basket_items: DataFrame, min_count: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return each sorted itemset of three or more ``items`` whose basket ``count`` is at least ``min_count``.

    Itemsets grow by one item per pass. For each frequent itemset in each basket, a pass keeps only the remaining
    items (``rest``) that extend it to another frequent itemset, so the search space shrinks quickly. Counting uses
    partial aggregation, so unlike with a prefix tree, memory use doesn't grow with the number of baskets.

    Each basket holds only its frequent items. When ``min_count`` is a fixed fraction of all baskets, their number
    is at most the mean rows per basket divided by that fraction, regardless of data size. Candidates from a basket
    wider than ``tile_width`` are repartitioned across tasks.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    prefixes = materialize(
        basket_items.join(broadcast_if_small(frequent_items), "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .filter("size(rest) >= 3")
        .selectExpr("slice(rest, 1, 0) AS items", "rest")
    )
    levels = []
    while not levels or not prefixes.isEmpty():
        is_wide = size("rest") > tile_width
        candidates = _extend_itemsets(prefixes.filter(~is_wide)).union(
            _extend_itemsets(prefixes.filter(is_wide)).repartition("items")
        )
        levels.append(
            broadcast_if_small(_find_frequent_extensions(candidates, min_count))
        )
        pruned = (
            candidates.filter("size(rest) >= 2")
            .join(levels[-1], "items")
            .selectExpr("items", "array_intersect(map_keys(counts), rest) AS rest")
        )
        prefixes = materialize(
            prevent_filter_pushdown(pruned).filter("size(rest) >= 2")
        )
    return (
        union_all(levels)
        .filter("size(items) >= 2")
        .selectExpr("items", "explode(counts) AS (item, count)")
        .selectExpr("concat(items, array(item)) AS items", "count")
    )


def _find_wide_baskets(
    basket_items: DataFrame, min_count: int, tile_width: int
) -> DataFrame:
    """Return baskets wider than one tile, with their number of ``slices`` and a ``set_aside`` flag if deferred."""
    wide_baskets = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > tile_width)
    )
    deferred_baskets = wide_baskets.orderBy(desc("count"), "basket").take(
        min(min_count - 1, MAX_DEFERRED_BASKETS)
    )
    return wide_baskets.select(
        "basket",
        ceil(col("count") / tile_width).alias("slices"),
        col("basket").isin([row.basket for row in deferred_baskets]).alias("set_aside"),
    )


def _count_pairs_by_tile(basket_items: DataFrame) -> DataFrame:
    """Count the baskets containing each pair ``item_a`` <= ``item_b``. A self-pair gives the item's own count.

    A basket's items are hashed into slices. A tile is a pair of slices, so each item pair falls in exactly one tile.
    """
    tiles = (
        basket_items.fillna({"slices": 1})
        .withColumn("own", expr("pmod(xxhash64(item), slices)"))
        .withColumn("other", expr("explode(sequence(0, slices - 1))"))
        .groupBy(
            "basket",
            least("own", "other").alias("low"),
            greatest("own", "other").alias("high"),
        )
        .agg(
            expr("collect_set(if(own <= other, item, NULL)) AS low_items"),
            expr("collect_set(if(own > other, item, NULL)) AS high_items"),
        )
    )
    return (
        tiles.withColumn("x", explode("low_items"))
        .withColumn("y", expr("explode(if(low = high, low_items, high_items))"))
        .filter("x <= y OR low < high")
        .groupBy(least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b"))
        .count()
    )


def _join_both_items(pairs: DataFrame, items: DataFrame, column: str) -> DataFrame:
    for side in "ab":
        side_items = items.selectExpr(
            f"item AS item_{side}", f"{column} AS {column}_{side}"
        )
        pairs = lookup(pairs, side_items, f"item_{side}")
    return pairs


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset by each item in ``rest``, keeping the items after it as the new ``rest``."""
    return prefixes.selectExpr("*", "posexplode(rest) AS (position, item)").selectExpr(
        "concat(items, array(item)) AS items",
        "slice(rest, position + 2, size(rest)) AS rest",
    )


def _find_frequent_extensions(candidates: DataFrame, min_count: int) -> DataFrame:
    """Return a ``counts`` map of each itemset's frequent one-item extensions, sorted by item."""
    return (
        candidates.selectExpr("items", "explode(rest) AS item")
        .groupBy("items", "item")
        .count()
        .filter(col("count") >= min_count)
        .groupBy("items")
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(item, count)))) AS counts"
            )
        )
    )
