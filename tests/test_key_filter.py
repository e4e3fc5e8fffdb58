"""Tests for the Bloom filter used to prune rows before a shuffle."""

import pytest

from tillroll.operators import key_filter
from tillroll.operators.key_filter import KeyFilter


@pytest.mark.parametrize(
    "max_blocks, most_others", [(key_filter.MAX_BLOCKS, 100), (4, 18_000)]
)
def test_no_false_negatives_even_when_filter_is_undersized(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    df = spark.range(20_000).selectExpr(
        "id", "if(id = 0, NULL, concat('k', id)) AS key"
    )
    bloom = KeyFilter(df.filter("id % 10 = 0"), "key")
    matched_ids, unmatched_ids = (
        [row.id for row in subset_df.collect()]
        for subset_df in (bloom.passing(df), bloom.failing(df))
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(20_000))
    assert all(row_id % 10 for row_id in unmatched_ids)
    assert len(matched_ids) <= 2000 + most_others


def test_empty_filter_rejects_all_rows(spark):
    df = spark.range(100).selectExpr("nullif(id, 0) AS key")
    assert KeyFilter(df.limit(0), "key").failing(df).count() == 100
