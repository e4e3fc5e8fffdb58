"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from itertools import combinations

import pytest

from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    apply_random_edits,
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    random_words,
    sample_rows,
    text,
    split_words,
)
from tillroll.llm import linking
from tillroll.llm.near_duplicates import find_near_duplicates, required_matches
from tillroll.llm.queries import near_duplicate_groups


def brute_force_clusters(rows, shingle_size):
    def get_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingle_sets = [
        (doc_id, get_shingles(split_words(ascii_lower(content))))
        for doc_id, content, *_ in rows
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left, a), (right, b) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b)):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def assert_matches_brute_force(spark, rows, shingle_size):
    results = collect_in_input_order(
        find_near_duplicates(create_documents_df(spark, rows), shingle_size)
    )
    assert [
        (row["n_shingles"], row["component_id"], row["kept"]) for row in results
    ] == brute_force_clusters(rows, shingle_size)
    return [row["component_id"] for row in results]


def test_handles_threshold_boundary_transitive_matches_short_texts_and_edge_cases(
    spark,
):
    base = random_words("base", 104)
    chain_words = random_words("drift", 400)
    rows = [
        (1, text(base)),
        (2, text(base[:84]).upper()),
        (3, text(base[21:])),
        *(
            (40 - step, text(chain_words[8 * step : 8 * step + 100]))
            for step in range(30)
        ),
        (50, "one"),
        (51, "one two"),
        (52, "two one"),
        *edge_case_rows(),
    ]
    assert assert_matches_brute_force(spark, rows, 5)[:4] == [1, 1, 3, 11]


def test_partitioning_large_groups_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(linking, "PART_WEIGHT", 6)
    base = random_words("base", 100)
    outliers = [apply_random_edits(base, 1000 + seed, 9) for seed in range(25)]
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 6) for seed in range(80)),
        *outliers,
        *(
            apply_random_edits(outlier, 2000 + seed, 4)
            for seed, outlier in enumerate(outliers)
        ),
        *[base] * 40,
    ]
    components = assert_matches_brute_force(spark, list(enumerate(map(text, texts))), 2)
    assert len(set(components)) > 20


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_required_matches():
    assert required_matches(128, 0.8) == 79
    assert required_matches(128, 1.0) == 128
    with pytest.raises(ValueError):
        required_matches(4, 0.5)


def test_sample_clusters_match_brute_force(spark, sample):
    rows = sample_rows(sample)
    expected = dict(zip((row[0] for row in rows), brute_force_clusters(rows, 2)))
    assert (
        collect_by_id(
            near_duplicate_groups(spark, sample.folder),
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )
