"""Tests for mixing sources to target weights, with the min-cost flow checked against an exhaustive search."""

import json
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import array, lit, split, xxhash64

from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    random_words,
    text,
    split_words,
)
from tillroll.llm import mixing
from tillroll.llm.mixing import mix_sources, explode_copies
from tillroll.llm.queries import source_mix, build_standard_mix
from tillroll.llm.token_flow import compute_capped_targets, min_cost_flow


def redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sources if s not in capped
        )
        targets = {source: scale * weights[source] for source in sources} | capped
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in sources
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_near_targets(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    targets = redistributed_targets(sizes)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1
        for source in sizes
    )
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )


def test_min_cost_flow_finds_max_flow_at_min_cost():
    rng = random.Random(0)
    patterns = [("a",), ("a", "b"), ("b", "c"), ("c",)]

    def objective(flows):
        totals = [sum(flow.values()) for flow in flows]
        return sum(totals), -sum(n_words * n_words for n_words in totals)

    def is_feasible(flows, quotas):
        return all(
            sum(flow.get(source, 0) for flow in flows) <= quota
            for source, quota in quotas.items()
        )

    candidates = [
        [
            dict(zip(pattern, counts))
            for counts in product(range(5), repeat=len(pattern))
            if sum(counts) <= 4
        ]
        for pattern in patterns
    ]
    for _ in range(25):
        quotas = {source: rng.randrange(9) for source in "abc"}
        actual = min_cost_flow(
            dict.fromkeys(rng.sample(patterns, 4), 2), quotas, max_epochs=2
        ).values()
        assert is_feasible(actual, quotas)
        assert objective(actual) == max(
            objective(flows)
            for flows in product(*candidates)
            if is_feasible(flows, quotas)
        )


def test_targets_are_capped_and_zero_for_unweighted_sources():
    sizes = {"a": 10, "b": 100, "c": 100, "d": 50}
    assert compute_capped_targets(sizes, {"a": 6, "b": 3, "c": 1}, 100, 2) == {
        "a": 20,
        "b": 60,
        "c": 20,
        "d": 0,
    }


def test_assigns_multi_source_documents_to_underrepresented_source(spark):
    memberships = ["news"] * 60 + ["news,legal"] * 20 + ["legal"] * 20 + [None]
    docs = create_documents_df(
        spark,
        [
            (seed, text(random_words(seed, 8)), sources)
            for seed, sources in enumerate(memberships)
        ],
    )

    def run_mix(seed):
        return mix_sources(
            docs,
            split("source", ","),
            {"news": 3, "legal": 7},
            budget_ratio=100 / 101,
            seed=seed,
        )

    rows = collect_in_input_order(mixed_df := run_mix(1))
    copies = Counter(
        (row["source"], source) for row in rows for source in row["taken_for"]
    )
    assert copies == {
        ("news", "news"): 30,
        ("news,legal", "legal"): 35,
        ("legal", "legal"): 35,
    }
    assert explode_copies(mixed_df).count() == 100
    assert [row["copies"] for row in collect_in_input_order(run_mix(2))] != [
        row["copies"] for row in rows
    ]


def test_mix_is_independent_of_partitioning_with_skew_and_edge_cases(spark):
    docs = create_documents_df(
        spark,
        [
            *((seed, text(random_words(seed, 200)), "c") for seed in range(500)),
            *edge_case_rows(),
        ],
    )
    rows, repartitioned_rows = (
        collect_in_input_order(build_standard_mix(df))
        for df in (docs, docs.repartition(7, "text"))
    )
    assert [row["size"] for row in rows] == [
        len(split_words(row["text"])) for row in rows
    ]
    assert_near_targets([row | row["shares"][0] for row in rows])
    assert Counter((row["doc_id"], row["taken"]) for row in rows) == Counter(
        (r["doc_id"], r["taken"]) for r in repartitioned_rows
    )


def test_sorting_only_boundary_slices_matches_global_sort(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_BITS", 3)
    monkeypatch.setattr(mixing, "RUN_BITS", 2)
    memberships = ["a", "a,b", "a,b,c", "b,c"]
    weights = {"a": 2, "b": 3, "c": 3}
    rows = [
        (seed, text(random_words(seed, seed % 30)), memberships[seed % 4])
        for seed in range(400)
    ]
    docs = create_documents_df(
        spark, rows + [(None, text(random_words(0, 40)), "a,b")] * 200
    )
    mixed_df = mix_sources(docs, split("source", ","), weights, budget_ratio=1.4)
    results = collect_in_input_order(
        mixed_df.withColumn("draw", xxhash64(lit(0), "doc_id", "text"))
    )

    sizes = Counter()
    expected = Counter()
    offsets = Counter()
    for row in results:
        sizes[tuple(row["source"].split(","))] += row["size"]
    quotas = {
        share["source"]: round(share["target"])
        for row in results
        for share in row["shares"]
    }
    flows = min_cost_flow(
        dict(sorted(sizes.items(), key=lambda entry: json.dumps(entry[0]))),
        quotas,
        max_epochs=2,
    )
    for row in sorted(
        (row for row in results if row["size"]), key=lambda row: row["draw"]
    ):
        pattern = tuple(row["source"].split(","))
        source_by_offset = [
            source for source in pattern for _ in range(flows[pattern].get(source, 0))
        ]
        midpoint = offsets[pattern] + row["size"] // 2
        expected.update(
            (row["doc_id"], source)
            for source in source_by_offset[midpoint :: sizes[pattern]]
        )
        offsets[pattern] += row["size"]
    assert (
        Counter(
            (row["doc_id"], source) for row in results for source in row["taken_for"]
        )
        == expected
    )
    assert {row["copies"] for row in results if row["doc_id"] is None} == {1, 2}


def test_handles_blank_texts_and_empty_input_and_rejects_too_many_patterns(spark):
    assert [
        row["taken"]
        for row in collect_in_input_order(
            build_standard_mix(create_documents_df(spark, edge_case_rows()[:3]))
        )
    ] == [0, 0, 0]
    assert build_standard_mix(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(
            create_documents_df(spark, edge_case_rows()),
            array("source"),
            {},
            max_patterns=2,
        )


def test_sample_mix_is_near_targets(spark, sample):
    assert_near_targets(source_mix(spark, sample.folder).toArrow().to_pylist())
