"""Tests for the quality rules against a pure-Python reference, and for host-level filtering."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    random_words,
    sample_rows,
    text,
    split_words,
)
from tillroll.llm.quality_rules import apply_quality_rules, fit_beta_prior, extract_host
from tillroll.llm.queries import quality_report

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in content or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_rule_thresholds_and_edge_cases(spark):
    expected_kept = {
        text(random_words(1, 20)): True,
        text(random_words(1, 19)): False,
        text(random_words(2, 15), random_words(3, 70), random_words(2, 15)): True,
        text(random_words(2, 15), random_words(3, 69), random_words(2, 15)): False,
        text(random_words(4, 40)) + "#*$%&|<>##": True,
        text(random_words(4, 40)) + "#*$%&|<>###": False,
        text(random_words(5, 30)) + "\nsame\n \n \nsame\nsame": True,
        text(random_words(5, 30)) + "\nsame\nsame\nsame\nsame": False,
        text(random_words(6, 30), ["a"] * 9): True,
    }
    rows = [
        *((doc_id, content, None) for doc_id, content in enumerate(expected_kept)),
        *edge_case_rows(),
    ]
    rows += [
        (seed, text(random_words(seed, 40, vocabulary=2)), None) for seed in range(30)
    ]
    results = collect_in_input_order(
        apply_quality_rules(create_documents_df(spark, rows), col("source"))
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in results] == [
        reference_metrics(row[1]) for row in rows
    ]
    assert [row["kept"] for row in results[: len(expected_kept)]] == list(
        expected_kept.values()
    )
    assert not any(row["kept"] for row in results if row["base_failed"])


def test_drops_passing_documents_from_spam_host_but_not_from_small_host(spark):
    host_counts = {f"site{i}": (19 - i % 3, 1 + i % 3) for i in range(60)}
    host_counts |= {"farm": (6, 34), "unlucky": (1, 2)}
    valid_text = text(random_words(0, 25))
    rows = [
        (0, content, host)
        for host, (n_passed, n_failed) in host_counts.items()
        for content in [valid_text] * n_passed + [""] * n_failed
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, rows), col("source"), carry=["doc_id", "host"]
    )
    assert {
        row.host for row in result_df.filter("NOT failed AND NOT kept").collect()
    } == {"farm"}


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(0)
    sizes = [rng.randrange(5, 200) for _ in range(3000)]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    assert fit_beta_prior(
        spark.createDataFrame(hosts, "n_docs long, n_failed long")
    ) == pytest.approx((2, 8), rel=0.1)


def test_host_extraction_and_empty_input(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "", "https://WWW.Example.org:80/a?b"),
            (2, "", "not an address"),
            (3, "", None),
        ],
    )
    assert collect_by_id(docs_df, extract_host(col("source"))) == {
        1: ("example.org",),
        2: (None,),
        3: (None,),
    }
    assert apply_quality_rules(docs_df.limit(0), col("source")).isEmpty()


def test_sample_report_matches_reference_and_labels(spark, sample):
    report = collect_by_id(
        quality_report(spark, sample.folder), *METRIC_COLUMNS, "kept"
    )
    expected = {
        doc_id: reference_metrics(content) for doc_id, content, _ in sample_rows(sample)
    }
    assert {doc_id: row[:-1] for doc_id, row in report.items()} == expected
    labels = sample_rows(sample, "labels", ["doc_id", "quality"])
    assert all(
        report[doc_id][-1]
        for doc_id, is_high_quality in labels
        if is_high_quality and not report[doc_id][-2]
    )
    low_quality_kept = [
        report[doc_id][-1] for doc_id, is_high_quality in labels if not is_high_quality
    ]
    assert sum(low_quality_kept) <= 0.05 * len(low_quality_kept)
