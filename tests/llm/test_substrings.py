"""Tests for substring deduplication against a brute-force index of all word windows."""

import hashlib
import random

import pytest

from tests.llm.corpus import (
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
from tillroll.llm.queries import repeated_span_report
from tillroll.llm.substrings import remove_repeated_spans


def brute_force_dedup_words(rows, width):
    def sliding_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_seen = {}
    for doc_id, content, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(split_words(content)):
            first_seen.setdefault(window, doc_id)
    for doc_id, content, *_ in rows:
        words, removed_positions = split_words(content), set()
        for start, window in enumerate(
            sliding_windows(words) if doc_id is not None else []
        ):
            if first_seen[window] < doc_id:
                removed_positions.update(range(start, start + width))
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, width):
    cleaned = collect_in_input_order(
        remove_repeated_spans(create_documents_df(spark, rows), width)
    )
    assert [split_words(row["kept_text"]) for row in cleaned] == list(
        brute_force_dedup_words(rows, width)
    )
    assert all(
        row["n_words"] - row["n_removed"] == len(split_words(row["kept_text"]))
        for row in cleaned
    )
    return cleaned


def test_spans_near_window_size_and_edge_cases(spark):
    passage = random_words("passage", 120)
    long_passage = random_words("long", 30_000)
    rows = [
        (1, text(random_words(1, 30), passage, random_words(2, 30))),
        (2, text(random_words(3, 5), passage[:49], random_words(4, 5))),
        (3, "  kept\there \n" + "\n".join(passage[10:60]) + "\n\nand  there "),
        (4, text(passage[60:], passage[:70])),
        (5, text(apply_random_edits(passage, 5, 1))),
        (6, text(passage).upper()),
        (7, text(random_words(7, 60), random_words(7, 60))),
        (9500, text(long_passage[-55:], ["ab"] * 200)),
        *(
            (
                100 + i,
                text(random_words(i + 10, 3), passage[20:90], random_words(i + 500, 3)),
            )
            for i in range(200)
        ),
        *edge_case_rows(),
    ]
    cleaned = assert_matches_brute_force(spark, rows, 50)
    assert cleaned[2]["kept_text"] == "  kept\there \nand  there "
    assert cleaned[2]["spans"] == [
        {"start": 2, "length": 50, "origin_id": 1, "origin_start": 40}
    ]
    assert all(
        row["kept_text"] == (row["text"] or "")
        for row in cleaned
        if not row["n_removed"]
    )


@pytest.mark.parametrize("width, vocabulary", [(2, 30), (9, 2)])
def test_matches_brute_force_on_graphs_with_branches_and_cycles(
    spark, width, vocabulary
):
    rng = random.Random(width)
    rows = [
        (rng.randrange(50), text(random_words(seed, rng.randrange(30), vocabulary)))
        for seed in range(60)
    ]
    assert_matches_brute_force(spark, rows, width)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()


def test_sample_report_matches_brute_force(spark, sample):
    rows = sample_rows(sample)
    expected = {
        doc_id: (
            n_words := len(split_words(content)),
            n_words - len(kept_words),
            hashlib.sha256(text(kept_words).encode()).hexdigest(),
        )
        for (doc_id, content, _), kept_words in zip(
            rows, brute_force_dedup_words(rows, 50)
        )
    }
    assert (
        collect_by_id(
            repeated_span_report(spark, sample.folder),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )
