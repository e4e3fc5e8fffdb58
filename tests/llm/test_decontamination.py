"""Tests for benchmark contamination detection, checked against a naive alignment of every document-item pair."""

import random
import re

import numpy as np

from tests.llm.corpus import (
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    random_words,
    sample_rows,
    text,
)
from tillroll.llm.decontamination import find_contamination, smith_waterman
from tillroll.llm.queries import contamination_report

BENCHMARK_SCHEMA = "item_id long, text string"


def normalize_words(content):
    return re.findall(r"[^\W_]+", (content or "").lower())


def alignment_score(item, document):
    best, prev_row = 0, [0] * (len(document) + 1)
    for item_word in item:
        row = [0]
        for col, word in enumerate(document):
            row.append(
                max(
                    0,
                    prev_row[col] + (2 if word == item_word else -1),
                    prev_row[col + 1] - 1,
                    row[-1] - 1,
                )
            )
        best, prev_row = max(best, *row), row
    return best


def paraphrase(words, seed, rate):
    rng, result = random.Random(seed), []
    for word in words:
        result += (
            rng.choice([[], ["other"], [word, "extra"]])
            if rng.random() < rate
            else [word]
        )
    return result


def test_smith_waterman_matches_naive_alignment():
    for seed in range(100):
        item = random_words(seed, 1 + seed % 15, 4)
        document = random_words(-seed - 1, 25, 4)
        assert smith_waterman(np.equal.outer(item, document))[0] == alignment_score(
            item, document
        )


def test_paraphrase_scores_match_full_alignment(spark):
    items = [random_words(f"item{i}", 14 + 9 * i) for i in range(6)]
    paraphrases = [
        paraphrase(items[seed % 6], seed, rate=seed % 5 / 10) for seed in range(120)
    ]
    documents = [
        random_words(seed, seed) + words + random_words(-seed, 20)
        for seed, words in enumerate(paraphrases)
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(text, items))), BENCHMARK_SCHEMA
    )
    results = collect_in_input_order(
        find_contamination(
            create_documents_df(spark, list(enumerate(map(text, documents)))), benchmark
        )
    )
    scores = {
        (d, i): alignment_score(item, doc)
        for d, doc in enumerate(documents)
        for i, item in enumerate(items)
    }
    expected = {
        (d, i, score)
        for (d, i), score in scores.items()
        if score >= min(len(items[i]), 26)
    }
    actual = {
        (row["doc_id"], row["item_id"], row["alignment_score"])
        for row in results
        if row["contaminated"]
    }
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) > 100


def test_detects_reformatted_partial_and_frequent_leaks_and_handles_edge_cases(spark):
    item = [*random_words("item", 20), "école"]
    long_item = random_words("long item", 500)
    items = [
        (1, text(item)),
        (2, text(item)),
        (2, text(item)),
        (3, text(long_item)),
        (4, None),
        (5, "two words"),
    ]
    items += [
        (None, text(random_words("long", 30_000)[-30:])),
        (6, text(random_words("odd", 70)[:20])),
    ]
    rows = [
        (1, "“" + ",\n".join(item).upper() + "”"),
        (2, text(random_words(2, 50), long_item[57:70], random_words(3, 50))),
        (3, text(random_words(2, 50), long_item[57:69], random_words(3, 50))),
        (4, text(item[:6], ["two", "words"])),
        (5, text(sorted(item))),
        *((100 + i, text(random_words(i, 30), item)) for i in range(200)),
        *edge_case_rows(),
    ]
    results = collect_in_input_order(
        find_contamination(
            create_documents_df(spark, rows),
            spark.createDataFrame(items, BENCHMARK_SCHEMA),
        )
    )
    actual = [(row["n_items"], row["item_id"]) for row in results]
    clean, shared_hit = (0, None), (1, 6)
    assert actual[:205] == [(2, 1), (1, 3), clean, clean, clean, *[(2, 1)] * 200]
    assert actual[205:] == [
        *[clean] * 5,
        (1, None),
        clean,
        shared_hit,
        shared_hit,
        shared_hit,
        clean,
        shared_hit,
        clean,
        clean,
    ]
    assert (results[0]["similarity"], results[1]["end_word"]) == (1, 63)


def test_handles_empty_inputs(spark):
    docs = create_documents_df(spark, [(1, "a b c")])
    benchmark = spark.createDataFrame([(1, "a b c")], BENCHMARK_SCHEMA)
    assert [
        row["contaminated"]
        for row in collect_in_input_order(find_contamination(docs, benchmark.limit(0)))
    ] == [False]
    assert find_contamination(docs.limit(0), benchmark).isEmpty()


def test_sample_report_matches_substring_search(spark, sample):
    items = [
        f" {text(normalize_words(item))} "
        for (item,) in sample_rows(sample, "benchmark", ["text"])
    ]
    padded_texts = {
        doc_id: f" {text(normalize_words(content))} "
        for doc_id, content, _ in sample_rows(sample)
    }
    expected = {
        doc_id: any(item in content for item in items)
        for doc_id, content in padded_texts.items()
    }
    assert (
        dict(
            contamination_report(spark, sample.folder)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
