"""Tests for PPM and unigram scores, checked against a byte-by-byte reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    random_words,
    sample_rows,
    text,
    split_words,
)
from tillroll.llm import key_counts
from tillroll.llm.language_model import score_documents
from tillroll.llm.queries import language_model_scores

END_SYMBOL = 255


def tokenize(content):
    return [*split_words(ascii_lower(content)), None]


def iter_contexts_and_symbols(content, order):
    symbols = (
        [END_SYMBOL] * order
        + list(" ".join(tokenize(content)[:-1]).encode())
        + [END_SYMBOL]
    )
    for pos in range(order, len(symbols)):
        yield [
            tuple(symbols[pos - length : pos]) for length in range(order, -1, -1)
        ], symbols[pos]


def fit_reference_ppm(train_texts, order):
    trie = defaultdict(Counter)
    for content in train_texts:
        for contexts, symbol in iter_contexts_and_symbols(content, order):
            for context in contexts:
                trie[context][symbol] += 1

    def probability(contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(trie.get, contexts)):
            total = sum(
                count for other, count in counts.items() if other not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return probability


def reference_word_scores(train_texts, texts):
    counts = Counter(token for content in train_texts for token in tokenize(content))
    total = counts.total()
    for token_counts in (
        [counts[token] for token in tokenize(content)] for content in texts
    ):
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, pytest.approx(
            score
        )


@pytest.mark.parametrize("order, frequent_keys", [(4, 300), (0, 1 << 22)])
def test_edge_case_scores_match_reference_regardless_of_broadcast_keys(
    spark, monkeypatch, order, frequent_keys
):
    monkeypatch.setattr(key_counts, "MAX_FREQUENT_KEYS", frequent_keys)
    rows = [
        *((seed, text(random_words(seed, 40, 200))) for seed in range(20)),
        *edge_case_rows(),
    ]
    train_texts = [row[1] for row in rows if row[0] is not None and row[0] % 2 == 0]
    scored = collect_in_input_order(
        score_documents(create_documents_df(spark, rows), col("doc_id") % 2 == 0, order)
    )
    probability = fit_reference_ppm(train_texts, order)
    for row in scored:
        log_probs = [
            math.log10(probability(*step))
            for step in iter_contexts_and_symbols(row["text"], order)
        ]
        assert row["score"] == pytest.approx(sum(log_probs))
        assert row["bits_per_byte"] == pytest.approx(
            -sum(log_probs) * math.log2(10) / len(log_probs)
        )
    actual = [
        (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"])
        for row in scored
    ]
    assert actual == list(reference_word_scores(train_texts, [row[1] for row in rows]))
    contexts, _ = list(iter_contexts_and_symbols("w12 w1", order))[-1]
    assert sum(probability(contexts, symbol) for symbol in range(256)) == pytest.approx(
        1
    )


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = collect_in_input_order(
        score_documents(create_documents_df(spark, [(1, "abc")]), lit(False))
    )
    assert (row["bits_per_byte"], row["base_score"], row["train_tokens"]) == (
        pytest.approx(8),
        0,
        0,
    )
    assert score_documents(create_documents_df(spark, []), lit(True)).isEmpty()


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, sample):
    texts = [content for _, content, _ in sample_rows(sample) if len(content) > 200][
        :240
    ]
    shuffled_texts = [
        "".join(random.Random(0).sample(content, len(content)))
        for content in texts[200:]
    ]
    scored = collect_in_input_order(
        score_documents(
            create_documents_df(spark, list(enumerate(texts + shuffled_texts))),
            col("doc_id") < 200,
        )
    )
    assert all(
        original["bits_per_byte"] < shuffled["bits_per_byte"]
        for original, shuffled in zip(scored[200:240], scored[240:])
    )


def test_sample_scores_match_reference(spark, sample):
    doc_ids, texts, _ = zip(*sample_rows(sample))
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids]
    scores = reference_word_scores(
        [content for content, held_out in zip(texts, held_out_mask) if not held_out],
        texts,
    )
    report = language_model_scores(spark, sample.folder)
    assert collect_by_id(
        report, "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
    ) == {
        doc_id: (held_out, *score)
        for doc_id, held_out, score in zip(doc_ids, held_out_mask, scores)
    }
