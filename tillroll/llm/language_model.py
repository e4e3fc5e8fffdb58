"""Score documents using prediction by partial matching (PPM), with a unigram word model as a baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log10,
    posexplode,
    shiftright,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.llm.frames import ROW_KEY, join_results
from tillroll.llm.key_counts import KeyExtractor, compute_partial_counts, sum_values
from tillroll.llm.words import LOWER_CASE, Words, concat_texts
from tillroll.sources.scratch import materialize

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text symbol.
BOUNDARY = b"\xff"
ALPHABET_SIZE = 256

_END_OF_WORDS = 0


def score_documents(docs: DataFrame, training: Column, order: int = 4) -> DataFrame:
    """Score every document using models trained on the rows where ``training`` is true.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end-of-text symbol. PPM
    predicts each byte of the space-joined words from the preceding ``order`` bytes. If the byte is unseen in that
    context, the model escapes to a shorter one. The escape probability is based on the number of distinct bytes
    seen in the context (method C), and those bytes are excluded from all shorter contexts. The context trie is
    stored unpruned as a Spark table, so it isn't limited by a single machine's memory.

    Adds ``score`` (the text's log10 probability under PPM) and ``bits_per_byte`` (its code length per predicted
    symbol). Also adds the baseline ``base_score`` (log10 probability under a unigram model with add-one smoothing),
    ``n_tokens`` (words plus end-of-text), ``n_known`` (tokens seen in training) and ``train_tokens``. Words are
    identified by 64-bit hashes.

    A null or empty text contains only the end-of-text symbol. A null ``training`` value is treated as false, and
    training rows are not deduplicated. With no training data, every byte has probability 1/256.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")
    word_scores, ppm_scores = run_concurrently(
        docs.sparkSession,
        partial(_compute_word_scores, docs, training),
        partial(_compute_ppm_scores, docs, training, order),
    )
    return join_results(join_results(docs, word_scores), ppm_scores)


def compute_log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``value``: the log10 probability of its last byte given the preceding bytes.

    ``key`` packs the n-gram's ``order + 1`` bytes, with the predicted byte least significant, and ``n`` is its
    training count. Counts for the trie's inner levels are aggregated from the leaves, then probabilities are computed
    from the root down. A context has at most 256 rows and an n-gram at most 256 extensions, so window partitions
    and join groups stay small.
    """
    suffixes = posexplode(
        array(*map(_last_bytes, range(1, order + 1))).cast("array<long>")
    )
    inner_nodes = ngrams.select(suffixes.alias("depth", "key"), "n", "uses").groupBy(
        "depth", "key"
    )
    inner_nodes = materialize(
        inner_nodes.agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    )
    root, *levels = (
        *(
            inner_nodes.filter(col("depth") == depth).drop("depth")
            for depth in range(order)
        ),
        ngrams,
    )

    uniform_prior = {
        "shorter_n": 1,
        "shorter_mass": ALPHABET_SIZE,
        "shorter_value": -math.log10(ALPHABET_SIZE),
    }
    log_probs = _compute_level_probabilities(
        root.withColumns({name: lit(value) for name, value in uniform_prior.items()})
    )
    for n_bytes, level in enumerate(levels, start=1):
        backoff = log_probs.select("key", "n", "mass", "value").toDF(
            "suffix", *uniform_prior
        )
        log_probs = _compute_level_probabilities(
            level.withColumn("suffix", _last_bytes(n_bytes)).join(backoff, "suffix")
        )
    return materialize(log_probs.selectExpr("key", "uses", "value", "n > 0 AS known"))


def _compute_ppm_scores(docs: DataFrame, training: Column, order: int) -> DataFrame:
    extract_ngrams = partial(_extract_ngram_keys, order)
    return sum_values(
        docs,
        extract_ngrams,
        compute_log_probabilities(_counts(docs, training, extract_ngrams), order),
    ).select(
        *ROW_KEY,
        col("total").alias("score"),
        (-math.log2(10) * expr("total / n_keys")).alias("bits_per_byte"),
    )


def _compute_word_scores(docs: DataFrame, training: Column) -> DataFrame:
    token_counts = _counts(docs, training, _extract_token_keys)
    train_tokens, vocab_size = token_counts.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)"
    ).first()
    smoothed_cols = {
        "value": log10((col("n") + 1) / (train_tokens + vocab_size + 1)),
        "known": col("n") > 0,
    }
    return sum_values(
        docs, _extract_token_keys, token_counts.withColumns(smoothed_cols)
    ).selectExpr(
        *ROW_KEY,
        "n_keys AS n_tokens",
        "n_known",
        f"{train_tokens}L AS train_tokens",
        "total AS base_score",
    )


def _compute_level_probabilities(level: DataFrame) -> DataFrame:
    """Compute one trie level's log probabilities from the counts, context mass and values of the next lower order.

    Any byte seen in a context has also been seen in its shorter contexts. Excluding those bytes therefore only
    subtracts their counts from the next shorter context's mass and rescales the remaining probabilities uniformly.
    """
    context_window = Window.partitionBy("context")
    is_seen = col("n") > 0
    totals = level.withColumn("context", shiftright("key", 8)).withColumns(
        {
            "kinds": count_if(is_seen).over(context_window),
            "mass": F.sum(when(is_seen, col("n") + 1).otherwise(0)).over(
                context_window
            ),
            "excluded": F.sum(when(is_seen, col("shorter_n"))).over(context_window),
        }
    )
    value = """CASE WHEN n > 0 THEN log10(n / mass)
                    WHEN mass = 0 THEN shorter_value
                    ELSE log10(kinds / mass) + log10(shorter_mass / (shorter_mass - excluded)) + shorter_value END"""
    return totals.selectExpr("key", "n", "uses", "mass", f"{value} AS value")


def _last_bytes(n_bytes: int) -> Column:
    return col("key").bitwiseAND((1 << 8 * n_bytes) - 1)


def _counts(docs: DataFrame, training: Column, extract_keys: KeyExtractor) -> DataFrame:
    """Count the occurrences of each ``key`` in all documents (``uses``) and in the training set (``n``)."""
    is_training = coalesce(training, lit(False))
    train_counts = compute_partial_counts(
        docs.filter(is_training), extract_keys
    ).selectExpr("key", "n", "n AS uses")
    holdout_counts = compute_partial_counts(
        docs.filter(~is_training), extract_keys
    ).selectExpr("key", "0L AS n", "n AS uses")
    grouped_counts = train_counts.unionByName(holdout_counts).groupBy("key")
    return materialize(
        grouped_counts.agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    )


def _extract_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, LOWER_CASE)
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_OF_WORDS)
    return keys, words.offsets + np.arange(len(words.offsets))


def _extract_ngram_keys(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte of a text, and its end-of-text symbol, into a key with the preceding ``order`` bytes."""
    raw, offsets = concat_texts(
        Words.of(texts, LOWER_CASE).joined(), BOUNDARY * (order + 1)
    )
    ngrams = np.ndarray(len(raw), ">i8", BOUNDARY * 7 + raw, strides=1) & (
        (1 << 8 * (order + 1)) - 1
    )
    padding_indices = (offsets[1:, None] - np.arange(1, order + 1)).ravel()
    return np.delete(ngrams, padding_indices), offsets - order * np.arange(len(offsets))
