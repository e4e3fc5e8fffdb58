"""Detect exact and edited copies of benchmark items in training data, using local alignment seeded by rare n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    sequence,
    size,
    struct,
)

from tillroll.llm.bloom import build_bloom_filter, may_hold
from tillroll.llm.frames import (
    ROW_KEY,
    join_sparse_results,
    select_keyed_texts,
    map_batches,
    text_udf,
    with_struct_fields,
)
from tillroll.llm.key_counts import compute_partial_counts
from tillroll.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    iter_blocks,
    make_list_array,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    make_struct_array,
    window_hashes,
)
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize, materialized

MATCH, MISMATCH, GAP = 2, -1, -1

# To bound row size, items are aligned in chunks of at most 2 * CHUNK_STRIDE words with 50% overlap, and documents
# in passages made of a tile of TILE_WORDS words plus CONTEXT_WORDS on each side.
CHUNK_STRIDE = 32
TILE_WORDS = 64
CONTEXT_WORDS = 96

# Within each group of this many consecutive n-grams of an item, the most frequent 25% are not used as seeds.
SEED_NEIGHBOURHOOD = 16

# Punctuation and spaces from the Latin-1 and General Punctuation blocks, such as curly quotes and dashes.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}]"

_PASSAGE_SCHEMA = (
    "doc_id long, text_key long, start long, words array<long>, seeds array<long>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging an alignment as contamination.

    An alignment must score at least as high as an exact match of ``min_share`` of the item. That match length has a
    floor of ``min_words`` (or the full length of a shorter item), so common phrases aren't flagged, and is capped
    at ``enough_words``, so excerpts of long items are.
    """

    min_share: float = 0.5
    min_words: int = 7
    enough_words: int = 13

    def required_score(self, item_length: Column) -> Column:
        min_match_length = greatest(self.min_share * item_length, lit(self.min_words))
        return MATCH * least(min_match_length, item_length, lit(self.enough_words))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    seed_words: int = 3,
) -> DataFrame:
    """Flag documents that contain an exact or edited copy of an item in ``benchmark`` (``item_id``, ``text``).

    1. Count the corpus frequency of each benchmark word and select each item's rarer n-grams of ``seed_words``
       words as seeds. Rarity is relative within the item, so even a widely leaked item has seeds.
    2. Extract candidate passages with a size-bounded Bloom filter of the seeds and join them to the items. Full
       documents are not shuffled, and the benchmark is neither collected nor explicitly broadcast.
    3. Score each passage-item pair with word-level Smith-Waterman alignment.

    Case and punctuation are ignored. Adds ``contaminated`` and, for the best alignment (ties broken by lowest item
    id, then earliest position), ``item_id``, ``alignment_score``, ``similarity`` (the fraction of a perfect score)
    and ``end_word`` (the exclusive end offset in words). For clean documents these are null, and ``n_items``, the
    number of leaked items, is 0. Null or empty text is treated as clean. Items shorter than ``seed_words`` words
    are never detected. A null ``doc_id`` or ``item_id`` is treated as a regular id.
    """
    if not 1 <= seed_words <= CHUNK_STRIDE or rule.enough_words > CHUNK_STRIDE:
        raise ValueError(
            f"Seeds and sufficient copies must have from 1 to {CHUNK_STRIDE} words."
        )
    joined = join_sparse_results(docs, _find_leaks(docs, benchmark, rule, seed_words))
    return joined.withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": expr("ifnull(n_items, 0)"),
        }
    )


@materialized
def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, seed_words: int
) -> DataFrame:
    """Return the best alignment for each contaminated ``ROW_KEY``."""
    chunks = _chunk_benchmark(benchmark, rule, seed_words)
    seeds = _select_rare_seeds(docs, chunks, seed_words)
    extract_passages = partial(
        _extract_candidate_passages,
        seed_words,
        build_bloom_filter(seeds.select("seed")),
    )
    passages = materialize(
        map_batches(
            select_keyed_texts(docs), extract_passages, _PASSAGE_SCHEMA
        ).withColumn("passage", monotonically_increasing_id())
    )
    hits = passages.select("passage", explode("seeds").alias("seed")).join(
        seeds, "seed"
    )
    pairs = (
        hits.select("passage", "piece")
        .distinct()
        .join(chunks.drop("grams"), "piece")
        .join(passages, "passage")
    )

    align_udf = arrow_udf(_align, "score int, end long")
    alignments = with_struct_fields(
        pairs, align_udf("piece_words", "words", "required")
    ).filter("score >= required")
    best_alignment = F.min(
        struct(
            (-col("score")).alias("cost"),
            "item_id",
            (col("start") + col("end")).alias("end_word"),
            (col("score") / (MATCH * size("piece_words"))).alias("similarity"),
        )
    )
    return (
        alignments.groupBy(*ROW_KEY, "item_id")
        .agg(best_alignment.alias("best"))
        .groupBy(ROW_KEY)
        .agg(F.min("best").alias("best"), count("*").alias("n_items"))
        .selectExpr(
            *ROW_KEY,
            "n_items",
            "best.item_id",
            "-best.cost AS alignment_score",
            "best.similarity",
            "best.end_word",
        )
    )


def smith_waterman(match_matrix: np.ndarray) -> tuple[int, int]:
    """Return the score and exclusive end column of the best local alignment for a boolean match matrix.

    With a linear gap penalty, a cumulative maximum resolves all gaps in a row, so each row can be vectorized.
    """
    gap_penalties = GAP * np.arange(match_matrix.shape[1] + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for match_scores in np.where(match_matrix, MATCH, MISMATCH):
        row[1:] = np.maximum(np.maximum(row[:-1] + match_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _chunk_benchmark(
    benchmark: DataFrame, rule: ContaminationRule, seed_words: int
) -> DataFrame:
    """Split benchmark items into overlapping chunks.

    Returns ``piece`` (the chunk id), ``item_id``, ``piece_words``, ``grams`` and the ``required`` score.
    """
    hash_udf = text_udf(
        benchmark.sparkSession,
        partial(_hash_words_and_ngrams, seed_words),
        "words array<long>, grams array<long>",
    )
    items = with_struct_fields(
        benchmark.select("item_id", "text").distinct(), hash_udf("text")
    ).filter("size(grams) > 0")
    starts = sequence(
        lit(1), greatest(size("words") - CHUNK_STRIDE, lit(1)), lit(CHUNK_STRIDE)
    )
    return materialize(
        items.withColumn("first", explode(starts)).select(
            monotonically_increasing_id().alias("piece"),
            "item_id",
            F.slice("words", col("first"), 2 * CHUNK_STRIDE).alias("piece_words"),
            F.slice("grams", col("first"), 2 * CHUNK_STRIDE - seed_words + 1).alias(
                "grams"
            ),
            rule.required_score(size("words")).alias("required"),
        )
    )


def _select_rare_seeds(
    docs: DataFrame, pieces: DataFrame, seed_words: int
) -> DataFrame:
    """Return each chunk's rarer n-grams as (``piece``, ``seed``), ranked by the product of corpus word counts."""
    words = pieces.select(
        "piece", "grams", posexplode("piece_words").alias("position", "key")
    )
    words = words.withColumn("seed", get("grams", col("position"))).drop("grams")
    partial_counts = compute_partial_counts(
        docs, partial(_filter_word_hashes, build_bloom_filter(words.select("key")))
    )
    word_counts = partial_counts.groupBy("key").agg(F.sum("n").alias("n"))
    ngram_window = (
        Window.partitionBy("piece").orderBy("position").rowsBetween(0, seed_words - 1)
    )
    neighbourhood_window = Window.partitionBy(
        "piece", expr(f"position DIV {SEED_NEIGHBOURHOOD}")
    )
    return materialize(
        lookup(words, word_counts, "key", "left")
        .withColumn(
            "commonness", F.sum(log1p(coalesce("n", lit(1)))).over(ngram_window)
        )
        .filter("seed IS NOT NULL")
        .withColumn(
            "rank",
            percent_rank().over(neighbourhood_window.orderBy(F.round("commonness"))),
        )
        .filter("rank <= 0.75")
        .select("piece", "seed")
        .distinct()
    )


def _normalized_words(texts: pa.Array) -> Words:
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    case_folded = pa.array(
        [
            text if text.isascii() else text.decode(errors="replace").lower().encode()
            for text in raw_texts
        ]
    )
    return Words.of(
        pc.replace_substring_regex(
            case_folded.cast(pa.string()), _UNICODE_PUNCTUATION, " "
        ),
        LETTERS_AND_DIGITS,
    )


def _hash_words_and_ngrams(seed_words: int, texts: pa.Array) -> pa.Array:
    words = _normalized_words(texts)
    hashes = words.hashes()
    positions, _ = words.windows(seed_words)
    return make_struct_array(
        words=make_list_array(hashes.view(np.int64), words.offsets),
        grams=make_list_array(
            window_hashes(hashes, seed_words)[positions].view(np.int64),
            positions.searchsorted(words.offsets),
        ),
    )


def _filter_word_hashes(
    wanted: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = _normalized_words(texts)
    hashes = words.hashes()
    hits = np.flatnonzero(may_hold(wanted, hashes))
    return hashes[hits].view(np.int64), hits.searchsorted(words.offsets)


def _extract_candidate_passages(
    seed_words: int, wanted: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each tile in which a seed may start, with its surrounding context and candidate seed n-grams."""
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            words = _normalized_words(batch["text"][block])
            hashes = words.hashes()
            ngram_hashes = window_hashes(hashes, seed_words)
            hits = np.flatnonzero(may_hold(wanted, ngram_hashes))
            doc_indices = words.offsets.searchsorted(hits, side="right") - 1
            within_doc = hits + seed_words <= words.offsets[doc_indices + 1]
            hits, doc_indices = hits[within_doc], doc_indices[within_doc]

            tile_starts = hits - (hits - words.offsets[doc_indices]) % TILE_WORDS
            hit_offsets = np.flatnonzero(run_starts(tile_starts))
            tile_starts, doc_indices = (
                tile_starts[hit_offsets],
                doc_indices[hit_offsets],
            )
            starts = np.maximum(tile_starts - CONTEXT_WORDS, words.offsets[doc_indices])
            lengths = (
                np.minimum(
                    tile_starts + TILE_WORDS + CONTEXT_WORDS,
                    words.offsets[doc_indices + 1],
                )
                - starts
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][block].take(doc_indices) for name in ROW_KEY},
                    "start": starts - words.offsets[doc_indices],
                    "words": make_list_array(
                        hashes[concat_ranges(starts, lengths)].view(np.int64),
                        counts_to_offsets(lengths),
                    ),
                    "seeds": make_list_array(
                        ngram_hashes[hits].view(np.int64),
                        np.append(hit_offsets, len(hits)),
                    ),
                }
            )


def _align(pieces: pa.Array, passages: pa.Array, required: pa.Array) -> pa.Array:
    """Align each chunk-passage pair. Pairs sharing too few words to reach the required score are skipped (score 0)."""
    results = np.zeros((len(pieces), 2), np.int64)
    for i, (chunk, passage, min_score) in enumerate(
        zip(pieces, passages, required.to_pylist())
    ):
        match_matrix = chunk.values.to_numpy()[:, None] == passage.values.to_numpy()
        if MATCH * np.count_nonzero(match_matrix.any(axis=1)) >= min_score:
            results[i] = smith_waterman(match_matrix)
    return make_struct_array(
        score=results[:, 0].astype(np.int32), end=results[:, 1].copy()
    )
