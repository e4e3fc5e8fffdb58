"""Deduplicate exact substrings across documents by compacting the corpus's De Bruijn graph."""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from tillroll.llm.bloom import might_contain, bloom_anti_join
from tillroll.llm.frames import (
    ROW_KEY,
    join_sparse_results,
    select_keyed_texts,
    let,
    map_batches,
    text_udf,
    with_struct_fields,
)
from tillroll.llm.words import (
    Words,
    iter_blocks,
    concat_texts,
    make_list_array,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    make_struct_array,
    window_hashes,
    window_minima,
)
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize, materialized

_SKETCH_SCHEMA = "digest binary, n_words int, runs array<struct<minimizer long, first int, last int>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, keep_spacing: bool = True
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller id.

    Each sequence of ``window`` words (a k-mer) is an edge in a De Bruijn graph, and each document is a walk.

    1. Identical k-mers share a minimizer, so only passages with repeated minimizers are added to the graph. This
       prunes most of the corpus with no false negatives. Only the first copy of an exact duplicate text is added.
    2. Edges are counted and joined back to the walks. A repeated edge is merged with the next unless the graph
       branches between them, which compacts the repeats into nonbranching paths.
    3. Each path's words are read from its source offsets, and paths match only if their words have the same
       SHA-256, so k-mer hash collisions cannot cause false positives.

    Every step aggregates before joining, so the cost is linear even if a third of the corpus shares a passage.

    Words are split on ASCII whitespace and compared without normalization. Adds ``spans`` (each with its ``start``
    and ``length`` in words and the ``origin_id`` and ``origin_start`` of its first occurrence), ``n_words``,
    ``n_removed`` and ``kept_text``. ``kept_text`` preserves the whitespace after each remaining word, or uses
    single spaces if ``keep_spacing`` is false. Repeats are detected in the input, not in the remaining text.
    Repeats within a row or between rows with the same id are not removed. Rows with a null id are excluded from
    matching. Null text becomes an empty string.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")
    with_spans = join_sparse_results(
        docs, _find_repeated_spans(docs, window)
    ).withColumn("spans", coalesce("spans", array()))
    remove_udf = text_udf(
        docs.sparkSession,
        partial(_remove_spans, keep_spacing),
        "n_words long, n_removed long, kept_text binary",
    )
    result = with_struct_fields(
        with_spans, remove_udf("text", col("spans.start"), col("spans.length"))
    )
    return result.withColumn("kept_text", col("kept_text").cast("string"))


@materialized
def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the repeated ``spans`` per ``ROW_KEY``, omitting rows that have none."""
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    sketch_udf = text_udf(
        docs.sparkSession, partial(_compute_sketches, window), _SKETCH_SCHEMA
    )
    sketches = materialize(
        with_struct_fields(texts, sketch_udf("text"))
        .filter(col("n_words") >= window)
        .withColumn("entry", monotonically_increasing_id())
        .drop("text")
    )
    first_occurrences = sketches.groupBy("digest").agg(
        F.min(struct("doc_id", "entry")).alias("origin")
    )
    exact_duplicates = materialize(
        lookup(sketches, first_occurrences, "digest")
        .filter("entry <> origin.entry")
        .selectExpr(
            "entry", *ROW_KEY, "n_words AS length", "origin.doc_id AS origin_id"
        )
        .withColumns({"start": lit(0), "origin_start": lit(0)})
    )
    passages = _find_candidate_passages(texts, sketches, exact_duplicates, window)
    repeats = _verify_repeats(passages, _find_nonbranching_paths(passages, window))

    spans = sort_array(
        collect_set(struct("start", "length", "origin_id", "origin_start"))
    )
    later_occurrences = repeats.unionByName(exact_duplicates.drop("entry")).filter(
        "origin_id < doc_id"
    )
    return later_occurrences.groupBy(ROW_KEY).agg(spans.alias("spans"))


def _find_candidate_passages(
    texts: DataFrame, sketches: DataFrame, exact_duplicates: DataFrame, window: int
) -> DataFrame:
    """Return passages with repeated minimizers: ``passage`` id, ``ROW_KEY``, ``start`` word offset and ``words``."""
    runs = bloom_anti_join(sketches, exact_duplicates, "entry").select(
        "entry", inline("runs")
    )
    repeated_minimizers = materialize(
        runs.groupBy("minimizer").count().filter("count > 1").select("minimizer")
    )
    candidates = materialize(
        runs.join(repeated_minimizers, "minimizer", "left_semi")
        .groupBy("entry")
        .agg(sort_array(collect_list(struct("first", "last"))).alias("runs"))
        .join(sketches.select("entry", *ROW_KEY), "entry")
    )
    extract_udf = text_udf(
        texts.sparkSession,
        partial(_extract_passages, window),
        "array<struct<start int, words binary>>",
    )
    candidate_texts = texts.filter(might_contain(candidates, "doc_id")).join(
        candidates, ROW_KEY
    )
    passages = candidate_texts.select(*ROW_KEY, inline(extract_udf("text", "runs")))
    return materialize(passages.withColumn("passage", monotonically_increasing_id()))


def _find_nonbranching_paths(passages: DataFrame, window: int) -> DataFrame:
    """Return ``passage``, ``offset`` and ``length`` for each walk along a maximal nonbranching path of repeated edges.

    An edge that is always followed by the same word has one successor. If that successor has the same traversal
    count, it has no other predecessor. All walks therefore enter and leave such a path at the same edges, and
    using their offsets avoids the iterative pointer jumping that the graph alone would require.
    """
    schema = "passage long, offset int, edge long, next_word int"
    kmers = map_batches(
        passages.select("passage", "words"), partial(_emit_kmers, window), schema
    )
    edges = kmers.groupBy("edge").agg(
        expr("count(*) AS walks"), expr("min(next_word) < max(next_word) AS forks")
    )
    passage_window = Window.partitionBy("passage").orderBy("offset")
    continues_path = (
        (lag("offset").over(passage_window) == col("offset") - 1)
        & (lag("walks").over(passage_window) == col("walks"))
        & ~lag("forks").over(passage_window)
    )
    cumulative_window = passage_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        kmers.join(materialize(edges.filter("walks > 1")), "edge")
        .select(
            "passage", "offset", coalesce(~continues_path, lit(True)).alias("opens")
        )
        .withColumn("path", count_if("opens").over(cumulative_window))
        .groupBy("passage", "path")
        .agg(
            F.min("offset").alias("offset"),
            (count("*") + window - 1).cast("int").alias("length"),
        )
    )


def _verify_repeats(passages: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each walk's span in its document and that span's first occurrence in the corpus, matched by SHA-256."""

    def build_span(words: Column, path: Column) -> Column:
        digest = unhex(
            sha2(
                concat_ws(" ", F.slice(words, path["offset"] + 1, path["length"])), 256
            )
        )
        start = col("start") + path["offset"]
        return struct(
            start.alias("start"), path["length"].alias("length"), digest.alias("digest")
        )

    paths_by_passage = paths.groupBy("passage").agg(
        collect_list(struct("offset", "length")).alias("paths")
    )
    passage_words = split(col("words").cast("string"), " ")
    span_structs = let(
        passage_words,
        lambda words: transform("paths", lambda path: build_span(words, path)),
    )
    spans = materialize(
        passages.join(paths_by_passage, "passage").select(
            *ROW_KEY, inline(span_structs)
        )
    )
    first_occurrences = spans.groupBy("digest").agg(
        F.min(struct("doc_id", "start")).alias("origin")
    )
    return lookup(spans, first_occurrences, "digest").selectExpr(
        *ROW_KEY,
        "start",
        "length",
        "origin.doc_id AS origin_id",
        "origin.start AS origin_start"
    )


def _compute_sketches(window: int, texts: pa.Array) -> pa.Array:
    """Group each text's k-mers into runs that share a minimizer (the smallest hash of a k-mer's subwindows)."""
    words = Words.of(texts)
    minimizer_width = window * 3 // 5
    positions, text_indices = words.windows(window)
    minimizers = window_minima(
        window_hashes(words.hashes(), minimizer_width), window - minimizer_width + 1
    )[positions]
    kmer_offsets = (positions - words.offsets[text_indices]).astype(np.int32)
    is_start = run_starts(minimizers, text_indices)
    runs = make_struct_array(
        minimizer=minimizers[is_start].view(np.int64),
        first=kmer_offsets[is_start],
        last=kmer_offsets[np.roll(is_start, -1)],
    )
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return make_struct_array(
        digest=pa.array([hashlib.sha256(content).digest() for content in contents]),
        n_words=words.counts.astype(np.int32),
        runs=make_list_array(
            runs, np.searchsorted(text_indices[is_start], np.arange(len(texts) + 1))
        ),
    )


def _extract_passages(window: int, texts: pa.Array, runs: pa.ListArray) -> pa.Array:
    """Merge adjacent runs into passages and extract their words."""
    words = Words.of(texts)
    text_indices = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy())
    first, last = (
        words.offsets[text_indices] + field.to_numpy()
        for field in runs.flatten().flatten()
    )
    is_start = first != np.roll(last, 1) + 1
    starts = first[is_start]
    lengths = last[np.roll(is_start, -1)] + window - starts
    passages = make_struct_array(
        start=(starts - words.offsets[text_indices[is_start]]).astype(np.int32),
        words=_join_with_spaces(
            words.strings().take(concat_ranges(starts, lengths)),
            counts_to_offsets(lengths),
        ),
    )
    return make_list_array(
        passages, np.searchsorted(text_indices[is_start], np.arange(len(texts) + 1))
    )


def _emit_kmers(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per k-mer. ``next_word`` is an odd-valued hash of the next word, or 0 at the end of a passage."""
    for batch in batches:
        for block in iter_blocks(batch["words"]):
            words = Words.of(batch["words"][block])
            hashes = words.hashes()
            positions, text_indices = words.windows(window)
            next_word_hashes = (
                hashes.take(positions + window, mode="clip").astype(np.int32) | 1
            )
            yield pa.record_batch(
                {
                    "passage": batch["passage"][block].take(text_indices),
                    "offset": (positions - words.offsets[text_indices]).astype(
                        np.int32
                    ),
                    "edge": window_hashes(hashes, window)[positions].view(np.int64),
                    "next_word": next_word_hashes
                    * (positions + window < words.offsets[text_indices + 1]),
                }
            )


def _remove_spans(
    keep_spacing: bool, texts: pa.Array, starts: pa.ListArray, lengths: pa.ListArray
) -> pa.Array:
    words = Words.of(texts)
    n_words = len(words.starts)
    span_starts = (
        np.repeat(words.offsets[:-1], starts.value_lengths().to_numpy())
        + starts.flatten().to_numpy()
    )
    span_ends = span_starts + lengths.flatten().to_numpy()
    keep_mask = (
        np.cumsum(
            np.bincount(span_starts, minlength=n_words + 1)
            - np.bincount(span_ends, minlength=n_words + 1)
        )[:-1]
        == 0
    )
    kept_offsets = counts_to_offsets(keep_mask)[words.offsets]
    kept_text = (
        _remove_words(texts, words, ~keep_mask)
        if keep_spacing
        else _join_with_spaces(words.strings().filter(keep_mask), kept_offsets)
    )
    return make_struct_array(
        n_words=words.counts,
        n_removed=words.counts - np.diff(kept_offsets),
        kept_text=kept_text,
    )


def _remove_words(texts: pa.Array, words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and their trailing whitespace from the texts."""
    raw, bounds = concat_texts(texts, b" ")
    whitespace_ends = np.minimum(
        np.append(words.starts, len(raw))[1:], np.repeat(bounds[1:], words.counts)
    )
    keep_mask = np.ones(len(raw), bool)
    keep_mask[
        concat_ranges(
            words.starts[remove_mask], (whitespace_ends - words.starts)[remove_mask]
        )
    ] = False
    keep_mask[bounds[1:] - 1] = False
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(keep_mask)[bounds]),
        pa.py_buffer(np.frombuffer(raw, np.uint8)[keep_mask]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
        pa.binary()
    )


def _join_with_spaces(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(make_list_array(strings.cast(pa.binary()), offsets), b" ")
