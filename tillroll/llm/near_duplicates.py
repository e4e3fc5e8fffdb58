"""Detect near-duplicate documents with an inverted-index join on MinHash signature coordinates."""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tillroll.llm.bloom import might_contain, bloom_anti_join
from tillroll.llm.frames import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    text_udf,
    with_struct_fields,
)
from tillroll.llm.linking import find_connected_components
from tillroll.llm.words import (
    LOWER_CASE,
    Words,
    iter_blocks,
    make_list_array,
    mix64,
    counts_to_offsets,
    run_starts,
    make_struct_array,
    window_hashes,
)
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize, materialized

# Maximum probability that a pair exactly at the threshold matches on too few coordinates. Drops quickly above it.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# Bytes of text per additional unit of weight when splitting groups into parts.
BYTES_PER_WEIGHT = 16_384

_SKETCH_SCHEMA = (
    "n_shingles long, digest binary, signature array<long>, short_signature binary"
)
_BITMAP_BITS = 2048


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    coordinates: int = 128,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    1. Index each distinct set under every (coordinate, value) pair of its MinHash signature. Two sets are
       candidates if they collide in at least ``required_matches`` posting lists.
    2. Apply prefix filtering: a candidate pair must collide in one of the shortest lists of both sets, so only
       those lists are merged. Long lists, which common phrases fill with much of the corpus, are skipped. Their
       collisions are counted from a short signature (one byte per coordinate) attached to each posting.
    3. Verify candidates against their full shingle sets and compute connected components of the verified pairs.

    No step materializes all pairs in a group or truncates a posting list; see ``linking.find_connected_components``.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hashes. A text
    with fewer than ``shingle_words`` words is one shingle. Adds ``n_shingles``, ``component_id`` (the minimum
    ``doc_id`` in the component) and ``kept`` (whether the document has that id). Null texts and texts without words
    never match. Rows with the same id are treated as one document and get the same component. Rows with a null id
    never match, have no component and are kept.
    """
    return join_results(
        docs,
        _find_duplicate_groups(docs, shingle_words, threshold, coordinates).drop(
            "n_rows"
        ),
    )


def keep_one_of_each_group(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    coordinates: int = 128,
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, with input columns and one row per id.

    If a kept id has multiple rows, one is chosen deterministically. Rows with a null id are deduplicated only by
    exact match. Documents without duplicates are not shuffled.
    """
    groups = _find_duplicate_groups(docs, shingle_words, threshold, coordinates)
    dropped_ids = groups.filter("NOT kept").select("doc_id")
    duplicate_ids = (
        groups.groupBy("doc_id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 1")
        .select("doc_id")
    )
    may_need_dedup = might_contain(
        materialize(dropped_ids.union(duplicate_ids)), "doc_id"
    )
    candidates = (
        docs.filter(may_need_dedup)
        .select("doc_id", struct("*").alias("row"))
        .join(dropped_ids, "doc_id", "left_anti")
    )
    digest = sha2(to_json("row"), 256)
    deduplicated = candidates.groupBy(
        "doc_id", when(col("doc_id").isNull(), digest)
    ).agg(min_by("row", digest).alias("row"))
    return docs.filter(~may_need_dedup).union(deduplicated.select("row.*"))


@materialized
def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, coordinates: int
) -> DataFrame:
    """Compute the near-duplicate result columns and the row count for each ``ROW_KEY``."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    matches = required_matches(coordinates, threshold)
    texts = select_keyed_texts(docs)
    sketch_udf = text_udf(
        docs.sparkSession,
        partial(_compute_sketches, shingle_words, coordinates),
        _SKETCH_SCHEMA,
    )
    sketches = materialize(
        with_struct_fields(texts, sketch_udf("text"))
        .withColumn("weight", expr(f"1 + octet_length(text) DIV {BYTES_PER_WEIGHT}"))
        .withColumn("entry", monotonically_increasing_id())
        .drop("text")
    )
    valid_sketches = sketches.filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    ).withColumn("node", col("doc_id"))
    representatives = valid_sketches.groupBy("digest").agg(
        F.min(struct("node", "entry")).alias("first")
    )
    exact_duplicates = materialize(
        lookup(valid_sketches, representatives, "digest")
        .filter("entry <> first.entry")
        .selectExpr("entry", "node AS a", "first.node AS b")
    )

    candidate_groups = find_connected_components(
        _build_prefix_postings(valid_sketches, exact_duplicates, coordinates, matches),
        valid_sketches.selectExpr("entry", "node", "short_signature AS payload"),
        partial(_make_collision_test, matches),
    )
    candidate_groups = candidate_groups.unionByName(
        candidate_groups.selectExpr("component AS node", "component").distinct()
    )
    candidates = valid_sketches.selectExpr("entry", "node", "weight", *ROW_KEY).join(
        exact_duplicates, "entry", "left_anti"
    )
    candidates = materialize(candidates.join(candidate_groups, "node"))
    candidate_texts = (
        texts.filter(might_contain(candidates, "doc_id"))
        .distinct()
        .join(candidates, ROW_KEY)
    )
    components = find_connected_components(
        candidates.selectExpr("component AS group", "entry", "weight"),
        candidate_texts.selectExpr("entry", "node", "text AS payload"),
        partial(
            _make_jaccard_test,
            shingle_words,
            Fraction(threshold).limit_denominator(10_000),
        ),
        known_links=exact_duplicates.drop("entry"),
    )
    return (
        sketches.groupBy(*ROW_KEY, "n_shingles")
        .agg(count("*").alias("n_rows"))
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumns(
            {
                "component_id": coalesce("component", "doc_id"),
                "kept": col("component").isNull(),
            }
        )
        .drop("component")
    )


def required_matches(coordinates: int, threshold: float) -> int:
    """Return the highest collision cutoff that misses at most ``MAX_FALSE_NEGATIVE_RATE`` of true pairs."""
    probabilities = (
        math.comb(coordinates, hits)
        * threshold**hits
        * (1 - threshold) ** (coordinates - hits)
        for hits in range(coordinates + 1)
    )
    matches = next(
        hits
        for hits, cdf in enumerate(accumulate(probabilities))
        if cdf > MAX_FALSE_NEGATIVE_RATE
    )
    if not matches:
        raise ValueError(
            f"{coordinates} coordinates are too few for a threshold of {threshold}."
        )
    return matches


def _build_prefix_postings(
    sketches: DataFrame, exact_duplicates: DataFrame, coordinates: int, matches: int
) -> DataFrame:
    """Build postings for each distinct shingle set, excluding singleton lists and its ``matches - 1`` longest lists.

    Each coordinate uses its own hash function, so the 64-bit value alone identifies a (coordinate, value) pair.
    """
    distinct_sketches = bloom_anti_join(sketches, exact_duplicates, "entry")
    postings = distinct_sketches.select(
        "entry", posexplode("signature").alias("coordinate", "value")
    )
    shared_value_counts = materialize(
        postings.groupBy("value").count().filter("count > 1")
    )
    prefixes = materialize(
        postings.join(shared_value_counts, "value")
        .groupBy("entry")
        .agg(
            collect_list(col("count") * coordinates + col("coordinate")).alias("ranks")
        )
        .filter(size("ranks") >= matches)
        .select(
            "entry",
            F.slice(sort_array("ranks"), 1, size("ranks") - (matches - 1)).alias(
                "ranks"
            ),
        )
    )
    values = transform(
        "ranks", lambda rank: get("signature", (rank % coordinates).cast("int"))
    )
    prefix_sketches = prefixes.join(
        sketches.filter(might_contain(prefixes, "entry")), "entry"
    )
    return materialize(
        prefix_sketches.select(
            explode(values).alias("group"), "entry", lit(1).alias("weight")
        )
    )


def _build_shingle_sets(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(texts, LOWER_CASE)
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        if n_words >= shingle_words:
            sorted_shingles = np.sort(
                shingles[start : start + n_words - shingle_words + 1]
            )
            shingle_sets.append(sorted_shingles[run_starts(sorted_shingles)])
        elif n_words:
            shingle_sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(hashes[start : start + n_words])],
                    np.uint64,
                )
            )
        else:
            shingle_sets.append(hashes[:0])
    return shingle_sets


def _compute_sketches(
    shingle_words: int, coordinates: int, texts: pa.Array
) -> pa.Array:
    shingle_sets = _build_shingle_sets(shingle_words, texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    nonempty_rows = np.flatnonzero(sizes)
    starts = counts_to_offsets(sizes)[nonempty_rows]
    signatures = np.zeros((len(shingle_sets), coordinates), np.uint64)
    for coordinate, multiplier in enumerate(
        mix64(np.arange(1, coordinates + 1, dtype=np.uint64)) | 1
    ):
        signatures[nonempty_rows, coordinate] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    return make_struct_array(
        n_shingles=sizes,
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
        signature=make_list_array(
            signatures.view(np.int64).ravel(),
            np.arange(len(shingle_sets) + 1) * coordinates,
        ),
        short_signature=pa.array(map(bytes, mix64(signatures).astype(np.uint8))),
    )


def _make_collision_test(
    matches: int, short_signatures: pa.Array
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that checks whether two short signatures collide in at least ``matches`` coordinates.

    Equal MinHash values map to equal bytes, so collisions are never undercounted.
    """
    signatures = np.frombuffer(
        b"".join(short_signatures.to_pylist()), np.uint8
    ).reshape(len(short_signatures), -1)
    return (
        lambda left, right: (signatures[left] == signatures[right]).sum(
            axis=1, dtype=np.uint16
        )
        >= matches
    )


def _make_jaccard_test(
    shingle_words: int, threshold: Fraction, texts: pa.Array
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that checks whether two texts have a Jaccard similarity of at least ``threshold``.

    The Hamming distance of parity bitmaps is a lower bound on the symmetric difference, pruning most pairs cheaply.
    """
    shingle_sets = [
        shingles
        for block in iter_blocks(texts)
        for shingles in _build_shingle_sets(shingle_words, texts[block])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = np.stack([_parity_bitmap(shingles) for shingles in shingle_sets])

    def meets_threshold(size_sums: np.ndarray, diff_sizes: np.ndarray) -> np.ndarray:
        return threshold.denominator * (
            size_sums - diff_sizes
        ) >= threshold.numerator * (size_sums + diff_sizes)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size_sums = sizes[left] + sizes[right]
        hamming_distances = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        diff_sizes = np.maximum(hamming_distances, np.abs(sizes[left] - sizes[right]))
        for pair in np.flatnonzero(meets_threshold(size_sums, diff_sizes)):
            diff_sizes[pair] = len(
                np.setxor1d(
                    shingle_sets[left[pair]],
                    shingle_sets[right[pair]],
                    assume_unique=True,
                )
            )
        return meets_threshold(size_sums, diff_sizes)

    return are_similar


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    bucket_counts = np.bincount(
        (shingles % _BITMAP_BITS).view(np.int64), minlength=_BITMAP_BITS
    )
    return np.packbits(bucket_counts.astype(np.uint8) & 1).view(np.uint64)
