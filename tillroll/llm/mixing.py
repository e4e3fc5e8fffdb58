"""Sample documents from possibly overlapping sources to match target mixture weights."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.frames import quote_columns, text_udf
from tillroll.llm.token_flow import (
    Pattern,
    Source,
    compute_capped_targets,
    min_cost_flow,
)
from tillroll.llm.words import Words
from tillroll.sources.scratch import materialize

# Weights by source, or a function that computes them from the sources present (sorted by code point, nulls last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Sort each pattern's documents in 2 ** SLICE_BITS independent hash slices, so no task sorts a whole source.
SLICE_BITS = 12

# Sort duplicates of a row in runs of at most 2 ** RUN_BITS rows, so no single task has to sort them all.
RUN_BITS = 16

_PLAN_SCHEMA = """pattern string, pattern_size long,
           shares array<struct<source string, source_size long, target double, start long, end long>>"""
_ADDED_COLUMNS = ["size", "shares", "taken_for", "copies", "taken"]


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> DataFrame:
    """Compute how many times to sample each document for a mix of ``budget_ratio`` times the corpus word count.

    ``sources`` is an array of the sources a document belongs to. The budget is allocated by ``weights``, with each
    target capped at ``max_epochs`` times its source's size. Word counts are aggregated by membership pattern, and a
    min-cost flow assigns them to the targets, at a cost that increases with each epoch. Only the pattern totals
    are collected to the driver; more than ``max_patterns`` patterns raises ``ValueError``.

    Each pattern's documents then get cumulative word offsets in seeded hash order, repeated once per epoch, and
    each of its sources gets a contiguous range as long as its flow. A copy is assigned to the source whose range
    contains its midpoint. A non-overlapping source is therefore within half a document of its target, and sampling
    is deterministic. Exact order matters only in slices where a range ends, so other slices are not shuffled.

    Adds ``size`` (word count, split on ASCII whitespace); ``shares`` (``source``, ``source_size`` and ``target`` for
    each of the document's sources); ``taken_for`` (the source of each copy); ``copies``; and ``taken`` (total words
    sampled). Null is treated as a regular source, and a source without a weight has a target of 0. Documents with
    no words or no sources are not sampled. Duplicate rows and rows with a null id count as separate documents;
    ties on id and text are broken by read order.
    """
    spark = docs.sparkSession
    count_words = text_udf(
        spark, lambda texts: pa.array(Words.of(texts).counts), "long"
    )
    sorted_sources = array_sort(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    )
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    keyed_docs = docs.select(
        struct(*quote_columns(docs.drop(*_ADDED_COLUMNS).columns)).alias("row"),
        to_json(sorted_sources).alias("pattern"),
        sample_hash.alias("draw"),
        shiftright(sample_hash, 64 - SLICE_BITS).alias("slice"),
        "text",
    )

    def with_size(df: DataFrame) -> DataFrame:
        return df.withColumn("size", count_words("text")).drop("text")

    slices = materialize(
        with_size(keyed_docs)
        .groupBy("pattern", "slice")
        .agg(F.sum("size").alias("size"))
    )
    pattern_totals = slices.groupBy("pattern").agg(
        from_json("pattern", "array<string>"), F.sum("size")
    )
    patterns = pattern_totals.limit(max_patterns + 1).collect()
    if len(patterns) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} combinations of sources."
        )
    schema = StructType.fromDDL(_PLAN_SCHEMA)
    plan = _build_mix_plan(sorted(patterns), weights, budget_ratio, max_epochs)
    plan = spark.createDataFrame(
        pa.Table.from_pylist(plan, to_arrow_schema(schema)), schema
    )

    planned_docs = keyed_docs.join(
        broadcast(_with_boundary_slices(plan, slices)), "pattern"
    ).withColumn("middle", _approximate_position())
    is_boundary = array_contains("borders.slice", col("slice"))
    positioned_docs = with_size(planned_docs.where(~is_boundary)).unionByName(
        _with_exact_positions(with_size(planned_docs.where(is_boundary)))
    )
    sampled_sources = flatten(
        transform(
            "shares", lambda share: array_repeat(share["source"], _count_copies(share))
        )
    )
    return (
        positioned_docs.withColumn("taken_for", sampled_sources)
        .withColumn(
            "shares",
            transform("shares", lambda share: share.dropFields("start", "end")),
        )
        .withColumns(
            {"copies": F.size("taken_for"), "taken": F.size("taken_for") * col("size")}
        )
        .select("row.*", *_ADDED_COLUMNS)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times to produce the final mix."""
    return mixed_docs.select(inline(array_repeat(struct("*"), col("copies"))))


def cycle_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def _build_mix_plan(
    patterns: Sequence[tuple[str, list[Source], int]],
    weights: Weights,
    budget_ratio: float,
    max_epochs: int,
) -> list[dict]:
    pattern_sizes: dict[Pattern, int] = {
        tuple(sources): size for _, sources, size in patterns
    }
    source_sizes = Counter()
    for sources, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(sources, size))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = compute_capped_targets(
        source_sizes, weights, budget_ratio * sum(pattern_sizes.values()), max_epochs
    )
    flows = min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    def build_shares(sources: Pattern) -> list[dict]:
        bounds = [0, *accumulate(flows[sources].get(source, 0) for source in sources)]
        return [
            dict(
                source=source,
                source_size=source_sizes[source],
                target=targets[source],
                start=start,
                end=end,
            )
            for source, start, end in zip(sources, bounds, bounds[1:])
        ]

    return [
        dict(pattern=key, pattern_size=size, shares=build_shares(tuple(sources)))
        for key, sources, size in patterns
    ]


def _with_boundary_slices(plan: DataFrame, slices: DataFrame) -> DataFrame:
    """Add ``borders``: the ``slice``, ``start`` and ``end`` of each slice in which a source's range ends."""
    slice_ranges = slices.withColumn(
        "start", _words_before(["pattern"], "slice")
    ).withColumn("end", expr("start + size"))
    boundary_slices = (
        slice_ranges.join(broadcast(plan), "pattern")
        .where(
            "exists(shares, share -> try_mod(share.end, pattern_size) BETWEEN start AND end - 1)"
        )
        .groupBy("pattern")
        .agg(collect_list(struct("slice", "start", "end")).alias("borders"))
    )
    return materialize(
        plan.join(boundary_slices, "pattern", "left").withColumn(
            "borders", coalesce("borders", array())
        )
    )


def _approximate_position() -> Column:
    """Return the start of the document's slice if it is a boundary slice, else the previous boundary slice's end.

    No range ends between two boundary slices, so all positions between them are sampled equally often.
    """
    offsets_sql = "transform(borders, b -> CASE WHEN b.slice = slice THEN b.start WHEN b.slice < slice THEN b.end END)"
    return expr(f"coalesce(array_max({offsets_sql}), 0)")


def _with_exact_positions(df: DataFrame) -> DataFrame:
    """Update ``middle`` from the slice's start offset to the document's exact midpoint."""
    indexed = df.withColumn("entry", monotonically_increasing_id())
    docs_with_runs = materialize(indexed).withColumn(
        "run", shiftright("entry", RUN_BITS)
    )
    run_keys = ["pattern", "slice", "draw", "run"]
    run_sizes = docs_with_runs.groupBy(run_keys).agg(F.sum("size").alias("size"))
    run_starts = run_sizes.select(
        *run_keys, _words_before(["pattern", "slice"], "draw", "run").alias("run_start")
    )
    midpoint = expr("middle + run_start + size DIV 2") + _words_before(
        run_keys, "entry"
    )
    return (
        docs_with_runs.join(run_starts, run_keys)
        .withColumn("middle", midpoint)
        .select(df.columns)
    )


def _words_before(partition_by: Sequence[str], *order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _count_copies(share: Column) -> Column:
    """Count the epochs in which the document's midpoint falls within the source's range."""

    def count_epochs_before(position: Column) -> Column:
        return call_function(
            "div",
            position - col("middle") + col("pattern_size") - 1,
            col("pattern_size"),
        )

    copies = count_epochs_before(share["end"]) - count_epochs_before(share["start"])
    return when(col("size") > 0, copies).otherwise(0).cast("int")
