"""Find connected components of similar items within groups, without materializing all pairs."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct

from tillroll.llm.frames import map_batches
from tillroll.llm.words import run_starts
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize

# Takes a batch of payloads and returns a vectorized similarity predicate over two arrays of row indices.
PairTest = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Target total member weight per part (a hash bucket within a group). A task compares one or two parts at a time.
PART_WEIGHT = 256


def find_connected_components(
    members: DataFrame,
    items: DataFrame,
    test: PairTest,
    known_links: DataFrame | None = None,
) -> DataFrame:
    """Map each ``node`` to its ``component`` (the minimum connected node id), omitting the minimum nodes themselves.

    ``members`` assigns each ``entry`` to any number of ``group``s, with a ``weight`` of at least 1 for its size.
    ``items`` provides each entry's ``node`` and ``payload``. Two nodes have an edge if they share a group and pass
    ``test``, or if they appear as ``a`` and ``b`` in ``known_links``.

    Large groups are split into parts by two independent hashes, so edges within parts already connect most of
    a group. Members outside its largest component are then compared with every other member of the group, two
    parts at a time. Pairs already known to be connected are skipped, and tasks return only spanning forests.
    The result is exact, and even a very large group of near-duplicates takes linear time.
    """
    group_sizes = members.groupBy("group").agg(
        expr("count(*) AS n"), expr(f"ceil(sum(weight) / {PART_WEIGHT}) AS parts")
    )
    members = materialize(
        lookup(members, group_sizes.filter("n > 1").drop("n"), "group").join(
            items, "entry"
        )
    )
    part_ids_sql = "array(pmod(xxhash64(group, entry), parts), parts + pmod(xxhash64(entry, group, 1), parts))"
    edges = _find_edges(
        members.withColumn(
            "cell", expr(f"explode(if(parts = 1, array(0L), {part_ids_sql}))")
        ),
        test,
    )
    labels = connected_components(
        edges if known_links is None else edges.unionByName(known_links)
    )

    split_members = _relabel(members.filter("parts > 1"), "node", labels)
    unresolved_groups = materialize(_find_unresolved_groups(split_members))
    if unresolved_groups.isEmpty():
        return labels
    merged_labels = connected_components(
        _find_edges(
            _replicate_to_cells(split_members.join(unresolved_groups, "group")), test
        )
    )
    return materialize(
        _relabel(labels, "component", merged_labels).unionByName(merged_labels)
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.select("node", "component").toDF(column, "label"), column, "left"
    )
    return joined.withColumn(column, coalesce("label", column)).drop("label")


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return multi-node groups with their highest-weight node (``core``) and the part counts for it and the rest."""
    return (
        members.groupBy("group", "node")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct("weight", "node")).alias("core"),
            F.sum("weight").alias("total"),
        )
        .filter("total > core.weight")
        .selectExpr(
            "group",
            "core.node AS core",
            f"ceil(core.weight / {PART_WEIGHT}) AS core_parts",
            f"ceil((total - core.weight) / {PART_WEIGHT}) AS rim_parts",
        )
    )


def _replicate_to_cells(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``cell`` (pair of parts) that includes its part, skipping core-core pairs."""
    part_sql = "if(node = core, rim_parts + pmod(xxhash64(entry), core_parts), pmod(xxhash64(entry), rim_parts))"
    return (
        members.withColumn("part", expr(part_sql))
        .withColumn(
            "partner",
            expr(
                "explode(sequence(0, if(node = core, 0, core_parts) + rim_parts - 1))"
            ),
        )
        .withColumn(
            "cell",
            expr(
                "least(part, partner) * (rim_parts + core_parts) + greatest(part, partner)"
            ),
        )
    )


def _find_edges(members: DataFrame, test: PairTest) -> DataFrame:
    cells = members.select("group", "cell", "node", "payload").repartition(
        "group", "cell"
    )
    sorted_cells = cells.sortWithinPartitions("group", "cell", "node")
    return map_batches(
        sorted_cells, partial(_build_spanning_forests, test), "a long, b long"
    )


def _build_spanning_forests(
    test: PairTest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per batch, comparing rows at increasing offsets within all of its cells at once."""
    for batch in _rebatch_by_cell(batches):
        nodes, row_to_node = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        cell_bounds = np.append(_cell_starts(batch), len(batch))
        cell_ends = np.repeat(cell_bounds[1:], np.diff(cell_bounds))
        are_similar = test(batch["payload"])
        rows = np.arange(len(batch))
        for offset in count(1):
            rows = rows[rows + offset < cell_ends[rows]]
            if not len(rows):
                break
            unconnected_rows = rows[
                roots[row_to_node[rows]] != roots[row_to_node[rows + offset]]
            ]
            matched_rows = unconnected_rows[
                are_similar(unconnected_rows, unconnected_rows + offset)
            ]
            roots = _union_components(
                roots, row_to_node[matched_rows], row_to_node[matched_rows + offset]
            )
        non_root_mask = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"a": nodes[non_root_mask], "b": nodes[roots[non_root_mask]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell spans multiple batches."""
    pending = next(batches, None)
    for batch in batches:
        last_cell_start = _cell_starts(pending)[-1]
        if last_cell_start:
            yield pending[:last_cell_start]
        pending = pa.concat_batches([pending[last_cell_start:], batch])
    if pending is not None:
        yield pending


def _cell_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        run_starts(batch["group"].to_numpy(), batch["cell"].to_numpy())
    )
