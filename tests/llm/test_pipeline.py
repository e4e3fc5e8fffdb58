"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    apply_random_edits,
    create_documents_df,
    edge_case_rows,
    random_words,
    text,
)


def run_pipeline(spark, tmp_path, rows):
    """Run the pipeline and return its report and per-stage id counts, asserting that input columns are preserved."""
    docs = create_documents_df(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, text(random_words("item", 30)))], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    report = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output").collect()
    input_rows = {row["position"]: row for row in docs.toArrow().to_pylist()}
    id_counts = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(f"{tmp_path}/output/{name}")
        assert stage_output.column_names == docs.columns
        assert all(
            row == input_rows[row["position"]] for row in stage_output.to_pylist()
        )
        id_counts.append(Counter(stage_output["doc_id"].to_pylist()))
    return report, id_counts


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rows = [
        *(
            (doc_id, text(random_words(doc_id, 200)), "abc"[doc_id % 3])
            for doc_id in range(60)
        ),
        (100, text(random_words(100, 10) * 10), "a"),
        (101, text(random_words(5, 200)), "b"),
        (102, text(apply_random_edits(random_words(6, 200), 0, 2)), "c"),
        (
            103,
            text(
                random_words(103, 80),
                apply_random_edits(random_words("item", 30), 0, 3),
            ),
            "a",
        ),
        *edge_case_rows(),
    ]
    report, (filtered, deduplicated, decontaminated, mixed) = run_pipeline(
        spark, tmp_path, rows
    )
    assert Counter(row[0] for row in rows) - filtered == Counter(
        [100, 9001, 9002, 9003, 9004, 9005, 9007, None]
    )
    assert filtered - deduplicated == Counter([101, 102, 9008, 9009, 9009])
    assert deduplicated - decontaminated == Counter([103])
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert Counter(row.doc_id for row in report) == mixed


def test_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == ([], [Counter()] * 4)
