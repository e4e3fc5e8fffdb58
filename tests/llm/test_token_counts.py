"""Tests for token attribution against Hugging Face tokenizers' character offsets for the same vocabulary."""

import re

import pytest
from pyspark.sql.functions import array, col, lit, struct
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    sample_rows,
)
from tillroll.llm.encoders import tokenizer_path
from tillroll.llm.queries import COUNT_TOKENIZER, paragraph_token_counts
from tillroll.llm.token_counts import count_tokens, concat_fields

ANCHOR_POSITIONS = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end - 1) // 2,
    "last": lambda start, end: end - 1,
}


@pytest.fixture(scope="module")
def attribute():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True

    def compute_reference_counts(content, sections, rule):
        spans = tokenizer.encode(content or "", add_special_tokens=False).offsets
        anchors = [ANCHOR_POSITIONS[rule](*span) for span in spans]
        boundaries = {pos for section in sections for pos in section}
        covered = {pos for section in sections for pos in range(*section)}
        return (
            len(spans),
            [sum(start <= pos < end for pos in anchors) for start, end in sections],
            sum(
                not boundaries.isdisjoint(range(start + 1, end)) for start, end in spans
            ),
            sum(pos not in covered for pos in anchors),
        )

    return compute_reference_counts


def line_spans(content):
    return [match.span() for match in re.finditer("[^\n]+", content or "")]


def counts(row):
    return (
        row["n_tokens"],
        [section["n_tokens"] for section in row["sections"]],
        row["n_crossing"],
        row["n_unassigned"],
    )


@pytest.mark.parametrize("rule", ANCHOR_POSITIONS)
def test_mid_token_overlapping_and_out_of_range_sections(spark, attribute, rule):
    bounds = [(None, 2), (2, 7), (5, 24), (30, 10), (40, 10**9), (25, None)]
    sections = array(
        *(
            struct(lit("part"), *(lit(pos).cast("long") for pos in pair))
            for pair in bounds
        )
    )
    for row in collect_in_input_order(
        count_tokens(
            create_documents_df(spark, edge_case_rows()),
            tokenizer_path(COUNT_TOKENIZER),
            sections,
            rule,
        )
    ):
        clamped_bounds = [
            slice(*pair).indices(len(row["text"] or ""))[:2] for pair in bounds
        ]
        assert counts(row) == attribute(
            row["text"],
            [(start, max(start, end)) for start, end in clamped_bounds],
            rule,
        )


def test_default_line_sections_null_sections_and_empty_input(spark, attribute):
    docs_df = create_documents_df(spark, edge_case_rows())
    ranks_path = tokenizer_path(COUNT_TOKENIZER)
    for row in collect_in_input_order(count_tokens(docs_df, ranks_path)):
        assert counts(row) == attribute(row["text"], line_spans(row["text"]), "last")
    null_sections = lit(None).cast("array<struct<name string, start int, end int>>")
    assert all(
        row["n_unassigned"] == row["n_tokens"]
        for row in collect_in_input_order(
            count_tokens(docs_df, ranks_path, null_sections)
        )
    )
    assert count_tokens(docs_df.limit(0), ranks_path).isEmpty()


def test_token_spanning_two_fields_follows_attribution_rule(spark):
    fields = ["prompt", "note", "answer"]
    docs_df = concat_fields(
        spark.createDataFrame([("hello wor", "", "ld again")], fields),
        fields,
        separator="",
    )
    for rule, expected in {"first": [2, 0, 1], "last": [1, 0, 2]}.items():
        row = count_tokens(
            docs_df, tokenizer_path(COUNT_TOKENIZER), col("sections"), rule
        ).first()
        assert counts(row) == (3, expected, 1, 0)
        assert [section.name for section in row.sections] == fields


def test_sample_report_matches_reference(spark, sample, attribute):
    expected = {
        doc_id: attribute(content, line_spans(content), "last")
        for doc_id, content, _ in sample_rows(sample)
    }
    report_df = paragraph_token_counts(spark, sample.folder)
    assert (
        collect_by_id(
            report_df, "n_tokens", "paragraph_tokens", "n_crossing", "n_unassigned"
        )
        == expected
    )
