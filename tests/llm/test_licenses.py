"""Tests for license scanning, checked against a brute-force phrase search."""

import re

import pytest

from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    sample_rows,
)
from tillroll.llm.license_templates import BASE_TEMPLATES, DEFAULT_TEMPLATES, Template
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.queries import license_report

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT_NOTICE = next(
    template.text
    for template in DEFAULT_TEMPLATES
    if template.label == "mit" and template.key_phrases
)

EXPECTED_LABELS = {
    "Under\nTHE (MIT) license; cc_by-nc CC BY NC apache license, version 2": [
        "apache-2",
        "cc-by-nc",
        "mit",
    ],
    "cc cc by by nc, mit license under the": [],
    "under the MİT license, under the mit licenseé, Apache License Version 20, by nc": [],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    MIT_NOTICE: ["mit"],
    MIT_NOTICE.replace("any person", "each and every party").replace(
        "this software", "it"
    ): ["mit"],
    MIT_NOTICE.replace("free of charge", "for a charge"): [],
}


def base_match_positions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    ngrams = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for ngram, label in ngrams
        if words[i : i + len(ngram)] == ngram
    ]
    return len(words), matches


def test_fuzzy_matches_require_key_phrases_and_edge_cases_have_no_labels(spark):
    rows = [*enumerate(EXPECTED_LABELS), *edge_case_rows()]
    scanned = collect_in_input_order(scan_licenses(create_documents_df(spark, rows)))
    assert [row["labels"] for row in scanned] == [
        *EXPECTED_LABELS.values(),
        *[[]] * len(edge_case_rows()),
    ]
    for row in scanned:
        base_matches = [
            (hit["start"], hit["label"])
            for hit in row["matches"]
            if hit["template"] < len(BASE_TEMPLATES)
        ]
        assert (row["n_words"], base_matches) == base_match_positions(row["text"])
    assert [row["score"] for row in scanned[:5]] == [1, 0, 0, 1, 1]
    assert 0.75 <= scanned[5]["score"] < 1


def test_handles_custom_templates_and_empty_input(spark):
    docs = create_documents_df(spark, [(1, "see the House Terms, please")])
    assert scan_licenses(docs, [Template("house", "house terms")]).first().labels == [
        "house"
    ]
    assert scan_licenses(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(docs, [Template("short", "terms")])


def test_sample_report_matches_reference_without_python_udfs_or_shuffle(spark, sample):
    def summarize_matches(text):
        n_words, matches = base_match_positions(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        return (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )

    report = license_report(spark, sample.folder)
    expected = {
        doc_id: summarize_matches(text) for doc_id, text, _ in sample_rows(sample)
    }
    assert (
        collect_by_id(
            report, "n_words", "n_base", "first_word", "last_word", "base_labels"
        )
        == expected
    )
    assert not re.search(
        "Python|Arrow|Exchange", report._jdf.queryExecution().executedPlan().toString()
    )
