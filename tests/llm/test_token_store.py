"""Round-trip tests for the token store: stored IDs must exactly match tokenizing the full text."""

import time
import tracemalloc
import weakref
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    edge_case_rows,
    random_words,
    sample_rows,
    text,
)
from tillroll.llm import encoders
from tillroll.llm.encoders import Encoder, tokenizer_path
from tillroll.llm.queries import STORE_TOKENIZER, stored_token_report
from tillroll.llm.token_store import TokenStore, write_token_store

EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u0085",
    " ",
    "́",
    "'",
    "s",
    "Σ",
    "İ",
    "7" * 11,
    "\0",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [content or "" for content in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def encoder():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoders, "CACHE_BITS", 5)
        yield Encoder(Path(tokenizer_path(STORE_TOKENIZER)).read_text())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_word
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(content, add_special_tokens=False).ids
        for content in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_memory_usage_is_bounded():
    tokenizer_json = Path(tokenizer_path(STORE_TOKENIZER)).read_text()
    tracemalloc.start()
    try:
        encoder = Encoder(tokenizer_json)
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert encoder.by_word and allocated_bytes < 50e6


def test_encoder_is_reused_across_tasks_and_freed_when_idle(monkeypatch):
    tokenizer_json = Path(tokenizer_path(STORE_TOKENIZER)).read_text()
    with encoders.borrowed_encoder(tokenizer_json) as encoder:
        encoder_ref = weakref.ref(encoder)
    monkeypatch.setattr(encoders, "IDLE_SECONDS", 0.01)
    with encoders.borrowed_encoder(tokenizer_json) as encoder:
        assert encoder is encoder_ref()
    del encoder
    deadline = time.monotonic() + 10
    while encoder_ref() and time.monotonic() < deadline:
        time.sleep(0.01)
    assert encoder_ref() is None


@pytest.mark.parametrize(
    "name, end_id", [(STORE_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_cases_round_trip_in_order_across_shards(
    spark, settings, tmp_path, name, end_id
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *((seed, text(random_words(seed, 20))) for seed in range(40, 0, -1)),
        *edge_case_rows(),
    ]
    store_dir = str(tmp_path / "a store")
    write_token_store(
        create_documents_df(spark, rows), store_dir, tokenizer_path(name), end_id
    )
    store = TokenStore.open(spark, store_dir)
    stored = sorted(
        store.read(store.index(spark)).collect(),
        key=lambda row: (row.shard, row.offset),
    )

    expected = [
        (row[0], [*ids, end_id])
        for row, ids in zip(rows, reference_token_ids(name, [row[1] for row in rows]))
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert len({row.shard for row in stored}) > 3
    assert (
        store.read_document(
            stored[9].shard, stored[9].offset, stored[9].n_bytes
        ).tolist()
        == actual[9][1]
    )


def test_empty_store_is_readable_rejects_overwrite_and_validates_dictionary(
    spark, output_dir
):
    store = write_token_store(
        create_documents_df(spark, []), output_dir, tokenizer_path(STORE_TOKENIZER), 1
    )
    assert store.read(store.index(spark)).isEmpty()
    with pytest.raises(Exception, match="exists"):
        write_token_store(
            create_documents_df(spark, []),
            output_dir,
            tokenizer_path(STORE_TOKENIZER),
            1,
        )
    Path(output_dir, ".dictionary.zstd.crc").unlink()
    Path(output_dir, "dictionary.zstd").write_bytes(b"made up for the test")
    with pytest.raises(ValueError, match="doesn't match"):
        TokenStore.open(spark, output_dir)


def test_sample_report_matches_reference_and_dictionary_improves_short_doc_compression(
    spark, sample, output_dir
):
    doc_ids, texts, _ = zip(*sorted(sample_rows(sample)))
    token_arrays = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids(STORE_TOKENIZER, texts)
    ]
    starts = [0, *accumulate(map(len, token_arrays))]
    report = collect_by_id(
        stored_token_report(spark, sample.folder, output_dir),
        "start",
        "n_tokens",
        "ids_crc32",
        "n_bytes",
    )
    assert {doc_id: row[:3] for doc_id, row in report.items()} == {
        doc_id: (start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in zip(doc_ids, starts, token_arrays)
    }
    short_docs = {
        doc_id: ids.astype("<u2").tobytes()
        for doc_id, ids in zip(doc_ids, token_arrays)
        if len(ids) < 300
    }
    assert sum(report[doc_id][3] for doc_id in short_docs) < 0.8 * sum(
        map(len, map(zstandard.compress, short_docs.values()))
    )
