"""Tests for the vectorized word and window helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tillroll.llm.words import Words, iter_blocks, window_hashes, window_minima

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.text("ab \n\t\x00é😀 ", max_size=60), min_size=1, max_size=6
    )
)
def test_words_match_regex_split_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.joined().to_pylist() == [
        " ".join(split_words(text)).encode() for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * pos + "b" + "a" * (length - pos - 1)
        for length in range(1, 40)
        for pos in range(length)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


@hypothesis_settings
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 12))
def test_window_minima_and_hashes(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert window_minima(np.array(values, np.uint64), width).tolist() == list(
        map(min, windows)
    )
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_blocks_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * 6, None, "b" * 6, "c" * 50, "", "d"])
    assert list(iter_blocks(texts, 10)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(iter_blocks(texts[:0])) == []
