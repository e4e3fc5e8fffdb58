"""Count each document's tokens, and attribute them to its fields or sections by character offsets."""

import base64
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from tillroll.llm.frames import let, text_udf, with_struct_fields
from tillroll.llm.words import (
    concat_texts,
    make_list_array,
    counts_to_offsets,
    make_struct_array,
)

# The published pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each rule maps a token's first and last character offsets to the offset used to assign it to a section.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

_SECTIONS_SCHEMA = "array<struct<name string, start long, end long>>"
_COUNTS_SCHEMA = """n_tokens long, n_crossing long, n_unassigned long,
             sections array<struct<name string, start long, end long, n_tokens long>>"""


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: Column | None = None,
    rule: str = "last",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each full text once and count the tokens in each of its sections.

    Tokenizing sections separately would change the tokens at their boundaries, so totals would not match the model's
    input. Instead, each token is mapped to the character span its bytes overlap, and the spans are interval-joined to
    the sections. A token that crosses a boundary is assigned by its ``first``, ``middle`` or ``last`` character,
    according to ``rule``. The default is ``last`` because byte-level tokens include a word's leading space.

    ``ranks_path`` is a tiktoken rank file, needed only on the driver. ``sections`` is an array of ``name``,
    ``start`` and ``end`` structs with zero-based, end-exclusive code point offsets, as built by ``concat_fields``.
    By default each non-empty line is a section. Sections may overlap, in which case shared tokens count toward each.

    Adds ``n_tokens``, ``n_crossing`` (tokens that cross a boundary), ``n_unassigned`` (tokens in no section) and
    ``sections``, with ``n_tokens`` for each. Null or empty text has no tokens. A null array means no sections, a
    null bound defaults to the start or end of the text, and out-of-range bounds are clamped. Special token strings
    are encoded as ordinary text, and ``doc_id`` is not used.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}.")
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())
    count_udf = text_udf(
        spark,
        partial(_count_section_tokens, ranks, split_pattern, rule),
        _COUNTS_SCHEMA,
    )
    section_args = (
        []
        if sections is None
        else [coalesce(array_compact(sections), array()).cast(_SECTIONS_SCHEMA)]
    )
    return with_struct_fields(docs, count_udf(make_valid_utf8("text"), *section_args))


def concat_fields(df: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """Add ``text`` (``fields`` joined by ``separator``, with nulls as empty) and ``sections`` (each field's span)."""

    def build_text_and_sections(values: Column) -> Column:
        sections, start = [], lit(0)
        for position, field in enumerate(fields):
            end = start + length(values[position])
            sections.append(
                struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
            )
            start = end + len(separator)
        return struct(
            concat_ws(separator, values).alias("text"),
            array(*sections).alias("sections"),
        )

    field_values = array(
        *(coalesce(col(field).cast("string"), lit("")) for field in fields)
    )
    return with_struct_fields(df, let(field_values, build_text_and_sections))


def _count_section_tokens(
    ranks: Broadcast,
    split_pattern: str,
    rule: str,
    texts: pa.Array,
    sections: pa.ListArray | None = None,
) -> pa.Array:
    """Count tokens per section, using block-relative character offsets so one sorted search covers all texts."""
    encoding, token_lengths = _load_encoding(ranks.value, split_pattern)
    token_ids = [
        encoding.encode_to_numpy(text or "", disallowed_special=())
        for text in texts.to_pylist()
    ]
    token_offsets = counts_to_offsets(np.array([len(ids) for ids in token_ids]))
    byte_offsets = counts_to_offsets(token_lengths[np.concatenate(token_ids)])

    raw, bounds = concat_texts(texts, b"")
    data = np.frombuffer(raw, np.uint8)
    char_offsets = counts_to_offsets((data & 0xC0) != 0x80)
    first_char = char_offsets[byte_offsets[:-1] + 1] - 1
    last_char = char_offsets[byte_offsets[1:]] - 1
    text_bounds = char_offsets[bounds]
    if sections is None:
        names, text_indices, starts, ends = _get_line_spans(
            char_offsets[np.flatnonzero(data == ord("\n"))], text_bounds
        )
    else:
        names, text_indices, starts, ends = _get_section_spans(sections, text_bounds)

    anchor_offsets = ATTRIBUTION_RULES[rule](first_char, last_char)
    first_token = np.searchsorted(anchor_offsets, starts)
    end_token = np.searchsorted(anchor_offsets, ends)
    n_bins = len(anchor_offsets) + 1
    is_unassigned = (
        np.cumsum(
            np.bincount(first_token, minlength=n_bins)
            - np.bincount(end_token, minlength=n_bins)
        )
        == 0
    )
    boundary_cumsum = np.cumsum(
        np.bincount(np.concatenate([starts, ends]), minlength=text_bounds[-1])
    )
    section_counts = make_struct_array(
        name=names,
        start=starts - text_bounds[text_indices],
        end=ends - text_bounds[text_indices],
        n_tokens=end_token - first_token,
    )
    return make_struct_array(
        n_tokens=np.diff(token_offsets),
        n_crossing=np.diff(
            counts_to_offsets(boundary_cumsum[last_char] > boundary_cumsum[first_char])[
                token_offsets
            ]
        ),
        n_unassigned=np.diff(counts_to_offsets(is_unassigned)[token_offsets]),
        sections=make_list_array(
            section_counts, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ),
    )


def _get_line_spans(
    newlines: np.ndarray, text_bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    starts = np.sort(np.concatenate([text_bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, text_bounds[1:]]))
    starts, ends = starts[starts < ends], ends[starts < ends]
    return (
        pa.repeat("line", len(starts)),
        np.searchsorted(text_bounds, starts, side="right") - 1,
        starts,
        ends,
    )


def _get_section_spans(
    sections: pa.ListArray, text_bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    text_indices = np.repeat(
        np.arange(len(sections)), sections.value_lengths().to_numpy()
    )
    names, starts, ends = sections.flatten().flatten()
    text_lengths = np.diff(text_bounds)[text_indices]
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths)
    ends = np.clip(ends.fill_null(text_bounds[-1]).to_numpy(), starts, text_lengths)
    return (
        names,
        text_indices,
        text_bounds[text_indices] + starts,
        text_bounds[text_indices] + ends,
    )


@lru_cache(maxsize=1)
def _load_encoding(
    rank_file: bytes, split_pattern: str
) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the encoding and each token's length in bytes, cached per Python worker."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    return (
        tiktoken.Encoding(
            "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        ),
        token_lengths,
    )
