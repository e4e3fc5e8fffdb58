"""Fallback parser for the rare lines that exceed the limits of Spark's JSON parser.

Spark's parser rejects numbers over 1,000 digits, keys over 50,000 characters and strings over 20 million. Spark
also copies values recursively, so about 1,000 levels of nesting overflow an executor's stack. Such lines may
still be valid JSON, so they are parsed in Python. The upper levels are returned as a record and all deeper values
as a flat list.
"""

import json
import sys
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import VariantVal

SAFE_DEPTH = 300

# Total path length grows quadratically with depth. Records that exceed this limit are reported as too large.
MAX_PATH_CHARACTERS = 1 << 25

_PARSE_RESULT_SCHEMA = """problem string, value variant,
              deep array<struct<path string, shape string, is_member boolean, json string>>"""
_PARSE_RESULT_ARROW_TYPE = pa.struct(
    {
        "problem": pa.string(),
        "value": pa.struct({"value": pa.binary(), "metadata": pa.binary()}),
        "deep": pa.list_(
            pa.struct(
                {
                    "path": pa.string(),
                    "shape": pa.string(),
                    "is_member": pa.bool_(),
                    "json": pa.string(),
                }
            )
        ),
    }
)

# Pickle this module by value so line checks don't need a shared folder to ship the library to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_oversized(line: str) -> str:
    """Build a SQL predicate for lines that may exceed a depth, digit or length limit and that Spark can't parse.

    Sampling every 900 bytes is enough to detect any 1,000-digit number. Wrapping the line in extra brackets
    lowers the parser's effective nesting limit from 1,000 levels to ``SAFE_DEPTH``.
    """
    bracket_count = (
        f"octet_length({line}) - octet_length(replace(replace({line}, '{{'), '['))"
    )
    sample = f"string(substring(binary({line}), place, 50))"
    has_long_number = f"exists(sequence(1, octet_length({line}), 900), place -> {sample} RLIKE '^[0-9.eE+-]{{50}}')"
    wrapped_line = f"concat(repeat('[', {1000 - SAFE_DEPTH}), {line}, repeat(']', {1000 - SAFE_DEPTH}))"
    return f"""(octet_length({line}) > {2 * SAFE_DEPTH}
                AND ({bracket_count} > {SAFE_DEPTH} OR octet_length({line}) > 50000 OR {has_long_number})
                AND (octet_length({line}) > 20000000 OR json_array_length({wrapped_line}) IS NULL))"""


def parse_oversized(line: Column) -> Column:
    """Parse a line into its ``value`` and the ``deep`` values extracted from it, or a ``problem`` on failure.

    Each deep value has a ``path``, a ``shape`` (the path without array indices) and its ``json``. Containers are
    serialized as empty because their contents are listed separately. Null input returns null.
    """
    return arrow_udf(_parse_batch, _PARSE_RESULT_SCHEMA)(line)


def _parse_batch(lines: pa.Array) -> pa.Array:
    not_null_mask = lines.is_valid().to_numpy(zero_copy_only=False)
    results = pa.array(
        [None, *map(_parse_line, lines.drop_null().to_pylist())],
        _PARSE_RESULT_ARROW_TYPE,
    )
    return results.take(not_null_mask.cumsum() * not_null_mask)


def _parse_line(line: str) -> dict:
    try:
        record = _decode_json(line)
    except ValueError:
        return {"problem": "malformed_json"}
    if not isinstance(record, dict):
        return {"problem": "not_an_object"}
    try:
        deep_values = _extract_deep_values(record)
        return {
            "value": vars(VariantVal.parseJson(_encode_json(record, SAFE_DEPTH))),
            "deep": deep_values,
        }
    except ValueError:
        return {"problem": "record_too_large"}


def _decode_json(line: str) -> object:
    """Decode JSON, keeping the text of each number as bytes.

    The pure-Python scanner keeps its frames on the heap, so it supports any nesting depth.
    """
    decoder = json.JSONDecoder(
        parse_int=_normalize_number, parse_float=_normalize_number, parse_constant=int
    )
    decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * len(line))
    try:
        return decoder.decode(line)
    finally:
        sys.setrecursionlimit(original_limit)


def _normalize_number(text: str) -> bytes:
    """Encode a number literal as bytes, converting it to a double if it is too long for a decimal, as Spark does."""
    raw_literal = text.encode("ascii")
    return (
        raw_literal
        if len(text) <= 40
        else f"{float(text):.17e}".replace("inf", "1e999").encode()
    )


def _encode_json(value: object, max_depth: int) -> str:
    """Serialize a value to JSON, leaving containers at ``max_depth`` empty."""
    if isinstance(value, dict):
        members = [
            f"{json.dumps(key)}:{_encode_json(child, max_depth - 1)}"
            for key, child in value.items()
            if max_depth
        ]
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return f"[{','.join([_encode_json(child, max_depth - 1) for child in value if max_depth])}]"
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def _extract_deep_values(record: dict) -> list[dict]:
    deep_values, total_path_chars = [], 0
    stack = [(1, key, key, True, child) for key, child in record.items()]
    while stack:
        depth, path, shape, is_member, value = stack.pop()
        if depth > SAFE_DEPTH:
            deep_values.append(
                {
                    "path": path,
                    "shape": shape,
                    "is_member": is_member,
                    "json": _encode_json(value, 0),
                }
            )
        total_path_chars += (
            len(path) * len(value) if isinstance(value, dict | list) else 0
        )
        if total_path_chars > MAX_PATH_CHARACTERS:
            raise ValueError("The record's paths are too long.")
        if isinstance(value, dict):
            stack += [
                (depth + 1, f"{path}.{key}", f"{shape}.{key}", True, child)
                for key, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [
                (depth + 1, f"{path}[{index}]", f"{shape}[]", False, child)
                for index, child in enumerate(value)
            ]
    return deep_values
