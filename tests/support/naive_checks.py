"""Line-by-line reference implementation of the export checks, using the standard library JSON parser."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import PurePosixPath

MALFORMED = object()

RECEIPT_DATES = {
    "createDate",
    "dateScanned",
    "finishedDate",
    "modifyDate",
    "pointsAwardedDate",
    "purchaseDate",
}
REQUIRED_DATES = {"users": {"lastLogin"}, "receipts": RECEIPT_DATES}
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    Decimal: "number",
}


def _parse_decimal(text: str) -> Decimal:
    """Parse a number exactly, falling back to zero or infinity if it underflows or overflows a float."""
    return (
        Decimal(text) if 0 < abs(float(text)) < float("inf") else Decimal(float(text))
    )


@cache
def parse(line: str):
    try:
        return json.loads(line, parse_float=_parse_decimal, parse_constant=int)
    except ValueError:
        return MALFORMED


def json_type(value) -> str:
    return JSON_TYPES.get(type(value), "null")


def entity_from_path(file_path: str) -> str:
    return PurePosixPath(file_path).stem


def iter_records(lines: list[dict]) -> Iterator[tuple[dict, dict]]:
    """Yield (location, record) for each JSON object line, ordered by file path and line number."""
    for row in sorted(lines, key=lambda row: (row["file_path"], row["line_no"])):
        if isinstance(parse(row["line"]), dict):
            yield {"file_path": row["file_path"], "line_no": row["line_no"]}, parse(
                row["line"]
            )


def walk_json(value, path: tuple = ()) -> Iterator[tuple[tuple, object]]:
    """Recursively yield (path, value) for each nested value, where path is a tuple of keys and array indices."""
    children = {"object": dict.items, "array": enumerate}.get(
        json_type(value), lambda _: []
    )(value)
    for segment, child in children:
        yield (*path, segment), child
        yield from walk_json(child, (*path, segment))


def format_json_path(path: tuple, index_format: str) -> str:
    return "".join(
        index_format.format(segment) if isinstance(segment, int) else f".{segment}"
        for segment in path
    )[1:]


def unreadable_lines(lines):
    return [
        row
        | {
            "problem": (
                "malformed_json" if parse(row["line"]) is MALFORMED else "not_an_object"
            )
        }
        for row in lines
        if not isinstance(parse(row["line"]), dict)
    ]


def negative_values(lines):
    def as_number(value) -> float:
        try:
            return float(value) if json_type(value) in ("number", "string") else 0
        except ValueError:
            return 0

    return [
        location | {"path": format_json_path(path, "[{}]"), "value": as_number(value)}
        for location, record in iter_records(lines)
        for path, value in walk_json(record)
        if isinstance(path[-1], str) and as_number(value) < 0
    ]


def first_records(lines) -> dict[str, dict]:
    return {
        location["file_path"]: record
        for location, record in reversed(list(iter_records(lines)))
    }


def schema_drift(lines):
    first_by_file = first_records(lines)
    return [
        location
        | {
            "missing_keys": sorted(expected_keys - record.keys()),
            "extra_keys": sorted(record.keys() - expected_keys),
        }
        for location, record in iter_records(lines)
        if (expected_keys := first_by_file[location["file_path"]].keys())
        != record.keys()
    ]


def _iter_fields(lines) -> Iterator[tuple[dict, object]]:
    return (
        (location | {"field": key}, value)
        for location, record in iter_records(lines)
        for key, value in record.items()
    )


def null_fields(lines):
    return [row for row, value in _iter_fields(lines) if value is None]


def empty_lists(lines):
    return [row for row, value in _iter_fields(lines) if value == []]


def negative_measures(lines):
    return [
        row | {"value": float(value)}
        for row, value in _iter_fields(lines)
        if json_type(value) == "number"
        and value < 0
        and re.search("count|amount|price|quantity", row["field"].lower())
    ]


def date_check(lines):
    rows = []
    for location, record in iter_records(lines):
        string_count = [json_type(value) for value in record.values()].count("string")
        present_fields = record.keys() & (RECEIPT_DATES | {"lastLogin"})
        for field in (
            present_fields
            | REQUIRED_DATES.get(entity_from_path(location["file_path"]), set())
            if string_count
            else ()
        ):
            timestamp = None
            match record.get(field):
                case {"$date": int(millis) | (Decimal() as millis)} if (
                    -62135510400000 <= millis <= 253402300799999
                ):
                    outcome = "valid"
                    timestamp = datetime(1970, 1, 1) + timedelta(
                        microseconds=round(millis * 1000)
                    )
                case {"$date": _}:
                    outcome = "invalid_date"
                case _:
                    outcome = (
                        "incorrect_date_format"
                        if field in present_fields
                        else "missing_date"
                    )
            rows.append(
                location
                | {
                    "field": field,
                    "outcome": outcome,
                    "date_value": timestamp,
                    "occurrences": string_count,
                }
            )
    return rows


def id_type_check(lines):
    rows = []
    for location, record in iter_records(lines):
        match record:
            case {"_id": {"$oid": str()}}:
                pass
            case {"_id": {"$oid": _}}:
                rows.append(location | {"problem": "invalid_oid"})
            case {"_id": _}:
                rows.append(location | {"problem": "invalid_id"})
    return rows


def duplicate_ids(lines):
    first_by_file = first_records(lines)
    line_numbers_by_id = defaultdict(list)
    for location, record in iter_records(lines):
        match record:
            case {"_id": {"$oid": oid}} if (
                not isinstance(oid, dict | list)
                and "_id" in first_by_file[location["file_path"]]
            ):
                oid_text = (
                    oid if isinstance(oid, str) else json.dumps(oid, default=float)
                )
                line_numbers_by_id[
                    location["file_path"], json_type(oid), oid_text
                ].append(location["line_no"])
    return [
        {
            "file_path": path,
            "oid_type": oid_type,
            "oid": oid,
            "occurrences": len(line_numbers),
            "first_line_no": line_numbers[0],
        }
        for (path, oid_type, oid), line_numbers in line_numbers_by_id.items()
        if len(line_numbers) > 1
    ]


def path_profile(source_table: str, lines):
    value_counts, record_counts = Counter(), Counter()
    for _, record in iter_records(lines):
        typed_paths = [
            (format_json_path(path, "[]"), json_type(value))
            for path, value in walk_json(record)
        ]
        value_counts.update(typed_paths)
        record_counts.update(set(typed_paths))
    columns = ("source_table", "path", "json_type", "value_count", "record_count")
    return [
        dict(zip(columns, (source_table, *key, value_counts[key], record_counts[key])))
        for key in value_counts
    ]


def file_statuses(lines, expected_files):
    landed_at_by_file = {row["file_path"]: row["landed_at"] for row in expected_files}
    line_counts = Counter(row["file_path"] for row in lines)
    unreadable = unreadable_lines(lines)
    rows = []
    for path in landed_at_by_file.keys() | line_counts.keys():
        bad_line_numbers = [
            row["line_no"] for row in unreadable if row["file_path"] == path
        ]
        no_lines_status = "empty" if landed_at_by_file.get(path) else "missing"
        status = (
            "invalid"
            if bad_line_numbers
            else "ok" if line_counts[path] else no_lines_status
        )
        rows.append(
            {
                "file_path": path,
                "entity": entity_from_path(path),
                "status": status,
                "first_bad_line": min(bad_line_numbers, default=None),
            }
            | {
                "line_count": line_counts[path],
                "record_count": line_counts[path] - len(bad_line_numbers),
            }
        )
    return rows


def _make_finding(row: dict, check_name: str, field: str | None = None) -> dict:
    return {
        "entity": entity_from_path(row["file_path"]),
        "file_path": row["file_path"],
        "line_no": row.get("line_no", row.get("first_line_no")),
        "check_name": check_name,
        "field": row.get("field", field),
        "level": "ERROR" if check_name == "missing_file" else "WARNING",
    }


def line_findings(lines):
    return [
        *(
            _make_finding(row, row["problem"])
            for row in unreadable_lines(lines) + id_type_check(lines)
        ),
        *(
            _make_finding(row, "negative_value", row["path"])
            for row in negative_values(lines)
        ),
        *(_make_finding(row, "null_value") for row in null_fields(lines)),
        *(
            _make_finding(row, row["outcome"])
            for row in date_check(lines)
            if row["outcome"] != "valid"
        ),
        *(_make_finding(row, "negative_measure") for row in negative_measures(lines)),
        *(_make_finding(row, "empty_list") for row in empty_lists(lines)),
    ]


def findings(lines, expected_files):
    return [
        *line_findings(lines),
        *(_make_finding(row, "inconsistent_schema") for row in schema_drift(lines)),
        *(
            _make_finding(row, "duplicate_id", row["oid"])
            for row in duplicate_ids(lines)
        ),
        *(
            _make_finding(row, f"{row['status']}_file")
            for row in file_statuses(lines, expected_files)
            if not row["line_count"]
        ),
    ]
