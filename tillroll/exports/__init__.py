"""Parsing, validation, profiling and type conversion for the raw JSON-lines exports of users, brands and receipts."""

from tillroll.exports.changes import (
    export_update_frequency,
    export_warehouse_reconciliation,
)
from tillroll.exports.file_checks import json_duplicate_ids, json_schema_drift
from tillroll.exports.line_checks import (
    json_date_check,
    json_empty_lists,
    json_id_type_check,
    json_negative_measures,
    json_negative_values,
    json_null_fields,
    json_unreadable_lines,
)
from tillroll.exports.parsing import index_json_lines
from tillroll.exports.profile import json_path_profile
from tillroll.exports.readiness import export_scan_lateness, export_unknown_ids

__all__ = [
    "export_scan_lateness",
    "export_unknown_ids",
    "export_update_frequency",
    "export_warehouse_reconciliation",
    "index_json_lines",
    "json_date_check",
    "json_duplicate_ids",
    "json_empty_lists",
    "json_id_type_check",
    "json_negative_measures",
    "json_negative_values",
    "json_null_fields",
    "json_path_profile",
    "json_schema_drift",
    "json_unreadable_lines",
]
