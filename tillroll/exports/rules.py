"""Record-level validation rules, as SQL over the columns ``line``, ``record``, ``deep`` and ``entity``.

Each rule lists one type of violation in a record. Rules don't depend on other rows, so any number of them
can run in a single pass, in batch or streaming.
"""

from tillroll.exports.parsing import LINE_WITH_RAW_LITERALS
from tillroll.functions import json_values
from tillroll.functions.json_values import (
    array_length,
    is_container,
    is_object,
    get_member,
    scalar_type,
)

# Field name substrings that identify a measure, which must not be negative.
MEASURE_WORDS = ("count", "amount", "price", "quantity")

# Maps each known date field to the entity that requires it.
DATE_FIELDS = {
    "lastLogin": "users",
    "createDate": "receipts",
    "dateScanned": "receipts",
    "finishedDate": "receipts",
    "modifyDate": "receipts",
    "pointsAwardedDate": "receipts",
    "purchaseDate": "receipts",
}

# Valid date range in epoch milliseconds: 0001-01-02 through the end of 9999-12-31.
FIRST_VALID_DATE = -62135510400000
LAST_VALID_DATE = json_values.LAST_MILLISECOND

# Top-level keys whose value is an explicit JSON null.
NULL_FIELDS = "map_keys(map_filter(record, (name, value) -> is_variant_null(value)))"

# Top-level keys whose value is an empty array.
EMPTY_LISTS = (
    f"map_keys(map_filter(record, (name, value) -> {array_length('value')} = 0))"
)

_IS_MEASURE = f"lower(entry.key) RLIKE '{'|'.join(MEASURE_WORDS)}'"

# Top-level measures whose value is a negative JSON number, as (field, value).
NEGATIVE_MEASURES = f"""
    transform(
        filter(map_entries(record), entry -> {json_values.number("entry.value")} < 0 AND {_IS_MEASURE}),
        entry -> struct(entry.key AS field, double(entry.value) AS value)
    )"""

_OID = get_member("record['_id']", "$oid")

# JSON type and parsed text of a scalar ``_id.$oid``. Downstream SQL expects them as ``oid_type`` and ``parsed_oid``.
OID_TYPE = scalar_type(_OID)
PARSED_OID = f"if(oid_type IS NULL, NULL, coalesce(string({_OID}), 'null'))"

# Parsing turns 2.50 into 2.5 and an unpaired surrogate into "?", so re-read those rare ids as raw literals.
OID_TEXT = rf"""coalesce(
    if(oid_type = 'number' OR contains(parsed_oid, '?') AND contains(line, r'\u'),
       string({get_member(f"try_parse_json({LINE_WITH_RAW_LITERALS})", "_id", "$oid")}),
       NULL),
    parsed_oid)"""

# Error code for a malformed ``_id``; null if it is valid or absent.
ID_PROBLEM = f"""
    CASE WHEN record['_id'] IS NULL THEN NULL
         WHEN {_OID} IS NULL THEN 'invalid_id'
         WHEN {json_values.text(_OID)} IS NULL THEN 'invalid_oid'
    END"""

# Presence and count of top-level string values.
HAS_STRING = f"exists(map_values(record), value -> {scalar_type('value')} <=> 'string')"
STRING_COUNT = f"array_size(filter(map_values(record), value -> {scalar_type('value')} = 'string'))"

_DATE = get_member("record[field]", "$date")
_DATE_FIELD_ENTITY_MAP = "map({})".format(
    ", ".join(f"'{field}', '{entity}'" for field, entity in DATE_FIELDS.items())
)

# Result for each known date field that is present or required, as (field, outcome). Booleans are cast to 1 or 0.
DATE_CHECK_RESULTS = f"""
    transform(
        filter(
            map_keys({_DATE_FIELD_ENTITY_MAP}),
            field -> entity = {_DATE_FIELD_ENTITY_MAP}[field] OR record[field] IS NOT NULL
        ),
        field -> struct(
            field AS field,
            CASE WHEN exists(array(try_cast({_DATE} AS double)),
                             millis -> millis >= {FIRST_VALID_DATE} AND millis <= {LAST_VALID_DATE})
                      AND schema_of_variant({_DATE}) <> 'STRING'
                      THEN 'valid'
                 WHEN record[field] IS NULL THEN 'missing_date'
                 WHEN {_DATE} IS NULL THEN 'incorrect_date_format'
                 ELSE 'invalid_date'
            END AS outcome
        )
    )"""


def date_micros(field: str) -> str:
    """Return SQL for the epoch microseconds of the date field named by the SQL ``field``. The date must be valid."""
    return f"bigint(round(cast({get_member(f'record[{field}]', '$date')} AS decimal(24,6)) * 1000))"


def _node_sql(path: str, value: str) -> str:
    return f"struct({path} AS path, {value} AS value, {is_container(value)} AS is_container)"


def _candidate_members_sql(members: str, path: str) -> str:
    """Return SQL that selects an object's nested containers and negative numbers as traversal nodes."""
    nodes = (
        f"transform(map_entries({members}), entry -> {_node_sql(path, 'entry.value')})"
    )
    return f"filter({nodes}, node -> node.is_container OR {json_values.parse_negative_number('node.value')} < 0)"


_OBJECT_CHILD_NODES = _candidate_members_sql(
    "cast(parent.value AS map<string,variant>)", "concat(parent.path, '.', entry.key)"
)
_ELEMENT_NODE = _node_sql("concat(parent.path, '[', i, ']')", "element")
_ARRAY_CHILD_NODES = f"""filter(
    transform(cast(parent.value AS array<variant>), (element, i) -> {_ELEMENT_NODE}), node -> node.is_container
)"""

# One iteration per nesting level. The number of opening brackets in the line is an upper bound on the depth.
DEPTH_SEQUENCE = (
    "sequence(1, octet_length(line) - octet_length(replace(replace(line, '{'), '[')))"
)

# Each iteration expands every container into its candidate children, until only negative numbers remain.
_NEGATIVE_LEAVES = f"""
    aggregate(
        {DEPTH_SEQUENCE},
        {_candidate_members_sql("record", "entry.key")},
        (nodes, step) -> if(
            exists(nodes, node -> node.is_container),
            flatten(transform(nodes, parent ->
                CASE WHEN NOT parent.is_container THEN array(parent)
                     WHEN {is_object("parent.value")} THEN {_OBJECT_CHILD_NODES}
                     ELSE {_ARRAY_CHILD_NODES}
                END
            )),
            nodes
        )
    )"""

# Pre-filter: only the few lines with a value starting with a minus sign (literal or escaped) need traversal.
_MAY_CONTAIN_NEGATIVE = r"""
    (contains(line, '-') OR contains(line, r'\u002')) AND line RLIKE r':\s*+(-|"[^-\\"\p{Alnum}]*+[-\\])'"""

_LEAF_NUMBER = json_values.parse_negative_number("leaf.value")

_DEEP_LEAF = _node_sql("found.path", "from_json(found.json, 'variant')")
_DEEP_NEGATIVE_LEAVES = f"""filter(
    transform(filter(deep, found -> found.is_member), found -> {_DEEP_LEAF}), leaf -> {_LEAF_NUMBER} < 0
)"""

# Object members at any depth whose value is a negative number or numeric string, as (path, value, text).
# ``text`` is for display: integers appear as written, and anything else is formatted as a float.
NEGATIVE_VALUES = f"""
    if({_MAY_CONTAIN_NEGATIVE},
       transform(concat({_NEGATIVE_LEAVES}, {_DEEP_NEGATIVE_LEAVES}), leaf -> struct(
           leaf.path AS path,
           {_LEAF_NUMBER} AS value,
           if(schema_of_variant(leaf.value) = 'BIGINT', string(leaf.value), string({_LEAF_NUMBER})) AS text
       )),
       array())"""
