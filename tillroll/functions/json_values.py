"""Strictly typed accessors for JSON values.

Each function takes a ``VARIANT`` expression as a SQL string and returns a SQL string, so calls can be nested inside
higher-order functions. Spark's own casts are lenient (``"true"`` becomes a boolean, ``3.7`` an integer). These
accessors never raise, and return null for values that are missing, of another JSON type or out of range. Spark
infers a container's schema and serializes it recursively, which overflows the stack on deeply nested input, so
each accessor excludes containers first.
"""

from tillroll.functions.dates import EPOCH

# Epoch milliseconds at the start of year 1 and the end of year 9999.
FIRST_MILLISECOND = -62135596800000
LAST_MILLISECOND = 253402300799999

# Matches a monetary amount formatted as a plain decimal string.
_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Matches a negative numeric string, allowing surrounding whitespace, an exponent, digit separators and infinity.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_NEGATIVE_NUMERAL = (
    rf"(?i)\A\p{{IsWhite_Space}}*+"
    rf"(-(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?|inf|infinity))"
    rf"\p{{IsWhite_Space}}*+\z"
)


def get_member(value: str, *keys: str) -> str:
    """Extract the value at a path of object keys. A missing path yields SQL null, which is distinct from JSON null."""
    path = "".join(f'["{key}"]' for key in keys)
    return f"try_variant_get({value}, '${path}')"


def is_object(value: str) -> str:
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def array_length(value: str) -> str:
    """Return the length of a JSON array. The cast avoids reading the elements' contents."""
    return f"array_size(try_cast({value} AS array<boolean>))"


def is_container(value: str) -> str:
    return f"({is_object(value)} OR {array_length(value)} IS NOT NULL)"


def json_type(value: str) -> str:
    """Return the JSON type name: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return f"""CASE WHEN {is_object(value)} THEN 'object'
                    WHEN {array_length(value)} IS NOT NULL THEN 'array'
                    ELSE {_type_of_scalar(value)} END"""


def scalar_type(value: str) -> str:
    """Return the ``json_type`` of a scalar; SQL null for objects and arrays."""
    return f"CASE WHEN {value} IS NOT NULL AND NOT {is_container(value)} THEN {_type_of_scalar(value)} END"


def _type_of_scalar(value: str) -> str:
    type_names = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    return f"coalesce({type_names}[schema_of_variant({value})], 'number')"


def _cast_if_type(variant_type: str, value: str, sql_type: str) -> str:
    cast_sql = f"try_cast({value} AS {sql_type})"
    return f"if({cast_sql} IS NOT NULL AND schema_of_variant({value}) = '{variant_type}', {cast_sql}, NULL)"


def text(value: str) -> str:
    """Extract a JSON string. Relies on strings being the only JSON type that can be cast to binary."""
    return f"string(try_cast({value} AS binary))"


def flag(value: str) -> str:
    return _cast_if_type("BOOLEAN", value, "boolean")


def count(value: str) -> str:
    """Extract a JSON integer that fits in 32 bits."""
    return _cast_if_type("BIGINT", value, "int")


def number(value: str) -> str:
    """Extract any JSON number as a double."""
    return f"if({scalar_type(value)} = 'number', try_cast({value} AS double), NULL)"


def money(value: str) -> str:
    """Parse a JSON number or plain decimal string as ``decimal(10,2)``, rounding half away from zero."""
    is_decimal = f"try_cast({value} AS string) RLIKE r'{_PLAIN_DECIMAL}'"
    amount = f"try_cast({value} AS decimal(10,2))"
    return f"if({amount} IS NOT NULL AND ({is_decimal} OR schema_of_variant({value}) = 'DOUBLE'), {amount}, NULL)"


def time(value: str) -> str:
    """Parse ``{"$date": n}`` as a UTC ``timestamp_ntz``, where n is integer epoch milliseconds in years 1 to 9999."""
    date = get_member(value, "$date")
    millis = f"try_cast({date} AS bigint)"
    return f"""CASE WHEN {millis} >= {FIRST_MILLISECOND} AND {millis} <= {LAST_MILLISECOND}
                     AND schema_of_variant({date}) = 'BIGINT'
                    THEN timestampadd(MILLISECOND, {millis}, {EPOCH}) END"""


def object_id(value: str) -> str:
    """Extract the id string from ``{"$oid": "..."}``."""
    return text(get_member(value, "$oid"))


def parse_negative_number(scalar: str) -> str:
    """Parse a number or numeric string with a leading minus sign as a double. The result may still be zero."""
    as_string = f"try_cast({scalar} AS string)"
    numeric_text = f"regexp_extract({as_string}, r'{_NEGATIVE_NUMERAL}', 1)"
    return f"if(contains({as_string}, '-'), try_cast(replace({numeric_text}, '_', '') AS double), NULL)"
