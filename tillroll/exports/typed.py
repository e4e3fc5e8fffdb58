"""Parse export lines into typed warehouse columns, one row per line.

Values that are missing, have the wrong JSON type or overflow their column become null. A line without a
valid id can't be loaded: it gets a null key, and ``rejected`` records the reason.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillroll.exports.parsing import RECORD_ID, parse_lines
from tillroll.functions import json_values
from tillroll.functions.dates import date_id_column
from tillroll.schema import DIM_BRAND, DIM_USER, FACT_RECEIPT, FACT_RECEIPT_ITEM, Table

ITEM_LIST = "rewardsReceiptItemList"
ITEM_COLUMNS = tuple(
    column for column in FACT_RECEIPT_ITEM.columns if column != "receipt_id"
)

# Maps each receipt date id column to its source timestamp field in the export.
_RECEIPT_DATES = {
    "purchase_date_id": "purchaseDate",
    "scan_date_id": "dateScanned",
    "finish_date_id": "finishedDate",
    "points_awarded_date_id": "pointsAwardedDate",
}

_PARSERS_BY_TYPE = {
    "string": json_values.text,
    "boolean": json_values.flag,
    "int": json_values.count,
    "decimal(10,2)": json_values.money,
    "timestamp_ntz": json_values.time,
}


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse lines into the user dimension columns."""
    return _parse_records(
        lines, "user_id", _camel_case_column_exprs(DIM_USER, "record", skip={"user_id"})
    )


def parse_brands(lines: DataFrame) -> DataFrame:
    """Parse lines into the brand dimension columns, plus ``cpg_name`` from the nested manufacturer."""
    cpg_exprs = {
        "cpg_id": json_values.object_id(json_values.get_member("record['cpg']", "_id")),
        "cpg_name": json_values.text(json_values.get_member("record['cpg']", "name")),
    }
    column_exprs = _camel_case_column_exprs(DIM_BRAND, "record", skip={"brand_id"})
    return _parse_records(lines, "brand_id", column_exprs | cpg_exprs)


def parse_receipts(
    lines: DataFrame, item_columns: Collection[str] = ITEM_COLUMNS
) -> DataFrame:
    """Parse lines into the receipt fact columns, plus ``scanned_at``, ``modified_at`` and ``items``.

    ``items`` has one struct per object in the item list, containing its ``item_index`` and the
    ``item_columns``. Items make up most of a receipt's payload, so request only the columns you need.
    """
    column_exprs = _camel_case_column_exprs(
        FACT_RECEIPT, "record", skip={"receipt_id", *_RECEIPT_DATES}
    )
    column_exprs |= {
        column: json_values.time(f"record['{json_key}']")
        for column, json_key in _RECEIPT_DATES.items()
    }
    column_exprs |= {
        "receipt_status": json_values.text("record['rewardsReceiptStatus']"),
        "scanned_at": column_exprs["scan_date_id"],
        "modified_at": json_values.time("record['modifyDate']"),
    }
    if item_columns:
        column_exprs["items"] = _items_sql(item_columns)
    parsed_df = _parse_records(lines, "receipt_id", column_exprs)
    return parsed_df.withColumns(
        {column: date_id_column(column) for column in _RECEIPT_DATES}
    )


def _items_sql(item_columns: Collection[str]) -> str:
    column_exprs = _camel_case_column_exprs(
        FACT_RECEIPT_ITEM, "item", skip={"receipt_id"}
    )
    fields = ", ".join(f"{column_exprs[name]} AS {name}" for name in item_columns)
    elements = f"try_cast(record['{ITEM_LIST}'] AS array<map<string,variant>>)"
    typed_item = f"if(item IS NULL, NULL, struct(i AS item_index, {fields}))"
    return f"array_compact(transform({elements}, (item, i) -> {typed_item}))"


def _camel_case_column_exprs(
    table: Table, map_sql: str, skip: set[str]
) -> dict[str, str]:
    """Map each column to SQL that reads its camelCase JSON key as the column's declared type."""
    column_exprs = {}
    for column, sql_type in table.types.items():
        if column not in skip:
            first, *rest = column.split("_")
            json_key = first + "".join(word.capitalize() for word in rest)
            column_exprs[column] = _PARSERS_BY_TYPE[sql_type](
                f"{map_sql}['{json_key}']"
            )
    return column_exprs


def _parse_records(
    lines: DataFrame, key: str, column_exprs: dict[str, str]
) -> DataFrame:
    rejection_sql = "struct(coalesce(problem, 'no_usable_id') AS reason, line)"
    return parse_lines(lines).selectExpr(
        "file_path",
        "line_no",
        f"if({RECORD_ID} IS NULL, {rejection_sql}, NULL) AS rejected",
        f"{RECORD_ID} AS {key}",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )
