"""The receipt star schema and the staging tables for raw exports.

Key constraints are declared but not enforced: any column may be null, any key may be duplicated and any
foreign key may be orphaned. ``tillroll.quality`` measures how often that happens.
"""

import re
from dataclasses import dataclass, field

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``foreign_keys`` maps a column to the table it references. ``layout`` is the sort order on disk, which
    clusters related rows in the same files and enables data skipping with Parquet statistics.
    """

    name: str
    declared_types: dict[str, str]
    key: tuple[str, ...]
    layout: tuple[str, ...] = ()
    foreign_keys: dict[str, "Table"] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.declared_types)

    @property
    def types(self) -> dict[str, str]:
        """The DataFrame type of each column, with ``varchar(n)`` mapped to ``string``."""
        return {
            column: _VARCHAR.sub("string", data_type)
            for column, data_type in self.declared_types.items()
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    @property
    def widths(self) -> dict[str, int]:
        """The declared width of each ``varchar`` column, in UTF-8 bytes."""
        matches = {
            column: _VARCHAR.fullmatch(data_type)
            for column, data_type in self.declared_types.items()
        }
        return {column: int(match[1]) for column, match in matches.items() if match}


DIM_USER = Table(
    "dim_user",
    {
        "user_id": "varchar(45)",
        "active": "boolean",
        "created_date": "timestamp_ntz",
        "last_login": "timestamp_ntz",
        "role": "varchar(50)",
        "sign_up_source": "varchar(50)",
        "state": "varchar(2)",
    },
    key=("user_id",),
    layout=("user_id",),
)

DIM_CPG = Table(
    "dim_cpg",
    {"cpg_id": "varchar(24)", "name": "varchar(255)"},
    key=("cpg_id",),
    layout=("cpg_id",),
)

DIM_BRAND = Table(
    "dim_brand",
    {
        "brand_id": "varchar(45)",
        "cpg_id": "varchar(45)",
        "barcode": "varchar(50)",
        "brand_code": "varchar(50)",
        "category": "varchar(100)",
        "category_code": "varchar(50)",
        "name": "varchar(255)",
        "top_brand": "boolean",
    },
    key=("brand_id",),
    layout=("brand_id",),
    foreign_keys={"cpg_id": DIM_CPG},
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "quarter": "int",
        "day_of_week": "int",
        "is_weekend": "boolean",
    },
    key=("date_id",),
    layout=("date_id",),
)

RECEIPT_DATE_IDS = (
    "purchase_date_id",
    "scan_date_id",
    "finish_date_id",
    "points_awarded_date_id",
)

FACT_RECEIPT = Table(
    "fact_receipt",
    {
        "receipt_id": "varchar(45)",
        "user_id": "varchar(45)",
        "purchase_date_id": "bigint",
        "scan_date_id": "bigint",
        "finish_date_id": "bigint",
        "points_awarded_date_id": "bigint",
        "bonus_points_earned": "int",
        "bonus_points_earned_reason": "varchar(255)",
        "points_earned": "decimal(10,2)",
        "purchased_item_count": "int",
        "total_spent": "decimal(10,2)",
        "receipt_status": "varchar(50)",
    },
    key=("receipt_id",),
    layout=("user_id", "purchase_date_id", "scan_date_id"),
    foreign_keys={"user_id": DIM_USER} | dict.fromkeys(RECEIPT_DATE_IDS, DIM_DATE),
)

FACT_RECEIPT_ITEM = Table(
    "fact_receipt_item",
    {
        "receipt_id": "varchar(45)",
        "brand_id": "varchar(45)",
        "barcode": "varchar(50)",
        "description": "varchar(255)",
        "final_price": "decimal(10,2)",
        "item_price": "decimal(10,2)",
        "quantity_purchased": "int",
        "needs_review": "boolean",
        "partner_item_id": "varchar(50)",
        "prevent_target_gap_points": "boolean",
        "user_flagged_barcode": "varchar(50)",
        "user_flagged_new_item": "boolean",
        "user_flagged_price": "decimal(10,2)",
        "user_flagged_quantity": "int",
    },
    key=("receipt_id", "brand_id", "barcode"),
    layout=("receipt_id", "brand_id"),
    foreign_keys={"receipt_id": FACT_RECEIPT, "brand_id": DIM_BRAND},
)

DIMENSIONS = (DIM_USER, DIM_CPG, DIM_BRAND, DIM_DATE)
FACTS = (FACT_RECEIPT, FACT_RECEIPT_ITEM)
WAREHOUSE = DIMENSIONS + FACTS

# The column summed for each fact table's control totals.
AMOUNT_COLUMNS = {
    FACT_RECEIPT.name: "total_spent",
    FACT_RECEIPT_ITEM.name: "final_price",
}

# Manifest of expected export files; ``landed_at`` is null if the file never arrived.
EXPORT_FILES = Table(
    "export_files",
    {"file_path": "string", "landed_at": "timestamp_ntz"},
    key=("file_path",),
)

# One row per line of an export file, with a zero-based line number.
_EXPORT_LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line": "string"}
RAW_BRANDS = Table("raw_brands", _EXPORT_LINE_COLUMNS, key=("file_path", "line_no"))
RAW_USERS = Table("raw_users", _EXPORT_LINE_COLUMNS, key=("file_path", "line_no"))
RAW_RECEIPTS = Table("raw_receipts", _EXPORT_LINE_COLUMNS, key=("file_path", "line_no"))
RAW_EXPORTS = (RAW_BRANDS, RAW_USERS, RAW_RECEIPTS)
