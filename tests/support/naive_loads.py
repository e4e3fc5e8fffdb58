"""Pure-Python reference implementation for loading and merging exports, one record at a time."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support.naive_checks import json_type, parse, iter_records
from tests.support.tables import Dataset, select_columns
from tillroll.schema import DIM_BRAND, DIM_USER, FACT_RECEIPT, FACT_RECEIPT_ITEM


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def text(value):
    return value if isinstance(value, str) else None


def to_boolean(value):
    return value if isinstance(value, bool) else None


def count(value):
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def money(value):
    is_amount = json_type(value) == "number" or re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", text(value) or ""
    )
    if is_amount and abs(Decimal(value)) < Decimal("99999999.995"):
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def to_timestamp(value):
    millis = get_nested(value, "$date")
    try:
        return (
            datetime(1970, 1, 1) + timedelta(milliseconds=millis)
            if type(millis) is int
            else None
        )
    except OverflowError:
        return None


def date_id(value):
    return to_timestamp(value) and int(
        to_timestamp(value).date().isoformat().replace("-", "")
    )


def record_id(line: str) -> str | None:
    return text(get_nested(parse(line), "_id", "$oid"))


def rejected_lines(lines):
    return [row for row in lines if record_id(row["line"]) is None]


def _iter_records_with_id(lines):
    for location, record in iter_records(lines):
        if (oid := text(get_nested(record, "_id", "$oid"))) is not None:
            yield oid, location, record


def _latest_per_key(
    versions: list[dict], key: str, time_column: str | None = None
) -> list[dict]:
    """Return the latest version per key. The sort is stable, so the last delivered version wins timestamp ties."""
    sorted_versions = sorted(
        versions,
        key=lambda row: (row.get(time_column) is not None, row.get(time_column) or 0),
    )
    return list({row[key]: row for row in sorted_versions}.values())


def users(lines):
    versions = [
        {
            "user_id": user_id,
            "active": to_boolean(record.get("active")),
            "created_date": to_timestamp(record.get("createdDate")),
            "last_login": to_timestamp(record.get("lastLogin")),
            "role": text(record.get("role")),
            "sign_up_source": text(record.get("signUpSource")),
            "state": text(record.get("state")),
        }
        for user_id, _, record in _iter_records_with_id(lines)
    ]
    return select_columns(
        _latest_per_key(versions, "user_id", "last_login"), *DIM_USER.columns
    )


def _brand_versions(lines):
    return [
        {
            "brand_id": brand_id,
            "cpg_id": text(get_nested(record, "cpg", "_id", "$oid")),
            "cpg_name": text(get_nested(record, "cpg", "name")),
            "barcode": text(record.get("barcode")),
            "brand_code": text(record.get("brandCode")),
            "category": text(record.get("category")),
            "category_code": text(record.get("categoryCode")),
            "name": text(record.get("name")),
            "top_brand": to_boolean(record.get("topBrand")),
        }
        for brand_id, _, record in _iter_records_with_id(lines)
    ]


def brands(lines):
    return select_columns(
        _latest_per_key(_brand_versions(lines), "brand_id"), *DIM_BRAND.columns
    )


def cpgs(lines):
    null_names_first = sorted(
        _brand_versions(lines), key=lambda row: row["cpg_name"] is not None
    )
    names_by_id = {
        row["cpg_id"]: row["cpg_name"]
        for row in null_names_first
        if row["cpg_id"] is not None
    }
    return [{"cpg_id": cpg_id, "name": name} for cpg_id, name in names_by_id.items()]


def _parse_item(item: dict) -> dict:
    return {
        "brand_id": text(item.get("brandId")),
        "barcode": text(item.get("barcode")),
        "description": text(item.get("description")),
        "final_price": money(item.get("finalPrice")),
        "item_price": money(item.get("itemPrice")),
        "quantity_purchased": count(item.get("quantityPurchased")),
        "needs_review": to_boolean(item.get("needsReview")),
        "partner_item_id": text(item.get("partnerItemId")),
        "prevent_target_gap_points": to_boolean(item.get("preventTargetGapPoints")),
        "user_flagged_barcode": text(item.get("userFlaggedBarcode")),
        "user_flagged_new_item": to_boolean(item.get("userFlaggedNewItem")),
        "user_flagged_price": money(item.get("userFlaggedPrice")),
        "user_flagged_quantity": count(item.get("userFlaggedQuantity")),
    }


def receipt_versions(lines):
    """Return one parsed version per loadable receipt line, in delivery order."""
    versions = []
    for receipt_id, location, record in _iter_records_with_id(lines):
        raw_items = record.get("rewardsReceiptItemList")
        indexed_items = enumerate(raw_items if isinstance(raw_items, list) else [])
        version = {
            "receipt_id": receipt_id,
            "user_id": text(record.get("userId")),
            "purchase_date_id": date_id(record.get("purchaseDate")),
            "scan_date_id": date_id(record.get("dateScanned")),
            "finish_date_id": date_id(record.get("finishedDate")),
            "points_awarded_date_id": date_id(record.get("pointsAwardedDate")),
            "bonus_points_earned": count(record.get("bonusPointsEarned")),
            "bonus_points_earned_reason": text(record.get("bonusPointsEarnedReason")),
            "points_earned": money(record.get("pointsEarned")),
            "purchased_item_count": count(record.get("purchasedItemCount")),
            "total_spent": money(record.get("totalSpent")),
            "receipt_status": text(record.get("rewardsReceiptStatus")),
            "scanned_at": to_timestamp(record.get("dateScanned")),
            "modified_at": to_timestamp(record.get("modifyDate")),
            "items": [
                {"item_index": i} | _parse_item(item)
                for i, item in indexed_items
                if isinstance(item, dict)
            ],
        }
        versions.append(location | version)
    return versions


def latest_receipts(lines):
    return _latest_per_key(receipt_versions(lines), "receipt_id", "modified_at")


def receipts(lines):
    return select_columns(latest_receipts(lines), *FACT_RECEIPT.columns)


def items(lines):
    return [
        {"receipt_id": row["receipt_id"]} | item
        for row in latest_receipts(lines)
        for item in row["items"]
    ]


def items_total(item_rows) -> Decimal | None:
    pairs = [(row["final_price"], row["quantity_purchased"]) for row in item_rows]
    line_totals = [
        price * quantity for price, quantity in pairs if None not in (price, quantity)
    ]
    return sum(line_totals) if line_totals else None


def _anti_join(existing: list[dict], incoming: list[dict], key: str) -> list[dict]:
    incoming_keys = {row[key] for row in incoming}
    return [row for row in existing if row[key] not in incoming_keys]


def merged_tables(dataset: Dataset) -> dict[str, list[dict]]:
    """Return the brand, receipt and item tables after upserting the exports."""
    receipt_lines = dataset.rows("raw_receipts")
    new_brands = brands(dataset.rows("raw_brands"))
    new_receipts = receipts(receipt_lines)
    new_items = select_columns(items(receipt_lines), *FACT_RECEIPT_ITEM.columns)
    return {
        "dim_brand": _anti_join(dataset.rows("dim_brand"), new_brands, "brand_id")
        + new_brands,
        "fact_receipt": _anti_join(
            dataset.rows("fact_receipt"), new_receipts, "receipt_id"
        )
        + new_receipts,
        "fact_receipt_item": _anti_join(
            dataset.rows("fact_receipt_item"), new_receipts, "receipt_id"
        )
        + new_items,
    }
