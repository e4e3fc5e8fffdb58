"""Data quality for the warehouse tables: routine checks, key and column audits, and sampling."""

from tillroll.quality.audits import (
    foreign_key_audit,
    primary_key_audit,
    warehouse_column_profile,
)
from tillroll.quality.checks import (
    brands_without_cpg,
    duplicate_brand_codes,
    high_receipt_users,
    high_spend_receipts,
    invalid_dates,
    item_count_mismatch,
    null_counts_receipt,
    null_counts_user,
    orphan_items,
    receipt_total_mismatch,
    scan_gap,
)
from tillroll.quality.dates import calendar_defects, receipt_timeline_violations
from tillroll.quality.items import item_price_outliers, item_review_rates
from tillroll.quality.mismatch_causes import total_mismatch_causes
from tillroll.quality.sampling import receipt_audit_sample

__all__ = [
    "brands_without_cpg",
    "calendar_defects",
    "duplicate_brand_codes",
    "foreign_key_audit",
    "high_receipt_users",
    "high_spend_receipts",
    "invalid_dates",
    "item_count_mismatch",
    "item_price_outliers",
    "item_review_rates",
    "null_counts_receipt",
    "null_counts_user",
    "orphan_items",
    "primary_key_audit",
    "receipt_audit_sample",
    "receipt_timeline_violations",
    "receipt_total_mismatch",
    "scan_gap",
    "total_mismatch_causes",
    "warehouse_column_profile",
]
