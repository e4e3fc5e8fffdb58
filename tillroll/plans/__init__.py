"""End-to-end jobs: each reads a source, publishes tables to an output directory and returns its result.

Output is published atomically as an edition (``tillroll.sources.editions``), so every job is safe to interrupt and
rerun: readers see the previous output or the new one, never a mix, and inputs are never modified. Without
``output_dir``, a job is a dry run whose tables last only for the lifetime of the Spark application.
"""

from tillroll.plans.archive import archive_old_receipts
from tillroll.plans.brand_summary import brand_month_summary_refresh
from tillroll.plans.bucketing import bucket_facts_by_receipt
from tillroll.plans.calendar_days import extend_dim_date
from tillroll.plans.json_quality import (
    check_json_files,
    json_file_gate,
    json_quality_log,
    json_quality_run,
    json_quality_scorecard,
)
from tillroll.plans.key_repair import warehouse_key_repair
from tillroll.plans.loads import (
    load_dim_brand,
    load_dim_cpg,
    load_dim_user,
    load_fact_receipt,
    load_fact_receipt_item,
)
from tillroll.plans.maintenance import (
    maintain_warehouse,
    superseded_tables,
    warehouse_vacuum,
)
from tillroll.plans.merges import (
    replace_receipt_items,
    upsert_dim_brand,
    upsert_dim_user,
    upsert_fact_receipt,
)
from tillroll.plans.quarantine import receipt_quarantine
from tillroll.plans.refresh import refresh_and_rank_brands
from tillroll.plans.reports import business_report, warehouse_quality_run
from tillroll.plans.star_load import load_star_from_json
from tillroll.plans.star_schema import star_schema_create
from tillroll.plans.user_history import dim_user_history

__all__ = [
    "archive_old_receipts",
    "brand_month_summary_refresh",
    "bucket_facts_by_receipt",
    "business_report",
    "check_json_files",
    "dim_user_history",
    "extend_dim_date",
    "json_file_gate",
    "json_quality_log",
    "json_quality_run",
    "json_quality_scorecard",
    "load_dim_brand",
    "load_dim_cpg",
    "load_dim_user",
    "load_fact_receipt",
    "load_fact_receipt_item",
    "load_star_from_json",
    "maintain_warehouse",
    "receipt_quarantine",
    "refresh_and_rank_brands",
    "replace_receipt_items",
    "star_schema_create",
    "superseded_tables",
    "upsert_dim_brand",
    "upsert_dim_user",
    "upsert_fact_receipt",
    "warehouse_key_repair",
    "warehouse_quality_run",
    "warehouse_vacuum",
]
