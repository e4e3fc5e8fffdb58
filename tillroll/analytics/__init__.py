"""Analytics queries over the warehouse's brands, receipts and users."""

from tillroll.analytics.baskets import brand_pair_affinity, frequent_brand_sets
from tillroll.analytics.brands import (
    brand_rank_history,
    cohort_brand_leaders,
    cpg_category_rollup,
)
from tillroll.analytics.business import (
    avg_spend_by_status,
    brand_rank_change,
    items_by_status,
    top_brands_recent_month,
    top_spend_brand_new_users,
    top_txn_brand_new_users,
)
from tillroll.analytics.estimates import (
    approx_brand_reach,
    approx_frequent_barcodes,
    approx_spend_quantiles,
)
from tillroll.analytics.receipts import (
    items_per_receipt,
    receipt_processing_lag,
    receipt_seasonality,
    status_comparison_by_month,
)
from tillroll.analytics.users import (
    signup_cohort_retention,
    user_points_ledger,
    users_by_state,
)

__all__ = [
    "approx_brand_reach",
    "approx_frequent_barcodes",
    "approx_spend_quantiles",
    "avg_spend_by_status",
    "brand_pair_affinity",
    "brand_rank_change",
    "brand_rank_history",
    "cohort_brand_leaders",
    "cpg_category_rollup",
    "frequent_brand_sets",
    "items_by_status",
    "items_per_receipt",
    "receipt_processing_lag",
    "receipt_seasonality",
    "signup_cohort_retention",
    "status_comparison_by_month",
    "top_brands_recent_month",
    "top_spend_brand_new_users",
    "top_txn_brand_new_users",
    "user_points_ledger",
    "users_by_state",
]
