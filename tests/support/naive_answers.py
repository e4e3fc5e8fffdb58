"""Expected results for the business queries and warehouse checks, computed from their SQL or in pure Python."""

from collections import Counter
from collections.abc import Callable

from tests.support.tables import Dataset
from tillroll.sql_definitions import get_sql_definitions


def expected_rows(dataset: Dataset, query_name: str) -> list[dict]:
    match query_name:
        case "avg_spend_by_status":
            return _top_status(
                dataset,
                "total_spent",
                "avg_spend",
                lambda values: float(sum(values)) / len(values),
            )
        case "items_by_status":
            return _top_status(
                dataset, "purchased_item_count", "total_items_purchased", sum
            )
        case "duplicate_brand_codes":
            code_counts = Counter(
                brand["brand_code"] for brand in dataset.rows("dim_brand")
            )
            return [
                {"brand_code": code, "count": count}
                for code, count in code_counts.items()
                if count > 1
            ]
    return dataset.sql(get_sql_definitions()[query_name])


def _top_status(
    dataset: Dataset, column: str, measure: str, aggregate: Callable[[list], object]
) -> list[dict]:
    """Return the status (ACCEPTED or REJECTED) with the higher measure. Nulls rank first; ties go to ACCEPTED."""
    receipts = dataset.rows("fact_receipt")
    candidates = []
    for status in ("ACCEPTED", "REJECTED"):
        if values := [
            row[column] for row in receipts if row["receipt_status"] == status
        ]:
            non_null_values = [value for value in values if value is not None]
            candidates.append(
                {
                    "receipt_status": status,
                    measure: aggregate(non_null_values) if non_null_values else None,
                }
            )
    return sorted(
        candidates, key=lambda row: (row[measure] is not None, -(row[measure] or 0))
    )[:1]
