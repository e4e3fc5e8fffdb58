"""Entity resolution for receipts, brands, barcodes and products that appear under different ids."""

from tillroll.matching.barcodes import barcode_correction_chains
from tillroll.matching.duplicate_brands import brand_duplicate_clusters
from tillroll.matching.products import product_entity_resolution
from tillroll.matching.rescans import receipt_sharing_rings, resubmitted_receipts

__all__ = [
    "barcode_correction_chains",
    "brand_duplicate_clusters",
    "product_entity_resolution",
    "receipt_sharing_rings",
    "resubmitted_receipts",
]
