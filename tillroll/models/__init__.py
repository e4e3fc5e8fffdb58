"""Models trained on warehouse data. Predictive models are evaluated on held-out data."""

from tillroll.models.anomalies import receipt_anomaly_scores
from tillroll.models.brand_classifier import item_brand_classifier
from tillroll.models.forecast import daily_scan_forecast
from tillroll.models.recommendations import brand_recommendations
from tillroll.models.rejection_risk import rejection_risk_model
from tillroll.models.segments import user_segments

__all__ = [
    "brand_recommendations",
    "daily_scan_forecast",
    "item_brand_classifier",
    "receipt_anomaly_scores",
    "rejection_risk_model",
    "user_segments",
]
