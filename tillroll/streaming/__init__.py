"""Structured Streaming jobs that process incoming export lines.

Scans may arrive months late and must still be counted, so no job uses a watermark. Results don't depend on
arrival order, batch sizes or restarts: rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from tillroll.streaming.alerts import stream_json_quality, stream_total_mismatch
from tillroll.streaming.sessions import stream_scan_sessions
from tillroll.streaming.totals import stream_brand_leaders, stream_hourly_status_totals
from tillroll.streaming.versions import stream_receipt_dedup, stream_receipt_upsert

__all__ = [
    "stream_brand_leaders",
    "stream_hourly_status_totals",
    "stream_json_quality",
    "stream_receipt_dedup",
    "stream_receipt_upsert",
    "stream_scan_sessions",
    "stream_total_mismatch",
]
