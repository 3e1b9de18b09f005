"""Streaming jobs: remittance totals and late-payment alerts per claim, kept current as rows arrive."""

from claimstar.streaming.late_payments import late_payment_alerts, start_late_payment_alerts
from claimstar.streaming.remittances import (
    compact_remittance_totals,
    current_remittance_totals,
    start_remittance_totals,
)

__all__ = [
    "compact_remittance_totals",
    "current_remittance_totals",
    "late_payment_alerts",
    "start_late_payment_alerts",
    "start_remittance_totals",
]
