"""Fixed parameters of a repair cycle: the detection window, ledger codes and request constants."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TimeWindow:
    """Inclusive range on ``created_date``; both bounds are zoneless ``yyyy-MM-dd HH:mm:ss`` text."""

    start: str = "2025-05-22 06:00:00"
    end: str = "2025-05-27 20:00:00"


# Ledger type codes of txn_log / txn_history rows.
DEBIT = 176
CREDIT = 175
RECONCILIATION = 213
SPLASH_MARKER = 208
CLOSER_TYPES = (CREDIT, RECONCILIATION)

# Ledger status codes.
DEBIT_OK = 294
DEBIT_FAILED = 293

# Splash pool movement types.
POOL_TYPES = (
    "SPLASH_DEBIT",
    "SPLASH_CREDIT",
    "SPLASH_ROLLBACK",
    "SPLASH_TOPUP",
    "SPLASH_SHAREABLE_CREDIT",
)


@dataclass(frozen=True)
class RepairConfig:
    """Everything a repair cycle needs besides its input tables."""

    window: TimeWindow = field(default_factory=TimeWindow)
    credit_type: str = "EVCHOP_CREDIT"
    credit_status: str = "EVCHOP_CREDIT_SUCCESS"
    credit_message: str = "EvChop credit trxn fix"
    wallet_type: str = "EV_CHOP"
    reconciliation_comment: str = "EvChop reconciliation"
    partner_action: str = "credit"


DEFAULT_CONFIG = RepairConfig()
