"""Parameter objects shared by the reports."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Segment:
    """An optional market and plan filter; ``None`` means no filter."""

    market_id: int | None = None
    plan_id: int | None = None


ALL = Segment()


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the rule-based risk score.

    ``low_minutes``: mean daily minutes below which listening counts as low.
    ``activity_days`` / ``failed_days``: lookbacks, in days before the cutoff.
    ``expiry_days``: an end within this many days of the cutoff is "expiring".
    ``tenure_months``: tenure (at 30 days a month) above which a quiet
    subscriber counts as long-tenured and inactive.
    """

    low_minutes: int = 30
    activity_days: int = 7
    failed_days: int = 30
    expiry_days: int = 15
    tenure_months: int = 6


DEFAULT_RULES = RiskRules()
