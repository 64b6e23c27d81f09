"""Watchbook: a Spark-based credit-incident register stored as a data lake of daily feeds."""

from watchbook.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
