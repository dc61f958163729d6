"""Retail-banking reports, postings, guards and audits as Spark jobs."""

from ledgerloom.policy import Limits
from ledgerloom.session import build_session
from ledgerloom.sources.bank import Bank

__all__ = ["Bank", "Limits", "build_session"]
