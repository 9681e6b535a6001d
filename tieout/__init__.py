"""Reconcile a payment processor's feed against a ledger on Apache Spark."""

from tieout.feeds import LEDGER, PROCESSOR, MissingColumnsError, Tolerance
from tieout.incremental import IncrementalReconciliation
from tieout.reconciliation import Reconciliation, reconcile, reconcile_breaks, summarize
from tieout.session import build_session

__all__ = [
    "LEDGER",
    "PROCESSOR",
    "IncrementalReconciliation",
    "MissingColumnsError",
    "Reconciliation",
    "Tolerance",
    "build_session",
    "reconcile",
    "reconcile_breaks",
    "summarize",
]
