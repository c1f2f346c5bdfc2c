"""Hold-queue analytics for libraries, on Spark."""

from shelfwait.policy import DOCUMENTED_POLICY, RUNNING_POLICY, Policy
from shelfwait.session import build_session
from shelfwait.sources.catalog import Catalog

__all__ = ["DOCUMENTED_POLICY", "RUNNING_POLICY", "Catalog", "Policy", "build_session"]
