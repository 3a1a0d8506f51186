"""Reporting, data integrity rules and change validation for a coach company, on Apache Spark."""

from coachyard.session import build_session
from coachyard.sources.tables import Tables, open_tables
from coachyard.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse", "build_session", "open_tables"]
