"""Spark jobs to load, validate, maintain and report on peer-reviewed learning programme data."""

from peerlake.session import build_session
from peerlake.sources.store import Store
from peerlake.sources.tables import Tables, open_tables

__all__ = ["Store", "Tables", "build_session", "open_tables"]
