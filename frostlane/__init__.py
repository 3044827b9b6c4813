"""Spark reporting, data quality, ETL, streaming and ML for refrigerated freight."""

from frostlane.session import build_session
from frostlane.sources.store import TableStore
from frostlane.sources.tables import Tables, load_tables

__all__ = ["TableStore", "Tables", "build_session", "load_tables"]
