"""Analytics and change processing for a software package registry, on Apache Spark."""

from packhouse.registry import Registry
from packhouse.session import build_session
from packhouse.sources.tables import open_registry, read_table

__all__ = ["Registry", "build_session", "open_registry", "read_table"]
