"""Typed readers for the service's tables and raw inputs."""

from reelwise.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
