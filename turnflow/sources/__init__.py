"""Readers: Parquet tables under explicit schemas, and the original file formats
(count CSV, intersections JSON, route, interval, zone, demand and signal XML)."""

from turnflow.sources.tables import read_table

__all__ = ["read_table"]
