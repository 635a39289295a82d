"""Parquet table readers.

Each table is read with its explicit schema from :mod:`turnflow.schemas`, so a
column that changes type upstream fails loudly instead of being re-inferred.
Column pruning and filter pushdown reach the Parquet scan because the readers
return plain scans; callers select and filter afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnflow import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``{data_dir}/{name}.parquet`` under its fixed schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intersection dimension: code (key), name, id, corridor_id, copied as stored."""
    return read_table(spark, data_dir, "sites").select("code", "name", "id", "corridor_id")


def read_turn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turn_counts")
