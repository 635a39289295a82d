"""Small file-system helpers through Hadoop's FileSystem, so paths may live on
any store the cluster mounts (HDFS, object stores, local disks in tests).

Durable outputs are written as new, uniquely named version folders and never
replaced in place: a reader takes the newest version whose write committed
(Spark leaves a ``_SUCCESS`` marker when a write job commits). A stopped or
repeated run therefore never deletes or half-replaces earlier output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def token() -> str:
    """A name part that sorts by creation time and is unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def versions(spark: SparkSession, base: str, prefix: str) -> list[tuple[str, str]]:
    """(key, name) of the committed folders ``{base}/{prefix}{key}``, oldest first."""
    out = []
    for name in list_names(spark, base):
        if name.startswith(prefix) and committed(spark, f"{base}/{name}"):
            out.append((name[len(prefix):], name))
    return sorted(out)


def latest(spark: SparkSession, base: str, prefix: str) -> str | None:
    v = versions(spark, base, prefix)
    return f"{base}/{v[-1][1]}" if v else None
