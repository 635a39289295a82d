"""Daily totals per site kept current by merging what the feed delivers.

The stored table is versioned: each run merges all readings delivered since the
last one into the latest version by key (adding counts, keeping the latest
delivery time) and writes a new, uniquely named version together with the
delivery time up to which readings are merged. A day's deliveries may therefore
arrive in several runs. A version counts only once both parts are committed, so
a stopped run leaves the previous version in force, no reading is added twice,
and no earlier version is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.functions import utc_date
from turnflow.operators.volumes import attach_sites, delivered, vehicles
from turnflow.session import state_dir
from turnflow.sources.tables import read_sites, read_turn_counts
from turnflow.streaming import fs

KEY = ["code", "count_date"]
TABLE_COLS = ["code", "count_date", "vehicle_count", "readings", "last_received"]
TABLE_SCHEMA = "code string, count_date date, vehicle_count long, readings long, last_received timestamp"


def current_table(spark: SparkSession, store: str) -> tuple[int, DataFrame | None, int | None]:
    """(version number, table, microsecond up to which deliveries are merged) of the newest complete version."""
    best = None
    for name in fs.list_names(spark, f"{store}/versions"):
        if not name.startswith("v="):
            continue
        base = f"{store}/versions/{name}"
        if fs.committed(spark, f"{base}/table") and fs.committed(spark, f"{base}/merged"):
            number = int(name[2:].split(".", 1)[0])
            if best is None or (number, name) > best[:2]:
                best = (number, name, base)
    if best is None:
        return 0, None, None
    until = spark.read.parquet(f"{best[2]}/merged").first()["until"]
    return best[0], spark.read.parquet(f"{best[2]}/table"), until


def merge_deliveries(spark: SparkSession, readings: DataFrame, store: str) -> bool:
    """Merge readings delivered since the last merge into the stored table.

    Readings of one ``received_at`` instant are taken to arrive together; one without
    it counts as delivered at its own time. Returns whether there was anything to merge.
    """
    version, table, until = current_table(spark, store)
    if until is not None:
        readings = readings.filter(delivered() > F.timestamp_micros(F.lit(until)))
    newest = readings.agg(F.max(F.unix_micros(delivered()))).first()[0]
    if newest is None:
        return False
    merged = (readings.filter(delivered() <= F.timestamp_micros(F.lit(newest)))
              .groupBy(*KEY).agg(F.sum(vehicles()).alias("vehicle_count"), F.count(F.lit(1)).alias("readings"),
                                 F.max(delivered()).alias("last_received")))
    if table is not None:
        merged = (table.unionByName(merged).groupBy(*KEY)
                  .agg(F.sum("vehicle_count").alias("vehicle_count"), F.sum("readings").alias("readings"),
                       F.max("last_received").alias("last_received")))
    base = f"{store}/versions/v={version + 1:012d}.{fs.token()}"
    merged.select(*TABLE_COLS).write.mode("errorifexists").parquet(f"{base}/table")
    spark.range(1).select(F.lit(newest).alias("until")).write.mode("errorifexists").parquet(f"{base}/merged")
    return True


def site_readings(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings of known sites with their ``code`` and UTC ``count_date``."""
    return attach_sites(feed, sites, cols=("code",)).withColumn("count_date", utc_date("data_update_time"))


def daily_totals_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring the stored daily-totals table up to date with everything delivered and
    return it. Readings of unknown sites are skipped; rerunning is a no-op."""
    store = store or state_dir(spark, "daily_totals_merge", data_dir)
    readings = site_readings(read_turn_counts(spark, data_dir), read_sites(spark, data_dir))
    merge_deliveries(spark, readings, store)
    table = current_table(spark, store)[1]
    if table is None:  # nothing was ever delivered
        return spark.createDataFrame([], TABLE_SCHEMA)
    return table.select(*TABLE_COLS)
