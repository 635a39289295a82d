"""Continuous 15-minute movement totals from the live feed.

A reading counts when it arrives at most two hours after its bin closes
(received_at <= bin_start + 900 s + 2 h); later ones are dropped and counted
on a side table. The rule is exact per reading, so each micro-batch is
aggregated on its own (partial sums per movement and bin) and stored under
its batch id. A replayed batch writes the same rows again under a new attempt
folder and readers take one committed attempt per batch, which makes the sink
exactly-once without deleting anything. Compaction folds committed partials
into versioned base tables; the current totals are the newest base plus the
newer partials. No streaming state grows with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.functions import bin_seconds
from turnflow.operators.volumes import BIN_SECONDS, vehicles
from turnflow.session import state_dir
from turnflow.streaming import fs
from turnflow.streaming.ingest import feed_stream

KEYS = ["intersection_id", "entrance_direction", "exit_direction"]
PARTIAL_SCHEMA = ("intersection_id string, entrance_direction string, exit_direction string, bin_sec bigint, "
                  "vehicle_count bigint, readings bigint")


def _on_time(df: DataFrame, allowed_lateness: int) -> DataFrame:
    return (df.filter(F.col("intersection_id").isNotNull() & F.col("entrance_direction").isNotNull()
                      & F.col("exit_direction").isNotNull())
            .withColumn("bin_sec", bin_seconds("data_update_time", BIN_SECONDS))
            .withColumn("on_time", F.unix_micros("received_at")
                        <= (F.col("bin_sec") + BIN_SECONDS + allowed_lateness) * 1_000_000))


def stream_movement_bins(spark: SparkSession, data_dir: str, store: str | None = None,
                         allowed_lateness: int = 7200, until_caught_up: bool = True,
                         compact: bool = True) -> DataFrame:
    """Maintain movement totals per 15-minute bin from the feed stream; returns the
    current totals (the compacted base plus newer committed partials). With
    ``compact`` the partials are folded into a new base once the stream has
    caught up."""
    store = store or state_dir(spark, "stream_movement_bins", data_dir)

    def commit(batch: DataFrame, batch_id: int) -> None:
        marked = _on_time(batch, allowed_lateness)
        attempt = fs.token()
        (marked.filter("on_time").groupBy(*KEYS, "bin_sec")
         .agg(F.sum(vehicles()).alias("vehicle_count"), F.count(F.lit(1)).alias("readings"))
         .write.mode("errorifexists").parquet(f"{store}/partials/batch_id={batch_id}/attempt={attempt}"))
        (marked.filter(~F.col("on_time")).groupBy(*KEYS, "bin_sec").agg(F.count(F.lit(1)).alias("late"))
         .write.mode("errorifexists").parquet(f"{store}/late/batch_id={batch_id}/attempt={attempt}"))

    w = (feed_stream(spark, data_dir).writeStream.foreachBatch(commit)
         .option("checkpointLocation", f"{store}/_checkpoint"))
    w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
    q = w.start()
    if until_caught_up:
        q.awaitTermination()
        if compact:
            compact_bins(spark, store)
    return current_bins(spark, store)


def _partial_paths(spark: SparkSession, store: str, after: int, upto: int | None = None) -> list[tuple[int, str]]:
    """One committed attempt folder per batch id in (after, upto]."""
    out = []
    for name in fs.list_names(spark, f"{store}/partials"):
        if not name.startswith("batch_id="):
            continue
        b = int(name.split("=", 1)[1])
        if b <= after or (upto is not None and b > upto):
            continue
        folder = f"{store}/partials/{name}"
        attempt = fs.latest(spark, folder, "attempt=")
        if attempt is None and fs.committed(spark, folder):
            attempt = folder  # a batch written as a single folder, without attempts
        if attempt is not None:
            out.append((b, attempt))
    return sorted(out)


def _base(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """The newest committed compaction: (last batch id folded in, folder)."""
    best = (-1, None)
    for key, name in fs.versions(spark, f"{store}/base", "upto="):
        upto = int(key.split(".", 1)[0])
        if upto >= best[0]:
            best = (upto, f"{store}/base/{name}")
    return best


def _sum(spark: SparkSession, base: str | None, paths: list[str]) -> DataFrame:
    parts = [spark.read.schema(PARTIAL_SCHEMA).parquet(*paths)] if paths else []
    if base is not None:
        parts.append(spark.read.schema(PARTIAL_SCHEMA).parquet(base))
    if not parts:
        return spark.createDataFrame([], PARTIAL_SCHEMA)
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return (df.groupBy(*KEYS, "bin_sec")
            .agg(F.sum("vehicle_count").alias("vehicle_count"), F.sum("readings").alias("readings")))


def compact_bins(spark: SparkSession, store: str) -> int | None:
    """Fold the committed partials into a new base table version, so that reading
    the totals costs one table plus the few newest partials instead of every
    micro-batch since the start. Returns the last batch id folded in.

    A version counts only once its write committed, so a stopped compaction
    leaves the previous state in force; nothing is deleted.
    """
    upto, base = _base(spark, store)
    newer = _partial_paths(spark, store, upto)
    if not newer:
        return upto if base is not None else None
    last = newer[-1][0]
    (_sum(spark, base, [p for _, p in newer])
     .write.mode("errorifexists").parquet(f"{store}/base/upto={last:012d}.{fs.token()}"))
    return last


def current_bins(spark: SparkSession, store: str) -> DataFrame:
    upto, base = _base(spark, store)
    paths = [p for _, p in _partial_paths(spark, store, upto)]
    return _sum(spark, base, paths).select(*KEYS, F.timestamp_seconds("bin_sec").alias("bin_start"),
                                           "vehicle_count", "readings")
