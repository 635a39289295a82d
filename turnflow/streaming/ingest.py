"""Validated loads of the count feed, as a batch job and as a stream.

Good readings are stored as a table partitioned by local date; rejected ones
go to a quarantine table with the first rule they failed. Both loads keep
every input row exactly once across the two tables, and both can be rerun or
restarted without doubling rows: each batch load writes a new run folder and
readers take the newest committed one, and the stream commits each
micro-batch through its checkpoint and the file sink's log. Nothing written
earlier is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow import schemas
from turnflow.operators.quality import OUTPUT_COLS, validate_readings
from turnflow.operators.volumes import LOCAL_TZ
from turnflow.session import state_dir
from turnflow.streaming import fs
from turnflow.sources.tables import read_sites, read_turn_counts

QUARANTINE_SCHEMA = (
    "data_update_time timestamp, intersection_id string, code string, entrance_direction string, "
    "exit_direction string, vehicle_count bigint, received_at timestamp, local_date date, reason string")


def ingest_turn_counts(spark: SparkSession, data_dir: str, store: str | None = None,
                       tz: str = LOCAL_TZ) -> DataFrame:
    """Batch load: validate every reading and store good and quarantined rows in one
    pass (one write partitioned by outcome and local date). Returns the good rows.

    ``store`` defaults to a folder under ``spark.checkpoint.dir`` derived from the
    input, so a rerun on the same input replaces the same output.
    """
    store = store or state_dir(spark, "ingest_turn_counts", data_dir)
    checked = validate_readings(read_turn_counts(spark, data_dir), read_sites(spark, data_dir), tz)
    outcome = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    # Rebalance on the partition columns: each task then writes few dates (no
    # file per task and date), while adaptive execution still splits a hot date.
    # Every load writes a new run folder; readers use the newest committed one.
    (checked.withColumn("outcome", outcome)
     .select(*OUTPUT_COLS, "reason", "outcome")
     .hint("rebalance", "outcome", "local_date")
     .write.mode("errorifexists").partitionBy("outcome", "local_date")
     .parquet(f"{store}/runs/run={fs.token()}"))
    return read_good(spark, store)


def _latest_run(spark: SparkSession, store: str) -> str:
    run = fs.latest(spark, f"{store}/runs", "run=")
    if run is None:
        raise FileNotFoundError(f"no committed load under {store}")
    return run


def _read_outcome(spark: SparkSession, store: str, outcome: str) -> DataFrame:
    run = _latest_run(spark, store)
    if not fs.exists(spark, f"{run}/outcome={outcome}"):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.option("basePath", run).parquet(f"{run}/outcome={outcome}")


def read_good(spark: SparkSession, store: str) -> DataFrame:
    return _read_outcome(spark, store, "good").select(*OUTPUT_COLS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return _read_outcome(spark, store, "quarantine").select(*OUTPUT_COLS, "reason")


def feed_stream(spark: SparkSession, data_dir: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """The count feed as a stream of its files, under the fixed schema.

    A table may be one file, several, or a folder of part files. A micro-batch takes
    files of up to ``batch_bytes`` together, so that catching up on many small files costs
    a few batches and not one for each file.
    """
    return (spark.readStream.schema(schemas.TURN_COUNTS)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{data_dir}/turn_counts*.parquet"))


def stream_ingest_turn_counts(spark: SparkSession, data_dir: str, store: str | None = None,
                              tz: str = LOCAL_TZ, until_caught_up: bool = True) -> DataFrame:
    """Streaming load: the same validation as the batch load, on the feed as it arrives.

    Two file-sink queries (good rows partitioned by local date, quarantine with
    reasons) each keep a checkpoint, so a restart resumes after the last
    committed micro-batch and no row is lost or written twice. Late readings
    are kept however late. With ``until_caught_up`` the streams process what is
    available and stop; the good rows committed so far are returned.
    """
    store = store or state_dir(spark, "stream_ingest_turn_counts", data_dir)
    checked = validate_readings(feed_stream(spark, data_dir), read_sites(spark, data_dir), tz)
    # One task writes a date of a micro-batch, instead of every task a file for each date.
    good = checked.filter(F.col("reason").isNull()).select(*OUTPUT_COLS).repartition("local_date")
    bad = checked.filter(F.col("reason").isNotNull()).select(*OUTPUT_COLS, "reason")
    queries = []
    for name, df, part in (("good", good, ["local_date"]), ("quarantine", bad, [])):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{store}/_checkpoints/{name}")
             .option("path", f"{store}/{name}").partitionBy(*part))
        w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    if until_caught_up:
        for q in queries:
            q.awaitTermination()
    return spark.read.schema(good.schema).parquet(f"{store}/good").select(*OUTPUT_COLS)
