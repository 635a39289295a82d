"""Signal-plan jobs: program phases, daily schedules and the plan in force at counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.functions import local_time_micros
from turnflow.operators import signals as sg
from turnflow.operators.volumes import LOCAL_TZ, attach_sites, observed_bins
from turnflow.sources.tables import read_sites, read_table, read_turn_counts


def signal_phase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every actuated and ring-and-barrier program flattened to one row per phase."""
    return sg.phase_table(read_table(spark, data_dir, "signal_programs"))


def signal_schedule_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily switch schedules as ranges of the day with the program in force."""
    return sg.schedule_ranges(read_table(spark, data_dir, "signal_schedules"),
                              read_table(spark, data_dir, "schedule_bindings"))


def signal_plan_at_counts(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each 15-minute bin of a bound site's count history tagged with the program in
    force at the bin's local second of day.

    Readings are reduced to bins first; the few bound schedules are joined on
    the site code and looked up with array expressions.
    """
    bound = (read_sites(spark, data_dir).select("code", "id")
             .join(read_table(spark, data_dir, "schedule_bindings")
                   .withColumnRenamed("junction_id", "code"), "code")
             .join(read_table(spark, data_dir, "signal_schedules"), "schedule_id"))
    rows = attach_sites(read_turn_counts(spark, data_dir), bound.select("id", "code"), cols=("code",))
    bins = (observed_bins(rows, ["code"])
            .withColumn("bin_start", F.timestamp_seconds("bin_sec"))
            .withColumn("local_second", F.floor(local_time_micros("bin_start", tz) / 1_000_000).cast("long")))
    return (bins.join(bound.select("code", "schedule_id", "switches", "start_prog"), "code")
            .select("code", "bin_start", "local_second", "schedule_id",
                    sg.program_at(F.col("local_second")).alias("program"), "vehicle_count"))


def active_plan_volumes(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Vehicles and 15-minute bins served by each site's signal programs."""
    return (signal_plan_at_counts(spark, data_dir, tz)
            .groupBy("code", "program")
            .agg(F.count(F.lit(1)).alias("bins"), F.sum("vehicle_count").alias("vehicles"))
            .withColumn("mean_per_bin", F.col("vehicles") / F.col("bins")))
