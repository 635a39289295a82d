"""Jobs that turn measurement files into sampler inputs: observations, the
solving grid, rebinned targets, vehicle totals and ratio checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.functions import to_seconds
from turnflow.operators import observations as ob
from turnflow.sources.tables import read_table


def _intervals(spark, data_dir):
    return read_table(spark, data_dir, "count_intervals")


def turn_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn counts and turn ratios as flat observations (seconds and numbers).
    Records missing the measure are left to :func:`turn_observation_report`."""
    return ob.turn_observations(_intervals(spark, data_dir))[0]


def turn_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn and ratio records without a measure, and intervals without records."""
    return ob.turn_observations(_intervals(spark, data_dir))[1]


def edge_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing, departing and arriving vehicles per edge from edge-count files."""
    return ob.edge_observations(_intervals(spark, data_dir))[0]


def edge_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.edge_observations(_intervals(spark, data_dir))[1]


def od_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts between edges (od) and between zones (zone_od)."""
    return ob.od_observations(_intervals(spark, data_dir))[0]


def od_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.od_observations(_intervals(spark, data_dir))[1]


def zone_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination edge memberships of every traffic zone."""
    return ob.zone_edges(read_table(spark, data_dir, "zones"))


def interval_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corridor's solving grid of equal cells."""
    return ob.interval_grid(_intervals(spark, data_dir))


def rebinned_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation put on its corridor's grid by overlap share (truncated per
    record), plus time-free ratio sums in every cell."""
    iv = _intervals(spark, data_dir)
    return ob.rebin(ob.all_observations(iv), ob.grid_spec(iv))


def total_split(spark: SparkSession, data_dir: str, total: int = 10000) -> DataFrame:
    """Split a requested vehicle total over a corridor's cells in proportion to the
    counts measured in each cell (ratios included), rounding every share up.

    Corridors whose counts sum to 0 get no rows (see :func:`total_split_errors`).
    """
    return ob.split_total(rebinned_targets(spark, data_dir), total)


def total_split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corridors whose measured counts sum to zero, for which no split exists."""
    w = rebinned_targets(spark, data_dir).groupBy("corridor_id").agg(F.sum("value").alias("W"))
    return w.filter(F.col("W") <= 0).withColumn("problem", F.lit("total split over zero counts"))


def departure_totals(spark: SparkSession, data_dir: str, width: int = 900,
                     horizon: int = 86400) -> DataFrame:
    """Vehicles of an existing demand file per interval of a fixed day grid.

    A departure exactly at the horizon goes to the last cell; others outside
    [0, horizon] are counted as excluded, the same figure on all of the
    corridor's rows.
    """
    n_cells = -(-horizon // width)
    dep = (read_table(spark, data_dir, "departures").filter(F.col("element") == "vehicle")
           .withColumn("d", to_seconds("depart")))
    cell = (F.when((F.col("d") >= 0) & (F.col("d") < horizon), F.floor(F.col("d") / width))
            .when(F.col("d") == horizon, F.lit(n_cells - 1)))
    per = (dep.withColumn("cell", cell)
           .groupBy("corridor_id")
           .agg(F.count_if(F.col("cell").isNull()).alias("excluded")))
    counts = (dep.withColumn("cell", cell).filter(F.col("cell").isNotNull())
              .groupBy("corridor_id", "cell").agg(F.count(F.lit(1)).alias("departures")))
    grid = per.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_cells - 1).cast("long"))))
    return (grid.join(counts, ["corridor_id", "cell"], "left")
            .select("corridor_id", (F.col("cell") * width).cast("double").alias("begin"),
                    ((F.col("cell") + 1) * width).cast("double").alias("end"),
                    F.coalesce("departures", F.lit(0).cast("long")).alias("departures"), "excluded"))


def ratio_sibling_check(spark: SparkSession, data_dir: str, ratio_total: float = 1.0) -> DataFrame:
    """Normalised turn ratios grouped by entrance edge; flags groups summing above one."""
    t, _ = ob.turn_observations(_intervals(spark, data_dir))
    per_path = (t.filter(F.col("kind") == "ratio")
                .groupBy("corridor_id", "path").agg((F.sum("value") / F.lit(ratio_total)).alias("r")))
    return (per_path.groupBy("corridor_id", F.col("path")[0].alias("from_edge"))
            .agg(F.count(F.lit(1)).alias("n_siblings"), F.sum("r").alias("sibling_sum"))
            .withColumn("over_one", F.col("sibling_sum") > F.lit(1 + 1e-9)))


def observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings of all observation readers in one table: records missing their
    measure (turn, ratio, edge, depart, arrival, od, zone_od) and turn or ratio
    intervals without records."""
    iv = _intervals(spark, data_dir)
    return (ob.turn_observations(iv)[1].unionByName(ob.edge_observations(iv)[1])
            .unionByName(ob.od_observations(iv)[1]))
