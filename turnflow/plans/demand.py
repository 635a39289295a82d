"""Demand and fit jobs driven by an existing demand file.

The demand file (``departures``) is turned into an assignment (vehicles per
grid cell and catalog route); trips, flows, route distributions and fit
scores are computed from that assignment exactly as from a sampled one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.functions import geh, to_seconds
from turnflow.operators import demand as dm
from turnflow.operators import fit
from turnflow.operators.routes import match_paths
from turnflow.plans.routes import CorridorInputs
from turnflow.session import output_folder, stored_rows
from turnflow.sinks.xml import write_mismatch_documents, write_od_documents, write_trip_documents
from turnflow.sources.tables import read_table


class DemandInputs(CorridorInputs):
    """Corridor inputs plus the assignment derived from the demand file."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        dep = dm.departure_routes(read_table(spark, data_dir, "departures"),
                                  read_table(spark, data_dir, "route_candidates"))
        self.assignment, self.rejects = dm.assignment_from_departures(dep, self.spec, self.routes)
        self.assignment = self.assignment.persist(StorageLevel.MEMORY_AND_DISK)


def demand_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of the demand file per grid cell and catalog route."""
    return DemandInputs(spark, data_dir).assignment


def demand_assignment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures left out of the assignment: outside the grid or on an unknown route."""
    return DemandInputs(spark, data_dir).rejects


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per cell and route with the route id and the route's share of the cell."""
    d = DemandInputs(spark, data_dir)
    dist = dm.route_distributions(d.assignment, d.routes)
    return dist.select("corridor_id", "begin", "route_idx", "route_id",
                       F.col("weight").cast("long").alias("trips"),
                       (F.col("weight") / F.col("total")).alias("share"))


def generate_trips(spark: SparkSession, data_dir: str, prefix: str = "", seed: int = dm.DEFAULT_SEED,
                   out_dir: str | None = None) -> DataFrame:
    """Individual trips departing uniformly in their cell, numbered in departure order.
    One demand document per corridor (route definitions first, then trips by
    departure) goes to ``documents`` below ``out_dir``, by default a new folder of
    this job under the checkpoint folder."""
    out_dir = out_dir or output_folder(spark, "generate_trips")
    d = DemandInputs(spark, data_dir)
    trips = stored_rows(dm.generate_trips(d.assignment, d.routes, d.grid, prefix, seed), f"{out_dir}/rows")
    write_trip_documents(trips, d.routes, f"{out_dir}/documents")
    return trips


def generate_flows(spark: SparkSession, data_dir: str, style: str = "probability", prefix: str = "",
                   seed: int = dm.DEFAULT_SEED) -> DataFrame:
    """One flow per cell and route, as a probability, number or Poisson flow."""
    d = DemandInputs(spark, data_dir)
    return dm.generate_flows(d.assignment, d.grid, style, prefix, seed)


def route_distributions(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Each cell's assignment as one weighted route distribution with its flow rate."""
    d = DemandInputs(spark, data_dir)
    return dm.route_distributions(d.assignment, d.routes, prefix)


def attach_stops(spark: SparkSession, data_dir: str, seed: int = dm.DEFAULT_SEED) -> DataFrame:
    """One of each written route's input stop lists, chosen uniformly."""
    d = DemandInputs(spark, data_dir)
    return dm.attach_stops(d.assignment, d.routes, seed)


def _assigned(d: DemandInputs) -> DataFrame:
    return fit.assigned_counts(d.targets, d.incidence, d.assignment)


def assigned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned vehicles crossing each measured location per cell, and the deficit."""
    return _assigned(DemandInputs(spark, data_dir))


LOCATION_FIT_COLS = ["corridor_id", "begin", "kind", "path", "measured_hourly", "assigned_hourly", "geh",
                     "geh_ok", "underflow", "overflow"]


def location_fit(spark: SparkSession, data_dir: str, geh_ok_limit: float = 5.0) -> DataFrame:
    """GEH score, pass flag and under- or overflow of every measured location per cell."""
    return fit.location_fit(_assigned(DemandInputs(spark, data_dir)), geh_ok_limit).select(*LOCATION_FIT_COLS)


def ratio_fit(spark: SparkSession, data_dir: str, ratio_total: float = 1.0) -> DataFrame:
    """Achieved turn shares against target ratios per cell."""
    d = DemandInputs(spark, data_dir)
    return fit.ratio_fit(d.targets, d.incidence, d.assignment, ratio_total).drop("end")


def interval_fit(spark: SparkSession, data_dir: str, geh_ok_limit: float = 5.0) -> DataFrame:
    """Per-cell fit summary of the assignment."""
    d = DemandInputs(spark, data_dir)
    lf = fit.location_fit(_assigned(d), geh_ok_limit)
    rf = fit.ratio_fit(d.targets, d.incidence, d.assignment)
    return fit.interval_fit(d.assignment, d.targets, lf, rf)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the main fit measures across each corridor's cells."""
    return fit.run_summary(interval_fit(spark, data_dir))


def fit_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of location-interval pairs passing GEH at thresholds 1 to 10."""
    return fit.threshold_sweep(location_fit(spark, data_dir))


def mismatch_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the per-cell mismatch file: measured value and deficit of each
    edge, turn and ratio location (ratios also give their siblings' total).
    One mismatch document per corridor (intervals ascending, numbers with two
    decimals) goes to ``documents`` below ``out_dir``, by default a new folder of
    this job under the checkpoint folder."""
    out_dir = out_dir or output_folder(spark, "mismatch_report")
    d = DemandInputs(spark, data_dir)
    rf = fit.ratio_fit(d.targets, d.incidence, d.assignment)
    rows = stored_rows(fit.mismatch_rows(_assigned(d), rf)[0], f"{out_dir}/rows")
    write_mismatch_documents(rows, f"{out_dir}/documents")
    return rows


def mismatch_unsupported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations whose paths have more than two edges, which the mismatch file cannot hold."""
    d = DemandInputs(spark, data_dir)
    rf = fit.ratio_fit(d.targets, d.incidence, d.assignment)
    return fit.mismatch_rows(_assigned(d), rf)[1]


def demand_fit_report(spark: SparkSession, data_dir: str, corridor: str = "hub", width: float = 900.0,
                      geh_ok_limit: float = 5.0) -> DataFrame:
    """Score a demand file against a corridor's measured 15-minute turn counts.

    Departures are placed in every measured interval containing them with a
    bucketed equi-join (an interval [b, b + width) can only hold departures of
    bucket floor(b / width) or the next one) and counted by edge list; each
    distinct edge list is then matched once to the measured turns.
    """
    iv = (read_table(spark, data_dir, "count_intervals")
          .filter((F.col("corridor_id") == corridor) & (F.col("file_kind") == "turn"))
          .withColumn("begin", to_seconds("begin")).withColumn("end", to_seconds("end"))
          .filter(F.col("end") - F.col("begin") == width))
    measured = (iv.select("begin", F.explode("edge_relations").alias("r"))
                .filter(F.col("r.count").isNotNull())
                .groupBy("begin", F.col("r.from_edge").alias("from_edge"), F.col("r.to_edge").alias("to_edge"))
                .agg(F.sum(F.col("r.count").cast("double")).cast("long").alias("measured")))
    dep = dm.departure_routes(read_table(spark, data_dir, "departures").filter(F.col("corridor_id") == corridor),
                              read_table(spark, data_dir, "route_candidates").filter(F.col("corridor_id") == corridor))
    begins = measured.select("begin").distinct().withColumn("bucket", F.floor(F.col("begin") / width))
    placed = (dep.withColumn("bucket", F.explode(F.array(F.floor(F.col("depart") / width) - 1,
                                                         F.floor(F.col("depart") / width))))
              .join(begins, "bucket")
              .filter((F.col("begin") <= F.col("depart")) & (F.col("depart") < F.col("begin") + width)))
    driven = placed.groupBy("begin", "edges").agg(F.count(F.lit(1)).alias("n"))
    lists = driven.select(F.lit(corridor).alias("corridor_id"), "edges").distinct().withColumn("route_idx", F.col("edges"))
    turns = measured.select(F.lit(corridor).alias("corridor_id"), F.lit("turn").alias("kind"),
                            F.array("from_edge", "to_edge").alias("path")).distinct()
    hits = (match_paths(lists, turns, 0).withColumnRenamed("route_idx", "edges").join(driven, "edges")
            .groupBy("begin", F.col("path")[0].alias("from_edge"), F.col("path")[1].alias("to_edge"))
            .agg(F.sum("n").alias("assigned")))
    scale = 3600.0 / width
    out = (measured.join(hits, ["begin", "from_edge", "to_edge"], "left")
           .withColumn("assigned", F.coalesce("assigned", F.lit(0).cast("long")))
           .withColumn("deficit", F.col("measured") - F.col("assigned"))
           .withColumn("geh", geh(F.col("measured") * scale, F.col("assigned") * scale)))
    return out.select("begin", "from_edge", "to_edge", "measured", "assigned", "deficit", "geh",
                      (F.col("geh") < geh_ok_limit).alias("geh_ok"))


def _zone_pairs(d: DemandInputs) -> DataFrame:
    """Vehicles of each cell and route with every pair of zones that the route connects."""
    ends = d.routes.select("corridor_id", "route_idx", F.element_at("edges", 1).alias("first"), F.element_at("edges", -1).alias("last"))

    def zones(role: str, edge: str, name: str) -> DataFrame:
        return d.zone_members.filter(F.col("role") == role).select("corridor_id", F.col("edge").alias(edge), F.col("zone_id").alias(name))

    return (d.assignment.join(ends, ["corridor_id", "route_idx"])
            .join(zones("origin", "first", "from_zone"), ["corridor_id", "first"], "left")
            .join(zones("destination", "last", "to_zone"), ["corridor_id", "last"], "left"))


def zone_od_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trips from zone to zone per grid cell, from an existing demand file.

    Zones overlap, so a vehicle counts once in every pair that its first and last
    edges fit; ``cell_trips`` has each vehicle of the cell once. One origin-destination
    document per corridor goes to ``documents`` below ``out_dir``, by default a new
    folder of this job under the checkpoint folder.
    """
    out_dir = out_dir or output_folder(spark, "zone_od_matrix")
    d = DemandInputs(spark, data_dir)
    cell = ["corridor_id", "begin", "end"]
    trips = (_zone_pairs(d).filter("from_zone is not null and to_zone is not null")
             .groupBy(*cell, "from_zone", "to_zone").agg(F.sum("n").alias("trips")))
    all_trips = d.assignment.groupBy("corridor_id", "begin").agg(F.sum("n").alias("cell_trips"))
    out = stored_rows(trips.join(all_trips, ["corridor_id", "begin"]).select(*cell, "from_zone", "to_zone", "trips", "cell_trips"),
                      f"{out_dir}/rows")
    write_od_documents(out, f"{out_dir}/documents")
    return out


def zone_od_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of the demand file that fit no pair of zones, per cell and route."""
    return (_zone_pairs(DemandInputs(spark, data_dir)).groupBy("corridor_id", "begin", "route_idx", "n")
            .agg(F.count_if(F.col("from_zone").isNotNull() & F.col("to_zone").isNotNull()).alias("pairs"))
            .filter("pairs = 0").drop("pairs"))
