"""Route jobs: the catalog, matching of routes to measured locations, eligibility."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.session import ship_package
from turnflow.operators import observations as ob
from turnflow.operators import routes as rt
from turnflow.sources.tables import read_table

CATALOG_COLS = ["corridor_id", "route_idx", "route_id", "edges", "weight", "occurrences", "n_edges"]


class CorridorInputs:
    """The shared inputs of the route jobs, built once from one input folder.

    Observations, the grid, rebinned targets, the route catalog, zone
    memberships and the route-location incidence are each used by several
    branches of a job's plan. They are persisted (memory, spilling to disk),
    so every branch reads them instead of re-deriving them from the files;
    Spark's cache manager shares the entries between jobs over the same
    input, and lost blocks are recomputed from lineage. ``width`` sets the
    length of the grid's cells in seconds, by default the shortest interval;
    ``begin`` and ``end`` set where the grid begins and ends. With ``extra_od``
    origin-destination counts are further targets and don't narrow the routes.
    """

    def __init__(self, spark: SparkSession, data_dir: str, width: float | None = None,
                 begin: float | None = None, end: float | None = None, extra_od: bool = False):
        self.spark, self.data_dir, self.extra_od = spark, data_dir, extra_od
        ship_package(spark)
        keep = StorageLevel.MEMORY_AND_DISK
        iv = read_table(spark, data_dir, "count_intervals")
        self.intervals = iv
        self.observations = ob.all_observations(iv).persist(keep)
        self.spec = ob.grid_spec(iv, width, begin, end).persist(keep)
        self.grid = ob.interval_grid(iv, width, begin, end).persist(keep)
        self.targets = ob.rebin(self.observations, self.spec).persist(keep)
        self.routes = rt.route_catalog(read_table(spark, data_dir, "route_candidates")).persist(keep)
        self.zone_members = ob.zone_edges(read_table(spark, data_dir, "zones")).persist(keep)
        self._inc = None

    @property
    def incidence(self) -> DataFrame:
        if self._inc is None:
            # Matched in several joins; together again, the matches take few tasks wherever they are read.
            self._inc = (rt.incidence(self.routes, self.observations, self.zone_members)
                         .repartition(*rt.LOCATION).persist(StorageLevel.MEMORY_AND_DISK))
        return self._inc

    def open_routes(self, targets: DataFrame) -> DataFrame:
        """Routes that may be used in each cell to reach its ``targets``."""
        eligible = rt.eligible_routes(targets, self.incidence, 1)
        return eligible if self.extra_od else rt.restrict_to_od(eligible, targets, self.incidence, self.observations)


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate routes merged by identical edge list and numbered per corridor."""
    return rt.route_catalog(read_table(spark, data_dir, "route_candidates")).select(*CATALOG_COLS)


def route_turn_matches(spark: SparkSession, data_dir: str, max_gap: int = 0) -> DataFrame:
    """Routes passing each turn, ratio and edge location, by ordered matching with a gap."""
    c = CorridorInputs(spark, data_dir)
    return rt.match_paths(c.routes, rt.distinct_locations(c.observations, rt.PATH_KINDS), max_gap)


def route_endpoint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes starting, ending, or starting and ending at each depart, arrival and edge OD location."""
    c = CorridorInputs(spark, data_dir)
    return rt.match_endpoints(c.routes, rt.distinct_locations(c.observations, rt.ENDPOINT_KINDS))


def route_zone_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes serving each zone-to-zone OD location."""
    c = CorridorInputs(spark, data_dir)
    return (rt.match_zones(c.routes, rt.distinct_locations(c.observations, ("zone_od",)), c.zone_members)
            .select("corridor_id", "path", "route_idx"))


def route_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of measured locations each candidate route passes."""
    c = CorridorInputs(spark, data_dir)
    return rt.route_usage(c.routes, c.incidence)


def eligible_routes(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Per grid cell, routes passing enough measured locations and no closed (zero) one."""
    c = CorridorInputs(spark, data_dir)
    return rt.eligible_routes(c.targets, c.incidence, min_count)


def od_restricted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible routes narrowed to those serving an OD location of the same cell."""
    c = CorridorInputs(spark, data_dir)
    return c.open_routes(c.targets).select("corridor_id", "begin", "route_idx")


def background_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell, routes passing no measured location: the top-up pool."""
    c = CorridorInputs(spark, data_dir)
    return rt.background_routes(c.grid, c.routes, c.targets, c.incidence)


def unserved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured locations with positive counts that no candidate route can serve."""
    c = CorridorInputs(spark, data_dir)
    return rt.unserved_locations(c.observations, c.incidence)


def route_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributions of route length and of locations passed over distinct routes."""
    c = CorridorInputs(spark, data_dir)
    return (rt.route_histograms(c.routes, rt.route_usage(c.routes, c.incidence), F.col("weight"))
            .withColumnRenamed("total", "weight"))
