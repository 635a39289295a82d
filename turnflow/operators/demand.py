"""Demand operators: assignments (vehicles per cell and route) to trips, flows,
route distributions and stop lists.

Randomness comes from :func:`turnflow.functions.uniform_draw`, keyed by the
cell, route and vehicle number, so results do not depend on partitioning or
task retries: a lost executor recomputes exactly the same trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnflow.functions import demand_id, edge_list, to_seconds, uniform_draw

CELL = ["corridor_id", "begin"]
DEFAULT_SEED = 42


def single_cell_corridors(grid: DataFrame) -> DataFrame:
    """corridor_id and whether the corridor's grid has exactly one cell: one short row for
    each corridor, sent to the vehicles and routes that it is joined to, which are many more."""
    return grid.groupBy("corridor_id").agg((F.count(F.lit(1)) == 1).alias("single_cell")).hint("broadcast")


def departure_routes(departures: DataFrame, candidates: DataFrame) -> DataFrame:
    """Vehicle departures with their depart second and edge list.

    The edge list is the inline one, else that of the corridor's candidate row
    with the departure's route id (the last such row in file order).
    """
    by_id = (candidates.filter(F.col("route_id").isNotNull())
             .groupBy("corridor_id", "route_id")
             .agg(F.max_by("edges", F.struct("route_file", "line_no")).alias("ref_edges")))
    return (departures.filter(F.col("element") == "vehicle")
            .join(by_id, ["corridor_id", "route_id"], "left")
            .select("trip_id", "corridor_id", "route_id", to_seconds("depart").alias("depart"),
                    edge_list(F.coalesce("edges", "ref_edges")).alias("edges")))


def place_in_grid(rows: DataFrame, spec: DataFrame, col: str = "depart") -> DataFrame:
    """Attach the grid cell [begin, end) holding ``col``; rows outside the grid get null."""
    k = F.floor((F.col(col) - F.col("grid_begin")) / F.col("step"))
    inside = (k >= 0) & (k < F.col("n_cells"))
    return (rows.join(spec.select("corridor_id", "grid_begin", "step", "n_cells"), "corridor_id", "left")
            .withColumn("begin", F.when(inside, F.col("grid_begin") + k * F.col("step")))
            .withColumn("end", F.when(inside, F.col("grid_begin") + (k + 1) * F.col("step")))
            .drop("grid_begin", "step", "n_cells"))


def assignment_from_departures(dep_routes: DataFrame, spec: DataFrame,
                               routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count an existing demand file per grid cell and catalog route.

    Returns (assignment, rejects): departures outside the grid or on a route
    missing from the catalog are reported, not assigned.
    """
    placed = place_in_grid(dep_routes, spec)
    r = routes.select("corridor_id", "edges", "route_idx")
    matched = placed.join(r, ["corridor_id", "edges"], "left")
    ok = F.col("begin").isNotNull() & F.col("route_idx").isNotNull()
    assignment = (matched.filter(ok).groupBy("corridor_id", "begin", "end", "route_idx")
                  .agg(F.count(F.lit(1)).alias("n")))
    rejects = (matched.filter(~ok)
               .select("corridor_id", "trip_id", "depart",
                       F.when(F.col("begin").isNull(), F.lit("outside grid"))
                        .otherwise(F.lit("unknown route")).alias("problem")))
    return assignment, rejects


def generate_trips(assignment: DataFrame, routes: DataFrame, grid: DataFrame, prefix: str = "",
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per vehicle, departing uniformly in its cell independently of its route,
    numbered per cell from 0 in departure order.

    What a trip needs of its route and corridor is joined before there is a row for
    each vehicle, so that the trips only move to be numbered."""
    j = F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))
    names = routes.select("corridor_id", "route_idx", "route_id").hint("merge")
    trips = (assignment.filter(F.col("n") > 0).select(*CELL, "end", "route_idx", "n")
             .join(single_cell_corridors(grid), "corridor_id")
             .join(names, ["corridor_id", "route_idx"], "left").withColumn("j", j)
             .withColumn("depart", F.col("begin") + (F.col("end") - F.col("begin"))
                         * uniform_draw(seed, "corridor_id", F.col("begin"), F.lit("depart"),
                                        "route_idx", "j")))
    seq = F.row_number().over(Window.partitionBy(*CELL).orderBy("depart", "route_idx", "j")) - 1
    return (trips.withColumn("seq", seq.cast("long"))
            .select("corridor_id", "begin", demand_id(prefix, "begin", "seq", "single_cell").alias("trip_id"),
                    "seq", "depart", "route_idx", "route_id"))


def generate_flows(assignment: DataFrame, grid: DataFrame, style: str = "probability",
                   prefix: str = "", seed: int = DEFAULT_SEED) -> DataFrame:
    """One flow per cell and route with rate = n / duration, as a probability, a
    number (start delayed uniformly within one headway) or a Poisson period."""
    if style not in ("probability", "number", "poisson"):
        raise ValueError(f"unknown flow style {style!r}")
    rate = F.col("n") / (F.col("end") - F.col("begin"))
    k = F.row_number().over(Window.partitionBy(*CELL).orderBy("route_idx")) - 1
    df = (assignment.filter(F.col("n") > 0).withColumn("rate", rate).withColumn("k", k)
          .join(single_cell_corridors(grid), "corridor_id"))
    null_d, null_l, null_s = (F.lit(None).cast(t) for t in ("double", "long", "string"))
    if style == "probability":
        as_number = F.col("rate") > F.lit(1.00004)
        prob = F.when(as_number, null_d).otherwise(F.col("rate"))
        number = F.when(as_number, F.col("n")).otherwise(null_l)
        period, flow_begin = null_s, F.col("begin")
    elif style == "number":
        prob, number, period = null_d, F.col("n"), null_s
        u = uniform_draw(seed, "corridor_id", F.col("begin"), F.lit("flow"), "route_idx")
        flow_begin = F.col("begin") + u / F.col("rate")
    else:
        prob, number, flow_begin = null_d, null_l, F.col("begin")
        period = F.concat(F.lit("exp("), F.col("rate").cast("string"), F.lit(")"))
    return df.select("corridor_id", "begin", "end", "route_idx",
                     demand_id(prefix, "begin", "k", "single_cell").alias("flow_id"), "n", "rate",
                     prob.alias("probability"), number.alias("number"), period.alias("period"),
                     flow_begin.alias("flow_begin"))


def route_distributions(assignment: DataFrame, routes: DataFrame, prefix: str = "") -> DataFrame:
    """Each cell's assignment as one route distribution weighted by trip counts."""
    total = F.sum("n").over(Window.partitionBy(*CELL))
    return (assignment.filter(F.col("n") > 0)
            .join(routes.select("corridor_id", "route_idx", "route_id"), ["corridor_id", "route_idx"], "left")
            .withColumn("total", total)
            .select("corridor_id", "begin", "route_idx",
                    F.concat(F.lit(prefix), F.col("begin").cast("long").cast("string")).alias("distribution_id"),
                    "route_id", F.col("n").cast("double").alias("weight"), "total",
                    (F.col("total") / (F.col("end") - F.col("begin"))).alias("rate")))


def attach_stops(assignment: DataFrame, routes: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pick one of each written route's input stop lists uniformly (null when it has none)."""
    u = uniform_draw(seed, "corridor_id", F.col("begin"), F.lit("stops"), "route_idx")
    n = F.size("stop_lists")
    pick = F.when(n > 0, F.element_at("stop_lists", (F.floor(u * n) + 1).cast("int")))
    return (assignment.select("corridor_id", "begin", "route_idx")
            .join(routes.select("corridor_id", "route_idx", "stop_lists"), ["corridor_id", "route_idx"], "left")
            .select("corridor_id", "begin", "route_idx", pick.alias("stops")))
