"""Route catalog and route-location matching.

Matching never compares every route with every location. Each matcher is an
equi-join on edges (the location's first two, a route's first or last, or
those of a zone); only longer paths are then checked further with array
expressions. Locations are
matched once per corridor, not once per interval.

Routes, locations and their matches grow with the input, and by how much an
exploded list grows is not known before. Their joins are therefore told to
merge, so that no table of them is collected and sent to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnflow.functions import edge_list

PATH_KINDS = ("turn", "ratio", "edge")
ENDPOINT_KINDS = ("depart", "arrival", "od")
LOCATION = ["corridor_id", "kind", "path"]


def route_catalog(candidates: DataFrame) -> DataFrame:
    """Merge candidate routes with identical edge lists per corridor.

    weight sums the probabilities (null counts 1, values <= 0 count 0),
    occurrences counts the rows, route_id is the non-null id of the last row
    in file order, and route_idx numbers the corridor's routes from 0 in
    element-by-element order of their edges. ``stop_lists`` keeps the
    non-empty stop lists the merged rows carried.
    """
    rows = (candidates.withColumn("edges", edge_list("edges"))
            .filter(F.coalesce(F.size("edges"), F.lit(0)) > 0))
    w = (F.when(F.col("probability").isNull(), F.lit(1.0))
         .when(F.col("probability") <= 0, F.lit(0.0)).otherwise(F.col("probability")))
    order = F.when(F.col("route_id").isNotNull(), F.struct("route_file", "line_no"))
    stops = F.when(F.coalesce(F.size("stops"), F.lit(0)) > 0, F.col("stops"))
    merged = (rows.groupBy("corridor_id", "edges")
              .agg(F.sum(w).alias("weight"), F.count(F.lit(1)).alias("occurrences"),
                   F.max_by("route_id", order).alias("route_id"),
                   F.sort_array(F.collect_list(stops)).alias("stop_lists")))
    idx = F.row_number().over(Window.partitionBy("corridor_id").orderBy("edges")) - 1
    return merged.select("corridor_id", idx.cast("int").alias("route_idx"), "route_id", "edges",
                         "weight", "occurrences", F.size("edges").alias("n_edges"), "stop_lists")


def distinct_locations(observations: DataFrame, kinds) -> DataFrame:
    return observations.filter(F.col("kind").isin(*kinds)).select(*LOCATION).distinct()


def match_paths(routes: DataFrame, locations: DataFrame, max_gap: int = 0) -> DataFrame:
    """Ordered-subsequence join of routes and edge paths.

    A route passes a path when the path's first edge occurs in it and, from the
    first occurrence i, every next path edge has a first occurrence j with
    i <= j <= i + max_gap + 1 (then i = j); there is no backtracking, so
    (b, b) is passed by a single b. Routes are indexed by each distinct edge
    together with the edges that may follow it, so paths join on their first
    two edges at once; only longer ones are then checked further.
    """
    span = max_gap + 2
    first = (routes.select("corridor_id", "route_idx", "edges", F.explode(F.array_distinct("edges")).alias("edge"))
             .withColumn("at", F.array_position("edges", F.col("edge"))))
    near = F.slice(F.col("edges"), F.col("at").cast("int"), span)
    pairs = (first.withColumn("next_edge", F.explode(F.array_distinct(near)))
             .withColumn("at", F.col("at") + F.array_position(near, F.col("next_edge")) - 1))

    def step(at, edge):
        k = F.array_position(F.slice(F.col("edges"), at.cast("int"), span), edge)
        return F.when(at <= 0, at).when(k == 0, F.lit(-1).cast("long")).otherwise(at + k - 1)

    paths = locations.select(*LOCATION, F.get("path", F.lit(0)).alias("edge"), F.get("path", F.lit(1)).alias("next_edge")).hint("merge")
    single = paths.filter(F.size("path") == 1).join(first, ["corridor_id", "edge"])
    longer = paths.filter(F.size("path") > 1).join(pairs, ["corridor_id", "edge", "next_edge"])
    rest = F.slice("path", 3, F.greatest(F.size("path") - 2, F.lit(0)))
    columns = [*LOCATION, "route_idx"]
    return single.select(columns).unionByName(longer.filter(F.aggregate(rest, F.col("at"), step) > 0).select(columns))


def match_endpoints(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Depart counts match a route's first edge, arrival counts its last, and edge
    OD counts both; inner edges do not matter."""
    r = routes.select("corridor_id", "route_idx", F.element_at("edges", 1).alias("first"),
                      F.element_at("edges", -1).alias("last")).hint("merge")
    dep = (locations.filter(F.col("kind") == "depart").withColumn("first", F.col("path")[0])
           .join(r.drop("last"), ["corridor_id", "first"]))
    arr = (locations.filter(F.col("kind") == "arrival").withColumn("last", F.col("path")[0])
           .join(r.drop("first"), ["corridor_id", "last"]))
    od = (locations.filter(F.col("kind") == "od")
          .withColumn("first", F.col("path")[0]).withColumn("last", F.col("path")[1])
          .join(r, ["corridor_id", "first", "last"]))
    cols = [*LOCATION, "route_idx"]
    return dep.select(*cols).unionByName(arr.select(*cols)).unionByName(od.select(*cols))


def match_zones(routes: DataFrame, locations: DataFrame, zone_members: DataFrame) -> DataFrame:
    """Zone OD [z1, z2] is served by a route whose first edge is an origin of z1 and
    whose last edge is a destination of z2 (zones looked up in any corridor)."""
    r = routes.select("corridor_id", "route_idx", F.element_at("edges", 1).alias("first"),
                      F.element_at("edges", -1).alias("last")).hint("merge")
    zone_members = zone_members.hint("merge")
    origins = zone_members.filter(F.col("role") == "origin").select(
        F.col("zone_id").alias("z1"), F.col("edge").alias("first"))
    dests = zone_members.filter(F.col("role") == "destination").select(
        F.col("zone_id").alias("z2"), F.col("edge").alias("last"))
    loc = (locations.filter(F.col("kind") == "zone_od")
           .withColumn("z1", F.col("path")[0]).withColumn("z2", F.col("path")[1]))
    return (loc.join(origins, "z1").join(r, ["corridor_id", "first"]).join(dests, ["z2", "last"])
            .select(*LOCATION, "route_idx"))


def incidence(routes: DataFrame, observations: DataFrame, zone_members: DataFrame,
              max_gap: int = 0) -> DataFrame:
    """Every (corridor_id, kind, path, route_idx) such that the route passes the location."""
    t = match_paths(routes, distinct_locations(observations, PATH_KINDS), max_gap)
    e = match_endpoints(routes, distinct_locations(observations, ENDPOINT_KINDS))
    z = match_zones(routes, distinct_locations(observations, ("zone_od",)), zone_members)
    return t.unionByName(e).unionByName(z)


def route_usage(routes: DataFrame, inc: DataFrame) -> DataFrame:
    """How many distinct measured locations each route passes (0 when none)."""
    n = inc.groupBy("corridor_id", "route_idx").agg(F.count(F.lit(1)).alias("n_locations")).hint("merge")
    return (routes.select("corridor_id", "route_idx").join(n, ["corridor_id", "route_idx"], "left")
            .select("corridor_id", "route_idx",
                    F.coalesce("n_locations", F.lit(0).cast("long")).alias("n_locations")))


def route_histograms(routes: DataFrame, usage: DataFrame, amount: Column) -> DataFrame:
    """How many ``routes`` have each number of edges and of measured locations, and the
    ``total`` of their ``amount``: corridor_id, measure, value, routes, total."""
    measures = F.create_map(F.lit("edges"), F.col("n_edges").cast("long"), F.lit("locations"), F.col("n_locations"))
    return (routes.join(usage.hint("merge"), ["corridor_id", "route_idx"])
            .select("corridor_id", amount.alias("amount"), F.explode(measures).alias("measure", "value"))
            .groupBy("corridor_id", "measure", "value")
            .agg(F.count(F.lit(1)).alias("routes"), F.sum("amount").alias("total")))


def cell_passes(targets: DataFrame, inc: DataFrame) -> DataFrame:
    """(cell, location, route) triples: the routes passing each location present in a cell."""
    return targets.join(inc.hint("merge"), LOCATION)


def location_bits(inc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbers of each corridor's passed locations (``bit``, from 0), and for each route
    the ``bits`` of the locations that it passes, 64 to a number."""
    order = Window.partitionBy("corridor_id").orderBy("kind", "path")
    numbers = inc.select(*LOCATION).distinct().withColumn("bit", F.row_number().over(order) - 1).hint("merge")
    bits = (inc.join(numbers, LOCATION).groupBy("corridor_id", "route_idx")
            .agg(F.collect_list("bit").alias("passed"))
            .withColumn("n_words", F.expr("max(array_max(passed)) over (partition by corridor_id) div 64 + 1"))
            .select("corridor_id", "route_idx", _bits("passed").alias("bits")))
    return numbers, bits.hint("merge")


def _bits(numbers: str) -> Column:
    return F.expr(f"""transform(sequence(0, int(n_words) - 1), w -> aggregate(filter({numbers}, b -> b div 64 = w), 0L,
                                (word, b) -> word | shiftleft(1L, b % 64)))""")


def eligible_routes(targets: DataFrame, inc: DataFrame, min_count: int = 1) -> DataFrame:
    """Per cell, routes passing at least ``min_count`` of the cell's locations and
    none whose value there is <= 0 (a zero count means the road is closed).

    A cell's locations become two bitmaps, those it has and those that are closed.
    Both are compared with the bitmaps of the corridor's routes, so a cell is one
    row and not one for each location and route.
    """
    numbers, bits = location_bits(inc)
    routes = bits.groupBy("corridor_id").agg(F.collect_list(F.struct("route_idx", "bits")).alias("routes"),
                                             F.max(F.size("bits")).alias("n_words"))
    cells = (targets.join(numbers, LOCATION).groupBy("corridor_id", "begin")
             .agg(F.collect_list("bit").alias("has"), F.collect_list(F.when(F.col("value") <= 0, F.col("bit"))).alias("shut"))
             .join(routes, "corridor_id")
             .select("corridor_id", "begin", "routes", _bits("has").alias("has"), _bits("shut").alias("shut")))
    common = "aggregate(zip_with(r.bits, {}, (a, b) -> bit_count(a & b)), 0L, (n, k) -> n + k)"
    passed = F.expr(f"""filter(transform(filter(routes, r -> {common.format('shut')} = 0),
                                         r -> struct(r.route_idx as route_idx, {common.format('has')} as n_passed)),
                               r -> r.n_passed >= {max(int(min_count), 1)})""")
    return cells.select("corridor_id", "begin", F.inline(passed))


def restrict_to_od(eligible: DataFrame, targets: DataFrame, inc: DataFrame,
                   observations: DataFrame) -> DataFrame:
    """With OD input, keep per cell only eligible routes serving an OD location of
    that cell; corridors without OD observations keep all eligible routes."""
    od_kinds = ("od", "zone_od")
    serving = (cell_passes(targets.filter(F.col("kind").isin(*od_kinds)), inc)
               .select("corridor_id", "begin", "route_idx").distinct().hint("merge"))
    od_corridors = observations.filter(F.col("kind").isin(*od_kinds)).select("corridor_id").distinct()
    with_od = eligible.join(serving, ["corridor_id", "begin", "route_idx"], "left_semi")
    without = eligible.join(od_corridors, "corridor_id", "left_anti")
    return with_od.unionByName(without)


def background_routes(grid: DataFrame, routes: DataFrame, targets: DataFrame, inc: DataFrame) -> DataFrame:
    """Per cell, the corridor's routes that pass none of the cell's locations."""
    passing = cell_passes(targets, inc).select("corridor_id", "begin", "route_idx").distinct().hint("merge")
    return (grid.select("corridor_id", "begin")
            .join(routes.select("corridor_id", "route_idx", "weight").hint("merge"), "corridor_id")
            .join(passing, ["corridor_id", "begin", "route_idx"], "left_anti"))


def unserved_locations(observations: DataFrame, inc: DataFrame) -> DataFrame:
    """Non-ratio locations with a positive whole-range count that no route passes."""
    measured = (observations.filter(F.col("kind") != "ratio")
                .groupBy(*LOCATION).agg(F.sum(F.floor("value")).cast("long").alias("measured"))
                .filter(F.col("measured") > 0))
    return measured.join(inc.select(*LOCATION).distinct(), LOCATION, "left_anti")
