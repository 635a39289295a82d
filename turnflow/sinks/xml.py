"""Ordered XML documents, one per document key (scenario or corridor).

Elements are rendered on the executors with ``to_xml`` (which escapes
attribute text). The rows are shuffled once, on the document key; header, root
element and footer are added next to the first and the last of them, and each
document is written in order by one task into its own folder. Documents too
large for that can be written as ordered parts by many tasks. Nothing is
collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnflow.functions import uniform_draw

HEADER = '<?xml version="1.0" encoding="UTF-8"?>'


def num(col, decimals: int = 2) -> Column:
    """A number printed with a fixed number of decimals."""
    return F.format_string(f"%.{decimals}f", F.col(col) if isinstance(col, str) else col)


def element(tag: str, attrs: dict) -> Column:
    """One empty element ``<tag a="..."/>``; null attributes are left out."""
    return F.to_xml(F.struct(*[v.alias(f"_{k}") for k, v in attrs.items()]), {"rowTag": tag})


def document_lines(body: DataFrame, doc: str, root: str, order: list[str]) -> DataFrame:
    """Add header and root rows around body rows ``(doc, *order, line)``, in one pass over them.

    All rows of a document are in one partition afterwards.
    """
    place = Window.partitionBy(doc).orderBy(*order)
    nowhere = [F.lit(None).cast(body.schema[c].dataType).alias(c) for c in order]

    def row(section: int, keys: list[Column], line: Column) -> Column:
        return F.struct(F.lit(section).alias("_section"), *keys, line.alias("line"))

    rows = F.array(
        F.when(F.lag(F.lit(1)).over(place).isNull(), row(0, nowhere, F.lit(f"{HEADER}\n<{root}>"))),
        row(1, [F.col(c) for c in order], F.col("line")),
        F.when(F.lead(F.lit(1)).over(place).isNull(), row(2, nowhere, F.lit(f"</{root}>"))))
    return body.select(doc, rows.alias("rows")).select(doc, F.inline(F.filter("rows", lambda r: r.isNotNull())))


def write_documents(lines: DataFrame, doc: str, order: list[str], path: str, compression: str = "none") -> None:
    """Write each document's ``document_lines`` in order as one text file under ``path/doc=<key>/``.

    ``path`` must not exist yet: documents are never written over other files. With
    the ``compression`` ``gzip`` they become ``.txt.gz`` files.
    """
    (lines.sortWithinPartitions(doc, "_section", *order)
     .select(doc, "line")
     .write.mode("errorifexists").partitionBy(doc).text(path, compression=compression))


def write_document_parts(body: DataFrame, doc: str, root: str, order: list[str], path: str, seconds: float) -> None:
    """Write each document as ordered parts, so that many tasks share a large one.

    ``path/doc=<key>/part=<name>/`` holds one file for every ``seconds`` of the first
    ``order`` column, a time; one for all before time 0; and one each for header and
    footer. The files, read by name of their part, are the document.
    """
    keys, first = body.select(doc).distinct(), order[0]
    nowhere = [F.lit(None).cast(body.schema[c].dataType).alias(c) for c in order]
    nth = F.greatest(F.floor(F.col(first) / seconds), F.lit(-1)) + 1
    parts = (body.select(doc, F.format_string("1-%010d", nth).alias("part"), *order, "line")
             .unionByName(keys.select(doc, F.lit("0").alias("part"), *nowhere, F.lit(f"{HEADER}\n<{root}>").alias("line")))
             .unionByName(keys.select(doc, F.lit("2").alias("part"), *nowhere, F.lit(f"</{root}>").alias("line"))))
    (parts.repartition(doc, "part").sortWithinPartitions(doc, "part", *order)
     .select(doc, "part", "line")
     .write.mode("errorifexists").partitionBy(doc, "part").text(path))


def interval_document_lines(intervals: DataFrame, doc: str, interval_id: Column | None = None) -> DataFrame:
    """Turn-count interval documents: ``<interval id begin end>`` holding one
    ``edgeRelation`` per movement (zeros included), intervals ascending.

    ``interval_id`` makes an interval's id from an aggregate of its rows, once for all
    of them; by default they carry it."""
    rel = F.struct(F.col("from_edge").alias("_from"), F.col("to_edge").alias("_to"),
                   F.col("vehicle_count").alias("_count"))
    grouped = (intervals.groupBy(doc, "begin", "end")
               .agg((F.min("interval_id") if interval_id is None else interval_id).alias("interval_id"),
                    F.sort_array(F.collect_list(rel)).alias("edgeRelation")))
    xml = F.to_xml(F.struct(F.col("interval_id").alias("_id"), F.col("begin").alias("_begin"),
                            F.col("end").alias("_end"), "edgeRelation"), {"rowTag": "interval"})
    return document_lines(grouped.select(doc, "begin", xml.alias("line")), doc, "data", ["begin"])


def write_interval_documents(intervals: DataFrame, path: str, doc: str | None = None, interval_id: Column | None = None) -> None:
    """Write the 15-minute conversion as one interval document per scenario.

    Many scenarios (``doc`` names their column) are compressed, as their text takes ten
    times the room of the rows. They are dealt out before the text is made of them.
    """
    if doc is None:
        lines = interval_document_lines(intervals.withColumn("scenario", F.lit("scenario")), "scenario", interval_id)
        write_documents(lines, "scenario", ["begin"], path)
    else:
        write_documents(interval_document_lines(intervals.repartition(doc), doc, interval_id), doc, ["begin"], path, "gzip")


def _written_routes(routes: DataFrame, doc: str, seed: int = 42) -> DataFrame:
    """Each route's edges as text and one of its stop lists, picked at random (null without any)."""
    n = F.size("stop_lists")
    nth = F.floor(uniform_draw(seed, "corridor_id", F.lit("stops"), "route_idx") * n) + 1
    stops = F.transform(F.when(n > 0, F.element_at("stop_lists", nth.cast("int"))), lambda s: F.struct(
        s["lane"].alias("_lane"), s["duration"].alias("_duration"), s["until"].alias("_until")))
    return routes.select(F.col("corridor_id").alias(doc), "route_idx", F.array_join("edges", " ").alias("e"),
                         stops.alias("stop"))


def _route_lines(used: DataFrame, doc: str, prefix: str) -> DataFrame:
    """Definitions of the ``used`` routes, at the head of their document."""
    rid = F.concat(F.lit(prefix), F.col("route_idx").cast("string"))
    line = F.to_xml(F.struct(rid.alias("_id"), F.col("e").alias("_edges"), "stop"), {"rowTag": "route"})
    return used.select(doc, F.lit(-1.0).alias("begin"), F.col("route_idx").cast("double").alias("k"), line.alias("line"))


def _distribution_lines(used: DataFrame, doc: str, prefix: str) -> DataFrame:
    """One route distribution per interval, ahead of its vehicles or flow; ``n`` weighs the routes."""
    member = F.struct(F.concat(F.lit(prefix), F.col("route_idx").cast("string")).alias("_id"), F.col("e").alias("_edges"),
                      F.col("n").cast("string").alias("_probability"), "stop")
    routes = F.array_sort(F.collect_list(F.struct("route_idx", member.alias("m"))))
    return (used.groupBy(doc, "begin").agg(routes.alias("ms"))
            .select(doc, "begin", F.lit(-1.0).alias("k"),
                    F.to_xml(F.struct(_distribution_id(prefix).alias("_id"), F.transform("ms", lambda x: x["m"]).alias("route")),
                             {"rowTag": "routeDistribution"}).alias("line")))


def _distribution_id(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.col("begin").cast("long").cast("string"))


def _route_of(mode: str, walks: bool, ref: Column | None) -> Column:
    """How a vehicle, person or flow names its route: by its edges (``inline``), or else by an id."""
    if mode == "inline":
        return F.struct(F.col("e").alias("_edges")).alias("walk") if walks else \
            F.struct(F.col("e").alias("_edges"), "stop").alias("route")
    return F.struct(ref.alias("_route")).alias("walk") if walks else ref.alias("_route")


def trip_elements(trips: DataFrame, routes: DataFrame, doc: str = "corridor_id", prefix: str = "",
                  element_name: str = "vehicle", route_mode: str | None = None, attrs: dict | None = None) -> DataFrame:
    """The elements of demand documents, vehicles (or persons) by interval and departure.

    ``route_mode`` says how a vehicle names its route: ``ids`` writes the used
    routes' definitions first (by index) and refers to them, ``inline`` nests
    the edge list in each vehicle, and ``distribution`` writes one route
    distribution per interval, weighted by its trips, before that interval's
    vehicles and refers to it. Vehicles use ``ids`` by default. Persons
    (``element_name`` ``person``) name theirs in a nested ``walk``, by default
    ``inline``. ``attrs`` are extra attributes written on every vehicle as given
    (for example a vehicle type). Routes hold one of their stop lists.
    """
    walks = element_name == "person"
    mode = route_mode or ("inline" if walks else "ids")
    if mode not in ("ids", "inline", "distribution"):
        raise ValueError(f"unknown route mode {route_mode!r}")
    edges, by_route = _written_routes(routes, doc), [doc, "route_idx"]
    defs, ref, rows = None, None, trips
    if mode == "inline":
        rows = trips.join(edges, by_route)
    elif mode == "ids":
        defs = _route_lines(trips.select(*by_route).distinct().hint("merge").join(edges, by_route), doc, prefix)
        ref = F.concat(F.lit(prefix), F.col("route_idx").cast("string"))
    else:
        used = trips.groupBy(doc, "begin", "route_idx").agg(F.count(F.lit(1)).alias("n"))
        defs = _distribution_lines(used.join(edges, by_route), doc, prefix)
        ref = _distribution_id(prefix)
    line = F.to_xml(F.struct(F.col("trip_id").alias("_id"), num("depart").alias("_depart"), _route_of(mode, walks, ref),
                             *[F.lit(str(v)).alias(f"_{k}") for k, v in (attrs or {}).items()]), {"rowTag": element_name})
    made = rows.select(doc, "begin", F.col("depart").alias("k"), line.alias("line"))
    return made if defs is None else defs.unionByName(made)


def trip_document_lines(trips: DataFrame, routes: DataFrame, doc: str = "corridor_id", **how) -> DataFrame:
    """Demand documents: their ``trip_elements`` between header and footer."""
    return document_lines(trip_elements(trips, routes, doc, **how), doc, "routes", ["begin", "k"])


def write_trip_documents(trips: DataFrame, routes: DataFrame, path: str, doc: str = "corridor_id",
                         part_seconds: float | None = None, **how) -> None:
    """Write demand documents, one file each, or with ``part_seconds`` a file for each stretch of that length."""
    if part_seconds is None:
        write_documents(trip_document_lines(trips, routes, doc, **how), doc, ["begin", "k"], path)
    else:
        write_document_parts(trip_elements(trips, routes, doc, **how), doc, "routes", ["begin", "k"], path, part_seconds)


def flow_document_lines(flows: DataFrame, routes: DataFrame, doc: str = "corridor_id",
                        prefix: str = "", element_name: str = "flow", assignment: DataFrame | None = None,
                        attrs: dict | None = None, inline: bool = False) -> DataFrame:
    """Flow documents: route definitions, then one ``flow`` (or ``personFlow``) per
    cell and route with its number, probability or Poisson period, ordered by
    begin and route. A ``personFlow`` names its route in a nested ``walk``.
    With ``inline`` each flow holds its route's edges instead of its id.

    With an ``assignment`` (vehicles ``n`` per cell and route) ``flows`` has one row
    per cell, which refers to the cell's route distribution instead. ``attrs`` are
    extra attributes written on every flow."""
    if inline and assignment is not None:
        raise ValueError("a flow refers to a route distribution by its id, not inline")
    edges, by_route, walks = _written_routes(routes, doc), [doc, "route_idx"], element_name == "personFlow"
    defs, ref = None, None
    if inline:
        flows = flows.join(edges, by_route)
    elif assignment is None:
        defs = _route_lines(flows.select(*by_route).distinct().hint("merge").join(edges, by_route), doc, prefix)
        ref = F.concat(F.lit(prefix), F.col("route_idx").cast("string"))
    else:
        defs = _distribution_lines(assignment.filter("n > 0").join(edges, by_route), doc, prefix)
        ref = _distribution_id(prefix)
    attrs = {"id": F.col("flow_id"), "begin": num("flow_begin"), "end": num("end"),
             "number": F.col("number").cast("string"), "probability": num("probability", 4), "period": F.col("period"),
             **{k: F.lit(str(v)) for k, v in (attrs or {}).items()}}
    line = F.to_xml(F.struct(*[v.alias(f"_{k}") for k, v in attrs.items()],
                             _route_of("inline" if inline else "ids", walks, ref)), {"rowTag": element_name})
    made = flows.select(doc, F.col("flow_begin").alias("begin"), F.col("route_idx").cast("double").alias("k"), line.alias("line"))
    return document_lines(made if defs is None else defs.unionByName(made), doc, "routes", ["begin", "k"])


def write_flow_documents(flows: DataFrame, routes: DataFrame, path: str, doc: str = "corridor_id") -> None:
    write_documents(flow_document_lines(flows, routes, doc), doc, ["begin", "k"], path)


def mismatch_document_lines(rows: DataFrame, doc: str = "corridor_id", decimals: int = 2) -> DataFrame:
    """Mismatch documents: per interval, measured value and deficit of each location
    (ratios also give their siblings' total), numbers with fixed decimals."""
    loc = F.struct(F.col("from_edge").alias("_id"), F.col("from_edge").alias("_from"),
                   F.col("to_edge").alias("_to"), num("measured", decimals).alias("_measured"),
                   num("deficit", decimals).alias("_deficit"),
                   F.col("sibling_total").cast("string").alias("_totalAssigned"),
                   F.col("element").alias("element"))
    grouped = (rows.groupBy(doc, "begin", "end")
               .agg(F.array_sort(F.collect_list(loc)).alias("locs")))
    edges = F.transform(F.filter("locs", lambda x: x["element"] == "edge"),
                        lambda x: F.struct(x["_id"].alias("_id"), x["_measured"].alias("_measuredCount"),
                                           x["_deficit"].alias("_deficit")))
    rels = F.transform(F.filter("locs", lambda x: x["element"] == "edgeRelation"),
                       lambda x: F.struct(x["_from"].alias("_from"), x["_to"].alias("_to"),
                                          F.when(x["_totalAssigned"].isNull(), x["_measured"]).alias("_measuredCount"),
                                          F.when(x["_totalAssigned"].isNotNull(), x["_measured"]).alias("_measuredProbability"),
                                          x["_deficit"].alias("_deficit"),
                                          x["_totalAssigned"].alias("_totalAssignedFromCount")))
    xml = F.to_xml(F.struct(num("begin").alias("_begin"), num("end").alias("_end"),
                            edges.alias("edge"), rels.alias("edgeRelation")), {"rowTag": "interval"})
    return document_lines(grouped.select(doc, "begin", xml.alias("line")), doc, "data", ["begin"])


def write_mismatch_documents(rows: DataFrame, path: str, doc: str = "corridor_id") -> None:
    write_documents(mismatch_document_lines(rows, doc), doc, ["begin"], path)


def write_od_documents(trips: DataFrame, path: str, doc: str = "corridor_id") -> None:
    """Origin-destination documents: per interval, the trips between each pair of zones."""
    pair = F.struct(F.col("from_zone").alias("_from"), F.col("to_zone").alias("_to"), F.col("trips").alias("_count"))
    grouped = trips.groupBy(doc, "begin", "end").agg(F.array_sort(F.collect_list(pair)).alias("tazRelation"))
    line = F.to_xml(F.struct(num("begin").alias("_begin"), num("end").alias("_end"), "tazRelation"), {"rowTag": "interval"})
    write_documents(document_lines(grouped.select(doc, "begin", line.alias("line")), doc, "data", ["begin"]), doc, ["begin"], path)
