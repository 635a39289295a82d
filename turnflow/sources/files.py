"""Readers for the original file formats, producing the same tables as the
Parquet inputs so that every job runs on either.

* count CSV (headered; timestamps with an offset, or UTC without one), with
  unreadable rows returned apart,
* the intersections JSON object keyed by site code,
* route, interval (turn, ratio, edge and OD counts), zone, demand and signal
  XML files, read with Spark's XML data source under explicit schemas.

File order and element order, which decide "last id wins" when routes are
merged, are the file name and the element's position in its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, MapType, StringType, StructField, StructType,
)

from turnflow import schemas
from turnflow.sources.route_documents import read_route_documents


def _s(*names, t=StringType()):
    return StructType([StructField(n, t, True) for n in names])


def _instant(text: str) -> Column:
    """Text to an instant, UTC where it has no offset; null if it is not a time.

    Offsets may lack their minutes or the colon.
    """
    ts = F.regexp_replace(F.trim(F.col(text)), r"(:\d\d(?:\.\d*)?)\s*([+-]\d\d)$", "$1$2:00")
    ts = F.regexp_replace(ts, r"(:\d\d(?:\.\d*)?)\s*([+-]\d\d)(\d\d)$", "$1$2:$3")
    ts = F.regexp_replace(ts, r"^(\d{4}-\d\d-\d\d)$", "$1 00:00:00")
    return F.when(ts.rlike(r"(Z|[+-]\d\d:\d\d)$"), ts).otherwise(F.concat(ts, F.lit("Z"))).try_cast("timestamp")


def read_counts_csv(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Headered count CSV: the readings, and the rows that are none, as text with a ``problem``.

    Columns are selected by name and extra ones are ignored. A row whose number of
    fields is wrong, whose time is missing or unreadable, or whose count or delivery
    time is unreadable goes to the second table; missing counts and delivery times
    are null.
    """
    columns = spark.read.option("header", True).option("inferSchema", False).csv(paths).schema
    # With pruning, a row is only checked for the columns in use.
    raw = (spark.read.option("header", True).option("columnPruning", False).option("columnNameOfCorruptRecord", "_whole_row")
           .schema(StructType([*columns, StructField("_whole_row", StringType())])).csv(paths))
    if "received_at" not in columns.names:
        raw = raw.withColumn("received_at", F.lit(None).cast("string"))
    unread = {"data_update_time": _instant("data_update_time"), "received_at": _instant("received_at"),
              "vehicle_count": F.trim("vehicle_count").try_cast("long")}
    problem = F.when(F.col("_whole_row").isNotNull(), F.lit("wrong number of fields"))
    for name, value in unread.items():
        given = F.lit(True) if name == "data_update_time" else F.trim(name) != ""
        problem = problem.when(given & value.isNull(), F.lit(f"unreadable {name}"))
    rows = raw.withColumn("problem", problem)
    fields = columns.names
    return (rows.filter("problem is null").select(*(unread.get(n, F.col(n)).alias(n) for n in schemas.TURN_COUNTS.names)),
            rows.filter("problem is not null").select(
                F.coalesce("_whole_row", F.concat_ws(",", *(F.coalesce(F.col(f"`{n}`"), F.lit("")) for n in fields))).alias("row"), "problem"))


INTERSECTIONS = StructType([StructField("signalized_intersections",
                                        MapType(StringType(), _s("name", "id")), True)])


def read_intersections_json(spark: SparkSession, path: str, corridor_id: str) -> DataFrame:
    """The keyed JSON object ``{"signalized_intersections": {code: {name, id}}}`` as site rows."""
    raw = spark.read.option("multiLine", True).schema(INTERSECTIONS).json(path)
    return (raw.select(F.explode("signalized_intersections").alias("code", "v"))
            .select("code", F.col("v.name").alias("name"), F.col("v.id").alias("id"),
                    F.lit(corridor_id).alias("corridor_id")))


def _xml(spark, paths, row_tag, schema):
    return (spark.read.format("xml").option("rowTag", row_tag).option("attributePrefix", "_")
            .schema(schema).load(paths))


def read_routes_xml(spark: SparkSession, paths, corridor_id: str, keep_stops: bool = True) -> DataFrame:
    """``route`` and ``walk`` elements (top level or nested) as route candidates;
    weight is the ``probability`` attribute, stops their ``stop`` children.

    ``line_no`` counts both kinds together, in document order. Stops keep their lane,
    duration and end; ``read_route_documents`` has all of their attributes.
    """
    stops = F.transform("stops", lambda x: F.struct(x["lane"].alias("lane"), x["duration"].cast("double").alias("duration"),
                                                    x["until"].cast("double").alias("until")))
    return read_route_documents(spark, paths).select(
        "route_file", F.col("position").alias("line_no"), "element", "route_id", "edges",
        F.col("probability").cast("double").alias("probability"), F.lit(corridor_id).alias("corridor_id"),
        (stops if keep_stops else F.lit(None).cast(ArrayType(schemas.STOP))).alias("stops"))


def read_intervals_xml(spark: SparkSession, paths, corridor_id: str, file_kind: str,
                       turn_attr: str = "count", ratio_attr: str = "probability", edge_attr: str = "entered",
                       depart_attr: str | None = None, arrival_attr: str | None = None,
                       od_attr: str = "count") -> DataFrame:
    """``interval`` elements of measurement files as count-interval rows.

    The measure attributes are chosen by the caller, as measurement files name
    them differently. Without a depart or arrival attribute that measure stays
    null; leave it out of the ``measures`` of ``edge_observations``.
    """
    rel_cols = ["_from", "_to", "_via"] + [f"_{a}" for a in sorted({turn_attr, ratio_attr, od_attr})]
    edge_cols = ["_id", f"_{edge_attr}"] + [f"_{a}" for a in (depart_attr, arrival_attr) if a]
    schema = StructType([
        StructField("_id", StringType()), StructField("_begin", StringType()), StructField("_end", StringType()),
        StructField("edgeRelation", ArrayType(_s(*dict.fromkeys(rel_cols)))),
        StructField("edge", ArrayType(_s(*dict.fromkeys(edge_cols)))),
        StructField("tazRelation", ArrayType(_s("_from", "_to", f"_{od_attr}"))),
    ])
    raw = _xml(spark, paths, "interval", schema)
    measure = {"turn": turn_attr, "ratio": ratio_attr, "od": od_attr}.get(file_kind, turn_attr)
    rel = F.transform("edgeRelation", lambda r: F.struct(
        r["_from"].alias("from_edge"), r["_to"].alias("to_edge"), r["_via"].alias("via"),
        (r[f"_{measure}"] if file_kind != "ratio" else F.lit(None).cast("string")).alias("count"),
        (r[f"_{ratio_attr}"] if file_kind == "ratio" else F.lit(None).cast("string")).alias("probability")))
    none = F.lit(None).cast("string")
    edg = F.transform("edge", lambda e: F.struct(
        e["_id"].alias("edge_id"), e[f"_{edge_attr}"].alias("entered"),
        (e[f"_{depart_attr}"] if depart_attr else none).alias("departed"),
        (e[f"_{arrival_attr}"] if arrival_attr else none).alias("arrived")))
    taz = F.transform("tazRelation", lambda z: F.struct(
        z["_from"].alias("from_zone"), z["_to"].alias("to_zone"), z[f"_{od_attr}"].alias("count")))
    return raw.select(F.input_file_name().alias("file_name"), F.lit(corridor_id).alias("corridor_id"),
                      F.lit(file_kind).alias("file_kind"), F.col("_id").alias("interval_id"),
                      F.col("_begin").alias("begin"), F.col("_end").alias("end"),
                      rel.alias("edge_relations"), edg.alias("edges"), taz.alias("taz_relations"))


def read_zones_xml(spark: SparkSession, paths, corridor_id: str) -> DataFrame:
    """``taz`` elements: ``edges`` plus ``tazSource`` and ``tazSink`` children."""
    schema = StructType([StructField("_id", StringType()), StructField("_edges", StringType()),
                         StructField("tazSource", ArrayType(_s("_id"))),
                         StructField("tazSink", ArrayType(_s("_id")))])
    raw = _xml(spark, paths, "taz", schema)
    return raw.select(F.col("_id").alias("zone_id"), F.lit(corridor_id).alias("corridor_id"),
                      F.col("_edges").alias("edges"),
                      F.transform("tazSource", lambda x: x["_id"]).alias("sources"),
                      F.transform("tazSink", lambda x: x["_id"]).alias("sinks"))


def read_departures_xml(spark: SparkSession, paths, corridor_id: str, pedestrians: bool = False) -> DataFrame:
    """``vehicle`` (or ``person``) elements with their departure time and route,
    given by reference or inline."""
    element = "person" if pedestrians else "vehicle"
    schema = StructType([StructField("_id", StringType()), StructField("_depart", StringType()),
                         StructField("_route", StringType()), StructField("route", _s("_edges")),
                         StructField("walk", _s("_edges"))])
    raw = _xml(spark, paths, element, schema)
    return raw.select(F.col("_id").alias("trip_id"), F.lit(corridor_id).alias("corridor_id"),
                      F.lit(element).alias("element"), F.col("_depart").alias("depart"),
                      F.col("_route").alias("route_id"),
                      F.coalesce(F.col("route._edges"), F.col("walk._edges")).alias("edges"))


def read_signal_programs_xml(spark: SparkSession, paths) -> DataFrame:
    """``tlLogic`` programs with their phases and parameters."""
    phase = StructType([StructField(n, DoubleType()) for n in
                        ("_duration", "_minDur", "_maxDur", "_vehext", "_yellow", "_red")]
                       + [StructField("_state", StringType()), StructField("_name", StringType())])
    schema = StructType([StructField("_id", StringType()), StructField("_type", StringType()),
                         StructField("_programID", StringType()), StructField("_offset", DoubleType()),
                         StructField("phase", ArrayType(phase)), StructField("param", ArrayType(_s("_key", "_value")))])
    raw = _xml(spark, paths, "tlLogic", schema)
    phases = F.transform("phase", lambda p: F.struct(
        p["_duration"].alias("duration"), p["_state"].alias("state"), p["_minDur"].alias("min_dur"),
        p["_maxDur"].alias("max_dur"), p["_vehext"].alias("vehext"), p["_yellow"].alias("yellow"),
        p["_red"].alias("red"), p["_name"].alias("name")))
    params = F.transform(F.coalesce("param", F.array().cast(ArrayType(_s("_key", "_value")))),
                         lambda kv: F.struct(kv["_key"].alias("key"), kv["_value"].alias("value")))
    return raw.select(F.col("_id").alias("junction_id"), F.col("_type").alias("controller"),
                      F.col("_programID").alias("program_id"), F.coalesce("_offset", F.lit(0.0)).alias("offset"),
                      phases.alias("phases"), params.alias("params"), F.input_file_name().alias("source_file"))


def read_signal_schedules_xml(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """``WAUT`` schedules with their switches, and ``wautJunction`` bindings."""
    schema = StructType([StructField("_id", StringType()), StructField("_refTime", LongType()),
                         StructField("_period", LongType()), StructField("_startProg", StringType()),
                         StructField("wautSwitch", ArrayType(StructType([StructField("_time", LongType()),
                                                                         StructField("_to", StringType())])))])
    w = _xml(spark, paths, "WAUT", schema)
    schedules = w.select(F.col("_id").alias("schedule_id"), F.coalesce("_refTime", F.lit(0).cast("long")).alias("ref_time"),
                         F.coalesce("_period", F.lit(86400).cast("long")).alias("period"),
                         F.col("_startProg").alias("start_prog"),
                         F.transform(F.coalesce("wautSwitch", F.array().cast(schema["wautSwitch"].dataType)),
                                     lambda x: F.struct(x["_time"].alias("time"), x["_to"].alias("to"))).alias("switches"))
    b = _xml(spark, paths, "wautJunction", _s("_junctionID", "_wautID"))
    bindings = b.select(F.col("_junctionID").alias("junction_id"), F.col("_wautID").alias("schedule_id"))
    return schedules, bindings
