"""Document exports: demand and flow files per corridor, as ordered XML lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.operators import demand as dm
from turnflow.plans.demand import DemandInputs
from turnflow.session import output_folder
from turnflow.sinks import xml


def trip_file_export(spark: SparkSession, data_dir: str, prefix: str = "", seed: int = dm.DEFAULT_SEED,
                     route_mode: str | None = None, out_dir: str | None = None, element_name: str = "vehicle",
                     attrs: dict | None = None) -> DataFrame:
    """Lines of one demand document per corridor: route definitions (or inline
    routes, or per-interval route distributions), then vehicles (or persons, by
    ``element_name``) by interval and departure, each with the extra ``attrs``.

    The documents go to ``out_dir``, by default a new folder of this job under the
    checkpoint folder.
    """
    out_dir = out_dir or output_folder(spark, "trip_file_export")
    d = DemandInputs(spark, data_dir)
    trips = dm.generate_trips(d.assignment, d.routes, d.grid, prefix, seed)
    lines = xml.trip_document_lines(trips, d.routes, route_mode=route_mode, element_name=element_name, attrs=attrs)
    xml.write_documents(lines, "corridor_id", ["begin", "k"], out_dir)
    return lines


def flow_file_export(spark: SparkSession, data_dir: str, style: str = "probability", prefix: str = "",
                     seed: int = dm.DEFAULT_SEED, out_dir: str | None = None, distributions: bool = False,
                     element_name: str = "flow", attrs: dict | None = None, inline: bool = False) -> DataFrame:
    """Lines of one flow document per corridor: route definitions, then a flow per
    interval and route; with ``distributions`` a route distribution and one flow
    per interval; with ``inline`` each flow holds its route.

    The documents go to ``out_dir``, by default a new folder of this job under the
    checkpoint folder.
    """
    out_dir = out_dir or output_folder(spark, "flow_file_export")
    d = DemandInputs(spark, data_dir)
    carried = d.assignment
    if distributions:
        carried = carried.groupBy("corridor_id", "begin", "end").agg(F.sum("n").alias("n")).withColumn("route_idx", F.lit(0))
    flows = dm.generate_flows(carried, d.grid, style, prefix, seed)
    lines = xml.flow_document_lines(flows, d.routes, element_name=element_name, attrs=attrs,
                                    assignment=d.assignment if distributions else None, inline=inline)
    xml.write_documents(lines, "corridor_id", ["begin", "k"], out_dir)
    return lines
