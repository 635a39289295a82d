"""Explicit schemas of the input tables; nothing is ever inferred."""

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


SITES = _s(("code", StringType()), ("name", StringType()), ("id", StringType()),
           ("corridor_id", StringType()))

TURN_COUNTS = _s(
    ("data_update_time", TimestampType()), ("intersection_id", StringType()),
    ("entrance_direction", StringType()), ("exit_direction", StringType()),
    ("vehicle_count", LongType()), ("received_at", TimestampType()),
)

STOP = _s(("lane", StringType()), ("duration", DoubleType()), ("until", DoubleType()))

ROUTE_CANDIDATES = _s(
    ("route_file", StringType()), ("line_no", LongType()), ("element", StringType()),
    ("route_id", StringType()), ("edges", StringType()), ("probability", DoubleType()),
    ("corridor_id", StringType()), ("stops", ArrayType(STOP)),
)

EDGE_RELATION = _s(("from_edge", StringType()), ("to_edge", StringType()), ("via", StringType()),
                   ("count", StringType()), ("probability", StringType()))
EDGE_MEASURE = _s(("edge_id", StringType()), ("entered", StringType()),
                  ("departed", StringType()), ("arrived", StringType()))
TAZ_RELATION = _s(("from_zone", StringType()), ("to_zone", StringType()), ("count", StringType()))

COUNT_INTERVALS = _s(
    ("file_name", StringType()), ("corridor_id", StringType()), ("file_kind", StringType()),
    ("interval_id", StringType()), ("begin", StringType()), ("end", StringType()),
    ("edge_relations", ArrayType(EDGE_RELATION)), ("edges", ArrayType(EDGE_MEASURE)),
    ("taz_relations", ArrayType(TAZ_RELATION)),
)

ZONES = _s(("zone_id", StringType()), ("corridor_id", StringType()), ("edges", StringType()),
           ("sources", ArrayType(StringType())), ("sinks", ArrayType(StringType())))

DEPARTURES = _s(("trip_id", StringType()), ("corridor_id", StringType()), ("element", StringType()),
                ("depart", StringType()), ("route_id", StringType()), ("edges", StringType()))

PHASE = _s(("duration", DoubleType()), ("state", StringType()), ("min_dur", DoubleType()),
           ("max_dur", DoubleType()), ("vehext", DoubleType()), ("yellow", DoubleType()),
           ("red", DoubleType()), ("name", StringType()))
PARAM = _s(("key", StringType()), ("value", StringType()))
SIGNAL_PROGRAMS = _s(
    ("junction_id", StringType()), ("controller", StringType()), ("program_id", StringType()),
    ("offset", DoubleType()), ("phases", ArrayType(PHASE)), ("params", ArrayType(PARAM)),
    ("source_file", StringType()),
)

SWITCH = _s(("time", LongType()), ("to", StringType()))
SIGNAL_SCHEDULES = _s(("schedule_id", StringType()), ("ref_time", LongType()),
                      ("period", LongType()), ("start_prog", StringType()),
                      ("switches", ArrayType(SWITCH)))

SCHEDULE_BINDINGS = _s(("junction_id", StringType()), ("schedule_id", StringType()))

DAY_LABELS = _s(("label_date", DateType()), ("day_type", StringType()))

TABLES = {
    "sites": SITES, "turn_counts": TURN_COUNTS, "route_candidates": ROUTE_CANDIDATES,
    "count_intervals": COUNT_INTERVALS, "zones": ZONES, "departures": DEPARTURES,
    "signal_programs": SIGNAL_PROGRAMS, "signal_schedules": SIGNAL_SCHEDULES,
    "schedule_bindings": SCHEDULE_BINDINGS, "day_labels": DAY_LABELS,
}
