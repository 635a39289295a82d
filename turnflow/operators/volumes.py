"""Count-feed operators: validation, site lookup, binning and gap filling.

Readings are reduced early: every report first aggregates readings into bins
(Spark runs a partial aggregate before the shuffle), and only the much smaller
bin table is windowed or joined afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnflow.functions import bin_seconds, interval_label

# Time zone of the count sites' wall clocks, and the width of a count interval.
LOCAL_TZ = "America/Chicago"
BIN_SECONDS = 900
# The only direction codes a clean reading carries.
DIRECTIONS = ("N", "E", "S", "W")

MOVEMENT = ["code", "entrance_direction", "exit_direction"]


def vehicles(col: str = "vehicle_count") -> Column:
    """A reading's vehicles for summing: a null count adds 0."""
    return F.coalesce(F.col(col), F.lit(0).cast("long"))


def delivered() -> Column:
    """When a reading came in; a feed without delivery times counts as delivered when it was read."""
    return F.coalesce("received_at", "data_update_time")


def with_directions(counts: DataFrame) -> DataFrame:
    """Readings whose entrance and exit are both present (taken as stored)."""
    return counts.filter(F.col("entrance_direction").isNotNull()
                         & F.col("exit_direction").isNotNull())


def attach_sites(counts: DataFrame, sites: DataFrame, cols=("code", "name", "corridor_id")) -> DataFrame:
    """Inner join of readings to the site dimension on ``intersection_id = id``.

    Ids are compared exactly; readings of unknown sites are dropped. The site
    table holds a few rows per corridor and is broadcast by the planner on its
    measured size.
    """
    dim = sites.select(F.col("id").alias("intersection_id"), *cols)
    return counts.drop(*cols).join(dim, "intersection_id", "inner")


def between_instants(counts: DataFrame, start_us: int | None, end_us: int | None,
                     col: str = "data_update_time") -> DataFrame:
    """Keep start <= t <= end (both inclusive); the predicate reaches the Parquet scan."""
    out = counts
    if start_us is not None:
        out = out.filter(F.col(col) >= F.timestamp_micros(F.lit(start_us)))
    if end_us is not None:
        out = out.filter(F.col(col) <= F.timestamp_micros(F.lit(end_us)))
    return out


def observed_bins(rows: DataFrame, keys: list[str], width: int = BIN_SECONDS) -> DataFrame:
    """Sum readings into epoch-aligned bins: one row per key and bin holding a reading.

    Output adds ``bin_sec`` (epoch seconds), ``vehicle_count`` (nulls add 0) and
    ``readings`` (rows, repeats included).
    """
    return (rows.withColumn("bin_sec", bin_seconds("data_update_time", width))
            .groupBy(*keys, "bin_sec")
            .agg(F.sum(vehicles()).alias("vehicle_count"), F.count(F.lit(1)).alias("readings")))


def gap_fill(observed: DataFrame, keys: list[str], width: int = BIN_SECONDS) -> DataFrame:
    """Fill every bin between a key's first and last observed bin.

    Each observed bin emits itself and the empty bins up to the next observed
    one (found with ``lead``), so no join against a generated calendar is
    needed. Empty bins get ``vehicle_count = 0`` and ``observed = false``: a zero
    closes routes downstream, and the flag lets callers tell a sensor gap from
    a real zero. The window shuffles only the already-aggregated bins; one
    key's partition holds at most its own bins.
    """
    w = Window.partitionBy(*keys).orderBy("bin_sec")
    nxt = F.lead("bin_sec").over(w)
    last = F.coalesce(nxt - F.lit(width), F.col("bin_sec"))
    return (observed.withColumn("_last", last)
            .withColumn("_b", F.explode(F.sequence("bin_sec", "_last", F.lit(width).cast("long"))))
            .select(*keys,
                    F.col("_b").alias("bin_sec"),
                    F.when(F.col("_b") == F.col("bin_sec"), F.col("vehicle_count"))
                     .otherwise(F.lit(0).cast("long")).alias("vehicle_count"),
                    (F.col("_b") == F.col("bin_sec")).alias("observed")))


def gap_runs(observed: DataFrame, keys: list[str], width: int = BIN_SECONDS) -> DataFrame:
    """Maximal runs of empty bins between observed bins of each key.

    A run of zero-filled bins is exactly the stretch between two consecutive
    observed bins more than one bin apart, so the runs come from ``lead`` over
    the observed bins alone.
    """
    w = Window.partitionBy(*keys).orderBy("bin_sec")
    return (observed.select(*keys, "bin_sec", F.lead("bin_sec").over(w).alias("_next"))
            .filter(F.col("_next") - F.col("bin_sec") > width)
            .select(*keys,
                    F.timestamp_seconds(F.col("bin_sec") + width).alias("gap_start"),
                    F.timestamp_seconds(F.col("_next")).alias("gap_end"),
                    ((F.col("_next") - F.col("bin_sec")) / width - 1).cast("long").alias("gap_bins")))


def scenario_offsets(filled: DataFrame, scenario: list[str], width: int = BIN_SECONDS,
                     partitioned: bool = False) -> DataFrame:
    """Add ``begin``/``end``: seconds from the scenario's earliest bin, and begin + width.

    By default the earliest bin per scenario is a small aggregate joined back
    on the scenario key (no global window, no cross join). When ``filled`` is
    already hash-partitioned by the scenario key (``partitioned``), a window
    over the scenario finds it in place, without another shuffle or a second
    pass over the input.
    """
    if partitioned:
        origin = F.min("bin_sec").over(Window.partitionBy(*scenario))
        out = filled.withColumn("_origin", origin)
    else:
        starts = filled.groupBy(*scenario).agg(F.min("bin_sec").alias("_origin"))
        out = filled.join(starts, scenario, "inner")
    return (out.withColumn("begin", (F.col("bin_sec") - F.col("_origin")).cast("long"))
            .withColumn("end", F.col("begin") + F.lit(width).cast("long"))
            .drop("_origin"))


def movement_edges(df: DataFrame) -> DataFrame:
    """Edge names of a movement: ``{code}-{entrance}-in`` and ``{code}-{exit}-out``."""
    return (df.withColumn("from_edge", F.concat_ws("-", "code", "entrance_direction", F.lit("in")))
              .withColumn("to_edge", F.concat_ws("-", "code", "exit_direction", F.lit("out"))))


def with_interval_label(df: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return df.withColumn("interval_id", interval_label("bin_start", tz))


def valid_direction(col: str) -> Column:
    return F.col(col).isin(*DIRECTIONS)


def resolve_codes(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Strict lookup of each reading's site code by ``intersection_id = id``.

    Unlike :func:`attach_sites`, an id missing from the dimension is an error:
    the query fails naming the id, instead of silently dropping readings.
    """
    dim = sites.select(F.col("id").alias("intersection_id"), "code")
    joined = counts.join(dim, "intersection_id", "left")
    check = F.when(F.col("code").isNull() & F.col("intersection_id").isNotNull(),
                   F.raise_error(F.concat(F.lit("unknown intersection id "), F.col("intersection_id"))))
    return joined.withColumn("code", F.coalesce(check.cast("string"), F.col("code")))
