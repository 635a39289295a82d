"""Count-history jobs: the 15-minute conversion, volume reports and feed quality."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.functions import (
    bin_seconds, fractional_hour, interval_label, local_date, local_hour, local_time_micros, utc_date,
)
from turnflow.operators.volumes import (
    BIN_SECONDS, LOCAL_TZ, MOVEMENT, attach_sites, between_instants, delivered, gap_fill, gap_runs,
    movement_edges, observed_bins, scenario_offsets, valid_direction, vehicles, with_directions,
    with_interval_label,
)
from turnflow.session import output_folder, stored_rows
from turnflow.sinks.xml import write_interval_documents
from turnflow.plans.params import as_date, instant_micros, utc_day_bounds_micros
from turnflow.sources.tables import read_sites, read_table, read_turn_counts
from turnflow.streaming.ingest import read_good

DEFAULT_CORRIDOR = "hub"
DEFAULT_START = "2024-01-01 00:00:00-06:00"
DEFAULT_END = "2024-01-07 23:59:59-06:00"
DEFAULT_SITE = "H1"
# Dates compared in the time-of-day report: an off-school day, a school day and a holiday.
DEFAULT_TOD_DATES = ("2024-06-19", "2024-09-18", "2024-12-25")


def _readings_between(spark: SparkSession, data_dir: str, start_us: int, end_us: int, store: str | None) -> DataFrame:
    """Readings of a time range, from the raw feed or from the good ones that
    ``ingest_turn_counts`` keeps in ``store``.

    Those are partitioned by local date, and only the dates that the range touches
    at the sites are read.
    """
    if store is None:
        return between_instants(read_turn_counts(spark, data_dir), start_us, end_us)
    first, last = (datetime.fromtimestamp(us // 1_000_000, ZoneInfo(LOCAL_TZ)).date() for us in (start_us, end_us))
    return between_instants(read_good(spark, store).filter(F.col("local_date").between(first, last)), start_us, end_us)


def load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intersection dimension as stored: code (key), name, id, corridor_id."""
    return read_sites(spark, data_dir)


def citywide_movement_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed 15-minute totals per reported movement over the whole feed.

    Ids and directions are kept exactly as reported (unknown sites included) so
    that the table is a faithful, gap-free-of-invention history; bins without
    readings are absent.
    """
    rows = (read_turn_counts(spark, data_dir)
            .filter(F.col("intersection_id").isNotNull())
            .transform(with_directions))
    keys = ["intersection_id", "entrance_direction", "exit_direction"]
    return (observed_bins(rows, keys)
            .select(*keys, F.timestamp_seconds("bin_sec").alias("bin_start"),
                    "vehicle_count", "readings"))


def _corridor_bins(spark, data_dir, corridor, start, end, tz, keys=MOVEMENT, store=None):
    sites = read_sites(spark, data_dir).filter(F.col("corridor_id") == corridor)
    rows = (_readings_between(spark, data_dir, instant_micros(start, tz), instant_micros(end, tz), store)
            .transform(with_directions)
            .transform(lambda d: attach_sites(d, sites, cols=("code", "corridor_id"))))
    return observed_bins(rows, keys)


def corridor_intervals(spark: SparkSession, data_dir: str, corridor: str = DEFAULT_CORRIDOR,
                       start: str = DEFAULT_START, end: str = DEFAULT_END, tz: str = LOCAL_TZ,
                       store: str | None = None) -> DataFrame:
    """The 15-minute conversion keyed by corridor: gap-filled bins with ``corridor_id``,
    ``bin_sec``, edge names, second offsets and interval labels."""
    keys = ["corridor_id", *MOVEMENT]
    observed = _corridor_bins(spark, data_dir, corridor, start, end, tz, keys, store)
    return (scenario_offsets(gap_fill(observed, keys), ["corridor_id"])
            .withColumn("bin_start", F.timestamp_seconds("bin_sec"))
            .transform(movement_edges)
            .transform(lambda d: with_interval_label(d, tz)))


def movement_volume_intervals(spark: SparkSession, data_dir: str, corridor: str = DEFAULT_CORRIDOR,
                              start: str = DEFAULT_START, end: str = DEFAULT_END,
                              tz: str = LOCAL_TZ, out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """The main conversion: a corridor's readings in [start, end] become gap-filled
    15-minute turn counts per movement, with edge names and second offsets.

    Each movement gets one row per bin from its first to its last bin with a
    reading; empty bins hold 0 with ``observed = false``. ``begin`` counts
    seconds from the earliest bin of the output and ``interval_id`` is the
    local wall time with its offset. The interval document (intervals
    ascending, zeros included) goes to ``documents`` below ``out_dir``, by
    default a new folder of this job under the checkpoint folder.
    """
    out_dir = out_dir or output_folder(spark, "movement_volume_intervals")
    out = stored_rows(_movement_intervals(spark, data_dir, corridor, start, end, tz, store), f"{out_dir}/rows")
    write_interval_documents(out, f"{out_dir}/documents")
    return out


def _movement_intervals(spark, data_dir, corridor, start, end, tz, store=None):
    return (corridor_intervals(spark, data_dir, corridor, start, end, tz, store)
            .select(*MOVEMENT, "from_edge", "to_edge", "bin_start", "begin", "end",
                    "interval_id", "vehicle_count", "observed"))


SCENARIO = ["corridor_id", "local_date"]


def _scenario_readings(spark, data_dir, tz):
    """Readings that count for a daily scenario, with its corridor_id and local_date."""
    sites = read_sites(spark, data_dir)
    return (read_turn_counts(spark, data_dir).transform(with_directions)
            .transform(lambda d: attach_sites(d, sites, cols=("code", "corridor_id")))
            .withColumn("local_date", local_date("data_update_time", tz)))


def _daily_observed_bins(spark, data_dir, tz):
    return observed_bins(_scenario_readings(spark, data_dir, tz), [*SCENARIO, *MOVEMENT])


def daily_filled_bins(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Gap-filled 15-minute bins of every (corridor, local day) scenario with edge names.

    After the bins are summed, they are shuffled once on the scenario key;
    the gap-filling window (per scenario movement), the per-scenario origin and
    its join all reuse that partitioning instead of shuffling again. A task
    holds whole scenario days, which are bounded by a corridor's movements.
    """
    return _filled_scenarios(_daily_observed_bins(spark, data_dir, tz))


def _filled_scenarios(observed):
    filled = gap_fill(observed.repartition(*SCENARIO), SCENARIO + MOVEMENT)
    return scenario_offsets(filled, SCENARIO, partitioned=True).transform(movement_edges)


def _stored_scenarios(filled, tz, out_dir):
    """Store the bins of daily scenarios and write one interval document for each."""
    out = stored_rows(filled.withColumn("bin_start", F.timestamp_seconds("bin_sec")), f"{out_dir}/rows")
    docs = out.withColumn("scenario", F.concat_ws("|", "corridor_id", F.col("local_date").cast("string")))
    write_interval_documents(docs, f"{out_dir}/documents", "scenario", interval_label(F.min("bin_start"), tz))
    return out


def daily_scenario_intervals(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ,
                             out_dir: str | None = None) -> DataFrame:
    """The 15-minute conversion for every corridor and local day at once.

    A scenario is (corridor, local date); movements, gap filling and second
    offsets are all keyed by scenario, so thousands of scenarios run as one
    set of shuffles instead of one job each. One interval document per
    scenario is written to ``documents/scenario=<corridor>|<date>`` below
    ``out_dir``, by default a new folder of this job under the checkpoint folder.
    """
    out_dir = out_dir or output_folder(spark, "daily_scenario_intervals")
    out = _stored_scenarios(daily_filled_bins(spark, data_dir, tz), tz, out_dir)
    return out.select(*SCENARIO, *MOVEMENT, "bin_start", "begin", "end", "vehicle_count", "observed")


def refresh_changed_scenarios(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01 00:00:00+00:00",
                              tz: str = LOCAL_TZ, out_dir: str | None = None, store: str | None = None) -> DataFrame:
    """Rebuild only the daily scenarios that readings delivered after ``as_of`` changed or added.

    Gives one row for each of them: how many readings are new, whether the scenario
    is, its vehicles before and after, and its number of bins. Their whole interval
    documents go to ``documents`` below ``out_dir``, by default a new folder of this
    job under the checkpoint folder; those of other scenarios stay where they are.

    The new deliveries, found by a filter on the scan, name the scenarios; only the
    days that those span are then read in full.
    """
    out_dir = out_dir or output_folder(spark, "refresh_changed_scenarios")
    is_new = delivered() > F.timestamp_micros(F.lit(instant_micros(as_of, tz)))
    readings = _scenario_readings(spark, data_dir, tz)
    changed = stored_rows(readings.filter(is_new).select(*SCENARIO).distinct(), f"{out_dir}/changed")
    first, last = changed.agg(F.min("local_date"), F.max("local_date")).first()
    bounds = (0, 0) if first is None else utc_day_bounds_micros(first, last, pad_days=1)
    keys = [*SCENARIO, *MOVEMENT, "bin_sec"]
    bins = (between_instants(readings, *bounds).join(changed, SCENARIO, "left_semi")
            .withColumn("bin_sec", bin_seconds("data_update_time", BIN_SECONDS)).groupBy(*keys)
            .agg(F.sum(vehicles()).alias("vehicle_count"), F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("old"),
                 F.sum(F.when(~is_new, vehicles()).otherwise(0)).alias("before")))
    bins = stored_rows(bins, f"{out_dir}/bins")
    filled = _stored_scenarios(_filled_scenarios(bins), tz, out_dir)
    totals = bins.groupBy(*SCENARIO).agg((F.sum("old") == 0).alias("is_new"), F.sum("new").alias("new_readings"),
                                         F.sum("before").alias("vehicles_before"), F.sum("vehicle_count").alias("vehicles_after"))
    return totals.join(filled.groupBy(*SCENARIO).agg(F.count("*").alias("movement_bins")), SCENARIO)


def typical_day_intervals(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ,
                          out_dir: str | None = None) -> DataFrame:
    """A typical day of 15-minute turn counts per corridor and day type, from all history.

    Each movement's count at a time of day is the mean of its observed bins at
    that wall-clock time, rounded with halves up. Times of day without any
    reading are absent: a zero would close the road in route sampling. One
    interval document per corridor and day type is written to ``documents``
    below ``out_dir``, by default a new folder under the checkpoint folder.
    """
    out_dir = out_dir or output_folder(spark, "typical_day_intervals")
    labels = read_table(spark, data_dir, "day_labels").withColumnRenamed("label_date", "local_date")
    second = F.floor(local_time_micros(F.timestamp_seconds("bin_sec"), tz) / 1_000_000).cast("long")
    n, total = F.count(F.lit(1)), F.sum("vehicle_count")
    typical = (_daily_observed_bins(spark, data_dir, tz).join(labels, "local_date")
               .groupBy("corridor_id", "day_type", *MOVEMENT, second.alias("begin"))
               .agg(n.alias("bins"), (total / n).alias("mean_count"),
                    F.floor((2 * total + n) / (2 * n)).cast("long").alias("vehicle_count"))
               .transform(movement_edges)
               .select("corridor_id", "day_type", *MOVEMENT, "begin", (F.col("begin") + BIN_SECONDS).alias("end"),
                       "from_edge", "to_edge", "bins", "mean_count", "vehicle_count"))
    out = stored_rows(typical, f"{out_dir}/rows")
    docs = (out.withColumn("scenario", F.concat_ws("|", "corridor_id", "day_type"))
            .withColumn("interval_id", F.lit(None).cast("string")))
    write_interval_documents(docs, f"{out_dir}/documents", doc="scenario")
    return out


def gap_fill_report(spark: SparkSession, data_dir: str, corridor: str = DEFAULT_CORRIDOR,
                    start: str = DEFAULT_START, end: str = DEFAULT_END, tz: str = LOCAL_TZ,
                    store: str | None = None) -> DataFrame:
    """Runs of zero-filled bins in the 15-minute conversion: sensor gaps that the
    interval file would otherwise present as closed roads."""
    observed = _corridor_bins(spark, data_dir, corridor, start, end, tz, store=store)
    return gap_runs(observed, MOVEMENT).select(*MOVEMENT, "gap_start", "gap_end", "gap_bins")


def edge_counts_from_counts(spark: SparkSession, data_dir: str, corridor: str = DEFAULT_CORRIDOR,
                            start: str = DEFAULT_START, end: str = DEFAULT_END,
                            tz: str = LOCAL_TZ, store: str | None = None) -> DataFrame:
    """Entering-edge counts per 15-minute interval, summed over the movements of each entrance."""
    mvi = _movement_intervals(spark, data_dir, corridor, start, end, tz, store)
    return (mvi.groupBy("from_edge", "begin")
            .agg(F.sum("vehicle_count").alias("entered"), F.count(F.lit(1)).alias("movements"))
            .select("from_edge", "begin", (F.col("begin") + BIN_SECONDS).alias("end"),
                    "entered", "movements"))


def turn_ratios_from_counts(spark: SparkSession, data_dir: str, corridor: str = DEFAULT_CORRIDOR,
                            start: str = DEFAULT_START, end: str = DEFAULT_END,
                            tz: str = LOCAL_TZ, store: str | None = None) -> DataFrame:
    """Each movement's share of the vehicles entering its site from the same side
    over the window: turn-ratio input derived from counts."""
    sites = read_sites(spark, data_dir).filter(F.col("corridor_id") == corridor)
    rows = (_readings_between(spark, data_dir, instant_micros(start, tz), instant_micros(end, tz), store)
            .transform(with_directions)
            .transform(lambda d: attach_sites(d, sites, cols=("code",))))
    totals = rows.groupBy(*MOVEMENT).agg(F.sum(vehicles()).alias("total"))
    entrance = totals.groupBy("code", "entrance_direction").agg(F.sum("total").alias("entrance_total"))
    return (totals.join(entrance, ["code", "entrance_direction"])
            .transform(movement_edges)
            .select(*MOVEMENT, "from_edge", "to_edge", "total", "entrance_total",
                    F.when(F.col("entrance_total") == 0, F.lit(None).cast("double"))
                     .otherwise(F.col("total") / F.col("entrance_total")).alias("share")))


def daily_site_totals(spark: SparkSession, data_dir: str, start_date="2022-01-01",
                      end_date="2025-12-31", store: str | None = None) -> DataFrame:
    """Daily vehicles per intersection name (UTC days, the feed's clock) in an inclusive date range.

    Sites sharing a name are added together; days without readings are absent.
    """
    lo, hi = utc_day_bounds_micros(as_date(start_date), as_date(end_date))
    rows = _readings_between(spark, data_dir, lo, hi, store)
    return (attach_sites(rows, read_sites(spark, data_dir), cols=("name",))
            .withColumn("count_date", utc_date("data_update_time"))
            .groupBy("name", "count_date").agg(F.sum(vehicles()).alias("vehicle_count")))


def daily_totals_by_day_type(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Mean and peak local-day volume of each site per day type (school day, holiday, ...)."""
    labels = read_table(spark, data_dir, "day_labels")
    daily = (attach_sites(read_turn_counts(spark, data_dir), read_sites(spark, data_dir), cols=("code",))
             .withColumn("local_date", local_date("data_update_time", tz))
             .groupBy("code", "local_date").agg(F.sum(vehicles()).alias("daily")))
    return (daily.join(labels.withColumnRenamed("label_date", "local_date"), "local_date")
            .groupBy("code", "day_type")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("daily").alias("mean_daily"),
                 F.max("daily").alias("max_daily")))


def hourly_site_volumes(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Hourly totals per site movement with the local date and wall-clock hour of each hour."""
    rows = (read_turn_counts(spark, data_dir).transform(with_directions)
            .transform(lambda d: attach_sites(d, read_sites(spark, data_dir), cols=("code",))))
    return (observed_bins(rows, MOVEMENT, width=3600)
            .withColumn("hour_start", F.timestamp_seconds("bin_sec"))
            .select(*MOVEMENT, "hour_start", local_date("hour_start", tz).alias("local_date"),
                    local_hour("hour_start", tz).alias("local_hour"), "vehicle_count", "readings"))


def scenario_coverage(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """How much count data each corridor has per local day, to pick scenario days.

    The distinct counts are computed as a chain of aggregations (bins, then
    movements, then sites, then days), each reducing the previous one, rather
    than as several COUNT DISTINCTs that would replicate every reading.
    """
    rows = (read_turn_counts(spark, data_dir).transform(with_directions)
            .transform(lambda d: attach_sites(d, read_sites(spark, data_dir), cols=("code", "corridor_id")))
            .withColumn("local_date", local_date("data_update_time", tz)))
    day = ["corridor_id", "local_date"]
    # One shuffle on the day key; the three reductions below reuse it.
    bins = observed_bins(rows, day + MOVEMENT).repartition(*day)
    moves = (bins.groupBy(*day, *MOVEMENT)
             .agg(F.count(F.lit(1)).alias("bins"), F.sum("readings").alias("readings"),
                  F.sum("vehicle_count").alias("vehicles")))
    per_site = (moves.groupBy(*day, "code")
                .agg(F.count(F.lit(1)).alias("movements"), F.sum("bins").alias("bins"),
                     F.sum("readings").alias("readings"), F.sum("vehicles").alias("vehicles")))
    return (per_site.groupBy(*day)
            .agg(F.count(F.lit(1)).alias("sites_reporting"), F.sum("movements").alias("movements"),
                 F.sum("bins").alias("observed_bins"), F.sum("readings").alias("readings"),
                 F.sum("vehicles").alias("vehicles")))


def _site_day_rows(spark, data_dir, code, dates, tz, store):
    ds = sorted(as_date(d) for d in dates)
    lo, hi = utc_day_bounds_micros(ds[0], ds[-1], pad_days=1)
    sites = read_sites(spark, data_dir).filter(F.col("code") == code)
    rows = _readings_between(spark, data_dir, lo, hi, store)
    return (attach_sites(rows, sites, cols=())
            .withColumn("local_date", local_date("data_update_time", tz))
            .filter(F.col("local_date").isin(*ds)))


def time_of_day_volumes(spark: SparkSession, data_dir: str, code: str = DEFAULT_SITE,
                        dates=DEFAULT_TOD_DATES, tz: str = LOCAL_TZ, store: str | None = None) -> DataFrame:
    """Time-of-day curves of one site: vehicles over all movements at each reading
    time on chosen local dates, labelled with each date's day type."""
    labels = read_table(spark, data_dir, "day_labels").withColumnRenamed("label_date", "local_date")
    totals = (_site_day_rows(spark, data_dir, code, dates, tz, store)
              .groupBy("data_update_time", "local_date").agg(F.sum(vehicles()).alias("vehicle_count")))
    return (totals.join(labels, "local_date", "left")
            .select("data_update_time", "local_date",
                    local_time_micros("data_update_time", tz).alias("local_time"),
                    fractional_hour("data_update_time", tz).alias("hour_of_day"),
                    "day_type", "vehicle_count"))


def time_of_day_profile(spark: SparkSession, data_dir: str, code: str = DEFAULT_SITE,
                        dates=DEFAULT_TOD_DATES, tz: str = LOCAL_TZ, store: str | None = None) -> DataFrame:
    """Mean total volume per wall-clock time within each chosen date.

    It equals the time-of-day totals except in the repeated autumn hour, where
    two instants share one wall time and are averaged.
    """
    totals = (_site_day_rows(spark, data_dir, code, dates, tz, store)
              .groupBy("data_update_time", "local_date").agg(F.sum(vehicles()).alias("total")))
    return (totals.withColumn("local_time", local_time_micros("data_update_time", tz))
            .withColumn("hour_of_day", fractional_hour("data_update_time", tz))
            .groupBy("local_date", "local_time")
            .agg(F.min("hour_of_day").alias("hour_of_day"), F.count(F.lit(1)).alias("readings"),
                 F.avg("total").alias("mean_volume")))


def feed_quality_daily(spark: SparkSession, data_dir: str, late_after_seconds: int = 7200) -> DataFrame:
    """Daily data-quality counts per reported intersection id (nulls and unknown ids included).

    Readings are grouped on all six columns, giving each distinct row its
    multiplicity, so repeats, nulls, bad directions and late deliveries are all
    sums over the distinct rows.
    """
    tc = read_turn_counts(spark, data_dir)
    cols = tc.columns
    late = (F.unix_micros("received_at")
            > (bin_seconds("data_update_time", BIN_SECONDS) + BIN_SECONDS + late_after_seconds) * 1_000_000)
    bad = ~(F.coalesce(valid_direction("entrance_direction"), F.lit(False))
            & F.coalesce(valid_direction("exit_direction"), F.lit(False)))
    # Two aggregations rather than one shuffle on (id, day): the first spreads a
    # site-day holding a large share of the readings over many tasks, and the
    # second combines its partial sums map-side before the (id, day) shuffle.
    distinct_rows = (tc.groupBy(*cols).agg(F.count(F.lit(1)).alias("m"))
                     .withColumn("count_date", utc_date("data_update_time")))
    m = F.col("m")
    return (distinct_rows
            .groupBy("intersection_id", "count_date")
            .agg(F.sum(m).alias("rows"), F.sum(m - 1).alias("exact_repeats"),
                 F.sum(F.when(F.col("vehicle_count").isNull(), m).otherwise(0)).alias("null_counts"),
                 F.sum(F.when(bad, m).otherwise(0)).alias("bad_directions"),
                 F.sum(F.when(late, m).otherwise(0)).alias("late_rows")))


def volume_percentiles_approx(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ,
                              accuracy: int = 10000) -> DataFrame:
    """Typical (p50) and peak (p95) 15-minute site volumes per local hour of day.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions, so a site with years of bins never gathers them in one place.
    """
    rows = attach_sites(read_turn_counts(spark, data_dir), read_sites(spark, data_dir), cols=("code",))
    bins = (observed_bins(rows, ["code"])
            .withColumn("local_hour", local_hour(F.timestamp_seconds("bin_sec"), tz)))
    q = F.percentile_approx("vehicle_count", [0.5, 0.95], accuracy)
    return (bins.groupBy("code", "local_hour")
            .agg(F.count(F.lit(1)).alias("n_bins"), q.alias("_q"))
            .select("code", "local_hour", "n_bins", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))
