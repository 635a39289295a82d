import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from turnflow import schemas
from turnflow.plans.sqltext import reference_sql
from turnflow.sources.tables import read_sites, read_turn_counts
from turnflow.streaming import bins, ingest, merge


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_ingest_splits_every_row_once(spark, sf001):
    store = tempfile.mkdtemp(prefix="ingest-")
    good = ingest.ingest_turn_counts(spark, sf001, store=store)
    assert_same(good, duck(sf001), reference_sql("ingest_turn_counts"))
    bad = ingest.read_quarantine(spark, store)
    total = spark.read.parquet(os.path.join(sf001, "turn_counts.parquet")).count()
    assert good.count() + bad.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "unknown_site", "bad_direction", "missing_count"}
    n_good = good.count()
    again = ingest.ingest_turn_counts(spark, sf001, store=store)
    assert again.count() == n_good


def test_stream_ingest_equals_batch_and_restarts(spark, sf001):
    store = tempfile.mkdtemp(prefix="stream-ingest-")
    first = _rows(ingest.stream_ingest_turn_counts(spark, sf001, store=store))
    second = _rows(ingest.stream_ingest_turn_counts(spark, sf001, store=store))
    assert first == second
    batch = _rows(ingest.ingest_turn_counts(spark, sf001, store=tempfile.mkdtemp(prefix="ingest-")))
    assert first == batch


def test_stream_movement_bins(spark, sf001):
    store = tempfile.mkdtemp(prefix="stream-bins-")
    got = bins.stream_movement_bins(spark, sf001, store=store)
    assert_same(got, duck(sf001), reference_sql("stream_movement_bins"))
    again = bins.stream_movement_bins(spark, sf001, store=store)
    assert _rows(again) == _rows(got)


def test_daily_totals_merge_in_steps_is_idempotent(spark, sf001):
    store = tempfile.mkdtemp(prefix="merge-")
    feed, sites = read_turn_counts(spark, sf001), read_sites(spark, sf001)
    # Noon on the busiest delivery day and a later day: the first run sees half of that day only.
    day = feed.groupBy(F.to_date("received_at").alias("d")).count().orderBy(F.desc("count"), "d").first().d
    for until in (F.lit(f"{day} 12:00:00"), F.date_add(F.lit(day), 40)):
        part = merge.site_readings(feed.filter(F.col("received_at") <= until.cast("timestamp")), sites)
        assert merge.merge_deliveries(spark, part, store)
        want = part.agg(F.sum("vehicle_count"), F.count("*")).first()
        assert merge.current_table(spark, store)[1].agg(F.sum("vehicle_count"), F.sum("readings")).first() == want
        assert not merge.merge_deliveries(spark, part, store)
    final = merge.daily_totals_merge(spark, sf001, store=store)
    assert_same(final, duck(sf001), reference_sql("daily_totals_merge"))
    one_shot = merge.daily_totals_merge(spark, sf001, store=tempfile.mkdtemp(prefix="merge-"))
    assert _rows(one_shot) == _rows(final)
    assert not merge.merge_deliveries(spark, merge.site_readings(feed, sites), store)


def test_compaction_keeps_totals(spark, sf001):
    store = tempfile.mkdtemp(prefix="stream-compact-")
    before = _rows(bins.stream_movement_bins(spark, sf001, store=store, compact=False))
    assert bins.compact_bins(spark, store) is not None
    after = _rows(bins.current_bins(spark, store))
    assert before == after
    assert bins.compact_bins(spark, store) is not None
    assert _rows(bins.current_bins(spark, store)) == before


def test_reader_accepts_batches_without_attempt_folders(spark):
    store = tempfile.mkdtemp(prefix="stream-legacy-")
    rows = [("i", "N", "S", 900, 3, 1), ("i", "N", "S", 900, 2, 2)]
    df = spark.createDataFrame(rows, bins.PARTIAL_SCHEMA)
    df.limit(1).write.parquet(f"{store}/partials/batch_id=0")
    df.filter("readings = 2").write.parquet(f"{store}/partials/batch_id=1/attempt=00000000000000000001-a")
    got = bins.current_bins(spark, store).collect()
    assert [(r.vehicle_count, r.readings) for r in got] == [(5, 3)]


def test_batch_ingest_on_dirty_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    store = tempfile.mkdtemp(prefix="ingest-odd-")
    good = ingest.ingest_turn_counts(spark, odd, store=store)
    assert_same(good, duck(odd), reference_sql("ingest_turn_counts"))
    total = spark.read.parquet(os.path.join(odd, "turn_counts.parquet")).count()
    assert good.count() + ingest.read_quarantine(spark, store).count() == total


def test_feed_may_be_a_folder_of_part_files(spark, sf001, tmp_path):
    from turnflow.streaming.ingest import feed_stream

    whole = spark.read.parquet(f"{sf001}/turn_counts.parquet")
    whole.repartition(3).write.parquet(f"{tmp_path}/turn_counts.parquet")
    query = (feed_stream(spark, str(tmp_path)).writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/state").start(f"{tmp_path}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == whole.count()


def test_small_files_share_a_micro_batch(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/turn_counts.parquet").repartition(6).write.parquet(f"{tmp_path}/turn_counts.parquet")
    spark.read.parquet(f"{sf001}/sites.parquet").write.parquet(f"{tmp_path}/sites.parquet")
    bins.stream_movement_bins(spark, str(tmp_path), store=f"{tmp_path}/bins")
    assert os.listdir(f"{tmp_path}/bins/partials") == ["batch_id=0"]


def test_stream_load_writes_one_file_for_a_date(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/turn_counts.parquet").repartition(6).write.parquet(f"{tmp_path}/turn_counts.parquet")
    spark.read.parquet(f"{sf001}/sites.parquet").write.parquet(f"{tmp_path}/sites.parquet")
    ingest.stream_ingest_turn_counts(spark, str(tmp_path), store=f"{tmp_path}/loaded")
    dates = [d for d in os.listdir(f"{tmp_path}/loaded/good") if d.startswith("local_date=")]
    assert dates and all(len([f for f in os.listdir(f"{tmp_path}/loaded/good/{d}") if f.endswith(".parquet")]) == 1 for d in dates)


def test_reports_read_only_their_dates_of_the_stored_readings(spark, sf001):
    from turnflow.plans import volumes

    store = tempfile.mkdtemp(prefix="ingest-pruned-")
    ingest.ingest_turn_counts(spark, sf001, store=store)
    week = {"start": "2024-01-01 00:00:00-06:00", "end": "2024-01-07 23:59:59-06:00"}
    jobs = [(volumes.turn_ratios_from_counts, week), (volumes.gap_fill_report, week),
            (volumes.daily_site_totals, {"start_date": "2024-01-01", "end_date": "2024-01-07"}),
            (volumes.time_of_day_volumes, {"dates": ["2024-01-02", "2024-01-05"]})]
    clean = tempfile.mkdtemp(prefix="clean-")
    for table in ("sites", "day_labels"):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{clean}/{table}.parquet")
    ingest.read_good(spark, store).drop("code", "local_date").write.parquet(f"{clean}/turn_counts.parquet")
    for job, window in jobs:
        report = job(spark, sf001, **window, store=store)
        assert _rows(report) == _rows(job(spark, clean, **window))
        dates = [part for part in report._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")
                 if part.startswith("isnotnull(local_date")]
        assert dates and "2024-01-0" in dates[0].split("]")[0]


def test_readings_without_delivery_time_count(spark, tmp_path):
    from turnflow.plans import volumes

    rows = [(datetime(2025, 3, 4, 15, m), "i", "N", "S", n, None) for m, n in ((0, 5), (15, 10))]
    spark.createDataFrame(rows, schemas.TURN_COUNTS).write.parquet(f"{tmp_path}/turn_counts.parquet")
    spark.createDataFrame([("A", "x", "i", "c")], "code string, name string, id string, corridor_id string").write.parquet(
        f"{tmp_path}/sites.parquet")
    assert [r.vehicle_count for r in merge.daily_totals_merge(spark, str(tmp_path), store=f"{tmp_path}/store").collect()] == [15]
    changed = volumes.refresh_changed_scenarios(spark, str(tmp_path), as_of="2025-03-04 15:10:00+00:00").collect()
    assert [(r.is_new, r.new_readings, r.vehicles_before, r.vehicles_after) for r in changed] == [(False, 1, 5, 15)]
