import os

import pytest

JOBS = ["signal_phase_table", "signal_schedule_ranges", "signal_plan_at_counts", "active_plan_volumes"]


def test_program_lookup_worked_case(spark):
    from pyspark.sql import functions as F
    from turnflow.operators.signals import program_at
    df = spark.createDataFrame([(s,) for s in (17100, 18000, 79200)], "sec long")
    df = df.withColumn("switches", F.expr("array(named_struct('time', 79200L, 'to', 'off'),"
                                          " named_struct('time', 18000L, 'to', '1'))"))
    df = df.withColumn("start_prog", F.lit("off"))
    got = {r.sec: r.p for r in df.select("sec", program_at(F.col("sec")).alias("p")).collect()}
    assert got == {17100: "off", 18000: "1", 79200: "off"}
