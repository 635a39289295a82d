import glob
import gzip
import os
import xml.etree.ElementTree as ET

import numpy as np
import pytest
from pyspark.sql import functions as F
from turnflow.plans import demand


def test_unmatched_vehicles_complete_the_matrix(spark, sf001):
    matched = demand._zone_pairs(demand.DemandInputs(spark, sf001)).filter("from_zone is not null and to_zone is not null")
    n = matched.dropDuplicates(["corridor_id", "begin", "route_idx"]).agg(F.sum("n")).first()[0] or 0
    rest = demand.zone_od_unmatched(spark, sf001).agg(F.sum("n")).first()[0] or 0
    assert n + rest == demand.demand_assignment(spark, sf001).agg(F.sum("n")).first()[0]
