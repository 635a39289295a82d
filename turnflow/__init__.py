"""turnflow: traffic-count analytics and travel-demand generation on Apache Spark.

The library turns raw intersection turning-movement readings into gap-filled
15-minute interval tables, daily and time-of-day volume reports, route-sampling
inputs (turn, ratio, edge and origin-destination observations on a solving grid),
sampled or calibrated vehicle demand, fit scores and simulator-ready XML documents.

Every operator is a plain function from DataFrames to a DataFrame so that jobs
compose with ``DataFrame.transform``; the jobs in :mod:`turnflow.plans` read a
folder of Parquet tables and return the result DataFrame without collecting it.
"""

__version__ = "0.1.0"
