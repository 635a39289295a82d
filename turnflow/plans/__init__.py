"""Jobs: each reads a folder of input tables and returns one result DataFrame.

Every job takes ``(spark, data_dir, **parameters)`` with defaults for all
parameters, so it can be scheduled with just a session and an input folder.
"""
