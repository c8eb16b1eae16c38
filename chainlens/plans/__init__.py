"""Jobs: each reads a warehouse folder and composes operators into one Spark plan.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the exported
tables as ``<name>.parquet``, and returns a DataFrame.
"""
