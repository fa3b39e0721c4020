"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Options are keyword arguments. Jobs that write data take `output`, `stage` or `model_folder`, which
default to new directories under `spark.checkpoint.dir`. For a module `NAME`, the companion `NAME_sql`
defines the expected results as DuckDB reference queries that the tests compare the jobs against.
"""
