"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Output tables are written to `folder`, which defaults to a new directory under
`spark.checkpoint.dir`. Rerunning a job with the same folder skips complete tables and writes the rest.
"""
