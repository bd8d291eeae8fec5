"""Batch jobs, grouped by domain. Each is a function of (spark, data_dir) that returns a DataFrame.

A `<job>.sql` file next to a job is an independent reference implementation in DuckDB SQL, and the tests
compare the two. Jobs that write files take an `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`.
"""
