"""Batch jobs and reports. Each takes `(spark, data_dir)` and returns its result.

`data_dir` contains the input tables. Reports are read-only. Jobs also persist tables to a
`warehouse` or write files to an `output` directory, defaulting to a new directory under
`spark.checkpoint.dir`. Jobs that accept `files` can read a directory of raw files instead of the
corresponding input table.
"""
