"""Structured Streaming jobs that maintain live tables. Each job takes `(spark, data_dir)`.

A job processes all data that arrived since its last run and returns the table, or runs
indefinitely if given a trigger interval `every`. Its checkpoint is stored next to the table in the
`warehouse`, so a restart neither loses nor duplicates data. No job sets a watermark, so late
records are never dropped. Each live table can be queried by name with SQL in the warehouse's
database, even while the stream is running.
"""
