"""Ready-to-run queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a read-only `Archive`. Queries that persist data write to a new warehouse in the
shared scratch space. To use your own warehouse, call the functions in `skyledger.jobs` and
`skyledger.streaming` as these queries do.
"""
