"""Ready-to-run jobs over a folder of Parquet tables.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame; any other parameters
have defaults. Jobs that also write tables accept `out_dir`, which defaults to a new folder under
`spark.checkpoint.dir`. The input folder is never modified.

If a job can be expressed in plain SQL, `sql/<job>.sql` contains the equivalent DuckDB query, and
the tests compare their results.
"""
