"""Named queries over a directory of the standard tables, each a function of `(spark, data_dir)`.

A query that runs a job gives it a new staging path in the cluster's shared directory and returns
the job's output. Each module has a companion `*_sql` module with equivalent DuckDB queries
wherever SQL can express them; the tests compare the two.
"""
