"""Expose every operator and job as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` holds the input tables as `<name>.parquet` and is never modified. Queries that run a job
write to a new store under `spark.checkpoint.dir` and return the results read back from it.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL for the results that SQL can
express. The tests compare the two implementations.
"""
