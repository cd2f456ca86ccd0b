"""Job entry points over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that write files also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a matching `*_sql` module with a DuckDB SQL reference implementation, and the tests compare the two.
"""
