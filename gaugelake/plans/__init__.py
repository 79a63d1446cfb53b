"""Predefined pipelines (plans). Each takes `(spark, source)` and returns one DataFrame.

`source` is a directory of exported tables or a live `Lake`, and is treated as read-only. A plan passes
its input tables to operators, streams or jobs, and writes only to a new lake under
`spark.checkpoint.dir`. The CLI fills any additional parameters from settings of the same name.

Each module has a companion `<module>_sql` with equivalent DuckDB reference queries for the tests.
"""
