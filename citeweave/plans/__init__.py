"""Jobs: functions that take (spark, data_dir), read the tables there and return a DataFrame.

Jobs that also write files take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Each `<module>_sql` holds DuckDB reference queries for its sibling module,
and the tests compare their results with those of the jobs.
"""
