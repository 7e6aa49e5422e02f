"""Named queries. Each takes ``(spark, data_dir)`` and runs a job or report on that extract.

Extracts are read-only. Queries that write use a temporary lake in scratch space and read their
results back from it. Date parameters default to values that suit the sample extract.

Each module's companion ``<module>_sql`` provides independent reference implementations in DuckDB SQL
for the tests to compare against.
"""
