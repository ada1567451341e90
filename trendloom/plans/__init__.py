"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query connects the input tables to the library's transformations and jobs. Queries that persist
data write to ``output`` if given, or else to scratch space kept for the application's lifetime.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL, used as a test reference.
"""
