"""Built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that persist data write to the `store` directory, or by default to a new one under `spark.checkpoint.dir`.
Each module's companion `_sql` module defines the equivalent queries in DuckDB SQL.
"""
