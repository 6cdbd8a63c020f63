"""Built-in queries. Each takes a SparkSession and the folder of input tables, and returns a DataFrame.

Queries that write data use a new scratch workspace, so calls are independent of each other. Where a
query can be expressed in SQL, NAME.sql next to its code is a DuckDB reference implementation, and the
tests compare the two results.
"""
