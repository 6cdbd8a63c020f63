"""Column expressions built as Spark SQL strings. None of them triggers a job or uses a Python UDF."""
