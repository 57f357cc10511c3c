"""Column expressions. None triggers a job, uses a Python UDF or depends on the session time zone."""
