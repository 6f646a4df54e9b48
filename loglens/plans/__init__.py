"""Runnable jobs: each takes ``(spark, tables_folder)`` and returns a DataFrame.

A job reads its input tables by name from the folder, applies the operators
of ``loglens.operators`` with its documented parameters, and returns the
result plan without collecting it. Reference SQL constants beside a job state
the same result in DuckDB's dialect over the same tables; the tests compare
the two.
"""
