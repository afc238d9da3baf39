"""Runnable jobs and reports.  Each takes ``(spark, tables_dir)``: it reads the
stored tables of ``tables_dir``, runs the operators, publishes what the job
publishes into the store (see ``cinerank.session.store_root``) and returns the
result as a DataFrame.

Where SQL can state a result exactly, the expected answer is given beside the
job as a ``*_SQL`` constant in DuckDB's dialect over the stored tables; the test
suite compares both.
"""
