"""End-to-end jobs over stored tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the feeds it needs
from ``tables_dir`` and returns its result lazily. The ``*_SQL`` constants beside a job state the
same result in plain SQL over tables of the same names, for checking the job with another engine.
"""
