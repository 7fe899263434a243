"""Built-in jobs: functions of ``(spark, data_dir)`` that apply operators to the input tables.

Jobs that write tables also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. If a job can be expressed in SQL, it is followed by a ``<JOB>_SQL``
constant: a DuckDB reference query that the tests compare its output against.
"""
