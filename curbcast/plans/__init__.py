"""End-to-end jobs that combine sources, operators, models and sinks.

Functions that take ``(spark, data_dir)`` run on a directory of tables (see ``sources.tables``). Jobs that
write results also take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
For a module ``x.py``, ``x_sql.py`` holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
