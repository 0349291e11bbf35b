"""Predefined queries over a directory of the standard tables.

Each query is a function of ``(spark, data_dir)`` that runs a job with the offline models and
returns its result. Output tables are written to a new scratch directory. The ``*_sql`` modules
compute the same results in DuckDB SQL as an independent check.
"""
