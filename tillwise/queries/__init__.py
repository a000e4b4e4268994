"""Predefined queries over a directory of the shop's tables. Each query takes ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Where a DuckDB SQL equivalent
exists, it follows the query as a ``*_SQL`` constant, and the tests compare the two results.
"""
