"""Entry points that run each job and report on a directory of exported tables, given ``(spark, data_dir)``.

The input directory is never modified. Jobs that maintain tables run against a fresh mart under ``spark.checkpoint.dir``
and return the data written there, so they can be tested safely on real data.

A query's ``*_SQL`` constant is its reference implementation in plain DuckDB SQL; the tests compare their results.
"""
