"""Batch jobs, with one package per subject area.

In each package, ``queries`` contains runnable functions that take ``(spark, data_dir)``, and ``sql``
contains independent DuckDB SQL reference implementations that the tests compare them against.
"""
