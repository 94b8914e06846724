"""Batch jobs and reports, with one package per subject area.

Each package implements its logic as DataFrame transformations. Its ``queries`` module binds them to
a data directory as functions of ``(spark, data_dir)``, and its ``sql`` module provides equivalent
DuckDB SQL, which the tests use as a reference.
"""
