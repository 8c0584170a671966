"""Predefined queries, each taking a SparkSession and a directory of source tables.

A query runs all its upstream jobs from the raw sources in a new scratch folder. To persist
outputs between runs, call the jobs in ``tickerloom.plans`` with your own output directories.

The companion ``*_sql`` modules define equivalent DuckDB SQL, used as a reference in tests.
"""
