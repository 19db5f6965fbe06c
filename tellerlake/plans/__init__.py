"""The bank's batch jobs and reports, grouped by subject.

In each package, ``queries`` binds the jobs to the tables of a data directory as functions of
``(spark, data_dir)``, and ``sql`` provides equivalent DuckDB reference queries for the tests.
"""
