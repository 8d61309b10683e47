"""Whole batch jobs and the named queries built on them.

Each query is a function ``(spark, folder) -> DataFrame`` reading the tables
stored in ``folder``; each job entry point (``run_*``) reads real files from
an input path and writes its results to an output path.
"""
