"""Batch jobs and reports, grouped by subject.

Each has two entry points: a function that takes DataFrames or paths, and a wrapper that takes
``(spark, data_dir)`` and runs it on the standard tables in a data directory.
"""
