"""Structured Streaming jobs.

Each job has a ``start_`` function, which takes streaming DataFrames and a directory for its tables
and checkpoint; a ``read_`` function that returns its current result; and a ``stream_`` function
that takes ``(spark, data_dir)`` and replays stored tables through it. When restarted on the same
directory, a job resumes from its checkpoint without data loss or duplicates.

Device clocks are too unreliable for watermarking, so by default no rows are dropped as late.
"""
