"""Batch jobs that load the lake.

Functions with the signature ``(spark, data_dir, root=None)`` are job entry points. Each reads the
tables in ``data_dir``, writes under ``root`` (a new scratch directory by default) and returns the
written data or a report.
"""
