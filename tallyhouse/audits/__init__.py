"""Data quality audits for the raw data and the transformations applied during a load.

Each audit takes ``(spark, data_dir)``, where ``data_dir`` is a directory of extracts or the root
of a refreshed lake.
"""
