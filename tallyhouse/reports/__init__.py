"""Reports built on the sales model.

Each report takes ``(spark, data_dir)``. Given the root of a refreshed lake, it reads the persisted
silver and gold tables. Given a directory of extracts, it cleans only the required tables at
query time.
"""
