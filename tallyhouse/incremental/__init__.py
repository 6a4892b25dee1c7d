"""Incremental loads that keep tables up to date without a full rebuild.

Every update is idempotent: rerunning it, even after a partial failure, has the same effect as a
single successful run.
"""
