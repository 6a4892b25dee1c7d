"""Structured Streaming jobs that incrementally update a lake as files arrive.

Each ``start_`` function returns the running query. It processes the available data and stops, or
keeps running if given a trigger ``interval`` such as ``"1 minute"``. A restart on the same lake
resumes from the checkpoint. Like any job, a running stream must be the only writer to its tables.

Corrections can arrive months late, so no watermark is used. The stored tables hold the state, and
each micro-batch is merged into them idempotently.
"""
