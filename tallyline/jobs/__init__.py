"""Batch jobs that write their results: reports, loads, exports and upserts."""
