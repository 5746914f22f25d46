"""Batch jobs that write their results to storage: load, audit, publish, export and refresh."""
