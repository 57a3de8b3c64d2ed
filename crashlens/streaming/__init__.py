"""Structured Streaming jobs that incrementally update tables, metrics and models.

Each `*_job` function takes streaming DataFrames and a folder and returns a `StreamJob`. A job
restarted on the same folder resumes from its checkpoint without losing or duplicating rows.
Each `stream_*` function runs a job over a folder of stored tables and returns the final result.
"""
