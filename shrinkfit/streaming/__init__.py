"""Structured Streaming jobs.

Each `start_...` function takes streaming DataFrames and an output folder for its tables and checkpoint, and
returns the running query. When restarted on the same folder, a job resumes from its checkpoint with exactly-once
output. No job sets a watermark, so late data is never dropped.
"""
