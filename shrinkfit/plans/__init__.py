"""Batch jobs for movie ratings. A job takes DataFrames and, if it writes tables, the path of an output folder."""
