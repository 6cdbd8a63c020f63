"""Streaming jobs that consume Parquet files from a landing folder.

Each `start_*` function starts a Structured Streaming query and returns it. Checkpoints are stored in the
workspace, so a restarted job resumes where it stopped without losing or duplicating records.
"""
