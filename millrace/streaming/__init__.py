"""Structured Streaming jobs that read from Parquet file sources.

Each `start_` function returns the running query and stores its checkpoint and tables under one output
folder. Restarting with the same folder resumes the query without losing or duplicating rows.
"""
