"""Structured Streaming jobs that update warehouse tables as Parquet files arrive in an inbox.

Each job has a `start_*` function that takes the warehouse, the inbox directory and `StreamOptions`.
Checkpoints are stored in the warehouse, so a restarted job resumes where it stopped.
"""
