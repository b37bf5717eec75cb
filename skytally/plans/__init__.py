"""Batch jobs, grouped by subject area.

Each module defines DataFrame-to-DataFrame transformations. Each transformation has a
`run_<job>(spark, data_dir)` entry point that applies it to the input tables in a data directory.
"""
