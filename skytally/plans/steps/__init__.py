"""Individual steps of the monthly refresh, for tracing a dashboard metric to its source rows.

Each job returns one intermediate result, using the same code path as the refresh.
"""
