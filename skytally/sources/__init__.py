"""Readers and writers: input tables, delimited text, JSON outputs and the warehouse."""
