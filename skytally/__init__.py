"""Air-transport statistics on Spark: from delivered CSV files to marts, exports and analyses."""

__version__ = "0.1.0"
