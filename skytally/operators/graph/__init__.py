"""Graph algorithms that take a DataFrame of `src` to `dst` links and return one row per `node`.

Where a function takes `keys`, those columns must be non-null and identify independent graphs that
are processed together.
"""
