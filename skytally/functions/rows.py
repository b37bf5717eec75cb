"""Explode one row into several, avoiding the extra scan that a union would need."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: dict[str, str]) -> Column:
    """Generate one row per mapping of column names to SQL expressions. Column names must match."""
    structs = (
        ", ".join(f"{expr} as `{name}`" for name, expr in row.items()) for row in rows
    )
    return F.expr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )
