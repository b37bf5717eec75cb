"""Null-safe joins and role-playing dimension lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal.

    The result has the left columns followed by the remaining right columns.
    """
    key_struct = F.expr(f"struct({', '.join(f'`{key}`' for key in keys)})")
    sides = (side.withColumn("_keys", key_struct).drop(*keys) for side in (left, right))
    joined = DataFrame.join(*sides, "_keys", how)
    columns = dict.fromkeys([*left.columns, *joined.columns[1:]])
    select_exprs = (
        f"_keys.`{name}`" if name in keys else f"`{name}`" for name in columns
    )
    return joined.selectExpr(*select_exprs)


def join_role_playing_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    roles: Mapping[str, Sequence[str]],
    how: str = "left",
) -> DataFrame:
    """Join a dimension once per role. Its first column must be its unique key.

    `roles` maps each foreign key in `facts` to aliases for the dimension's other columns.
    """
    columns = [
        *facts.columns,
        *(alias for aliases in roles.values() for alias in aliases),
    ]
    for foreign_key, aliases in roles.items():
        facts = facts.join(dimension.toDF(foreign_key, *aliases), foreign_key, how)
    return facts.select(*columns)
