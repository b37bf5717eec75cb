"""Ordinary least squares for many groups at once, in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by

# A feature is collinear if earlier features leave less than this share of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit each group and return `observations`, `intercept` and one `<feature>_slope` per feature.

    Rows are aggregated to means and covariances, and the normal equations are solved by
    Gauss-Jordan elimination in column expressions. A constant or collinear feature gets slope 0,
    which does not affect the fitted values.
    """
    terms = [*feature_cols, target_col]
    num_features = len(feature_cols)
    matrix_indices = [
        (row, column)
        for row in range(num_features)
        for column in range(num_features + 1)
    ]
    equations = aggregate_by(
        df,
        keys,
        observations=F.count("*"),
        **{f"mean_{index}": F.avg(term) for index, term in enumerate(terms)},
        **{
            f"variance_{index}": F.covar_pop(term, term)
            for index, term in enumerate(feature_cols)
        },
        **{
            f"m_{i}_{j}": F.covar_pop(terms[min(i, j)], terms[max(i, j)])
            for i, j in matrix_indices
        },
    )
    for p in range(num_features):
        is_valid_pivot = f"m_{p}_{p} > {_COLLINEARITY_TOLERANCE} * greatest(variance_{p}, {_COLLINEARITY_TOLERANCE})"
        pivot_row = [
            f"if({is_valid_pivot}, m_{p}_{j} / m_{p}_{p}, 0d)"
            for j in range(num_features + 1)
        ]
        reduced = {
            f"m_{i}_{j}": f"m_{i}_{j} - m_{i}_{p} * {pivot_row[j]}"
            for i, j in matrix_indices
        }
        reduced |= {f"m_{p}_{j}": value for j, value in enumerate(pivot_row)}
        equations = equations.withColumns(
            {name: F.expr(value) for name, value in reduced.items()}
        )
    feature_contribution = " + ".join(
        f"m_{index}_{num_features} * mean_{index}" for index in range(num_features)
    )
    slopes = (
        f"m_{index}_{num_features} as {name}_slope"
        for index, name in enumerate(feature_cols)
    )
    intercept = f"mean_{num_features} - ({feature_contribution}) as intercept"
    return equations.selectExpr(*keys, "observations", intercept, *slopes)
