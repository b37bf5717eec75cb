"""Year-over-year comparison of aggregated values."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.periods import next_year
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.schema import YEAR


def compare_year_over_year(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate non-null `value_col` values by year and key as `current`, with the prior year's
    aggregate as `previous`. Either is null if the key is absent in that year.

    Years that have no rows, or follow a year without rows, are excluded so that missing data is
    not mistaken for closures. Each row is exploded into its own year and the next, which avoids
    scanning the input twice for a self-join.
    """
    is_current = F.col("_is_current")
    exploded = df.withColumn(
        "_is_current", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    year_pairs = aggregate_by(
        exploded.withColumn(
            YEAR, F.when(is_current, F.col(YEAR)).otherwise(next_year())
        ),
        [YEAR, *keys],
        current=agg_func(F.when(is_current, F.col(value_col))),
        previous=agg_func(F.when(~is_current, F.col(value_col))),
    )
    key_counts = {
        "_current_keys": F.count("current"),
        "_previous_keys": F.count("previous"),
    }
    year_pairs = with_group_totals(
        checkpoint_with_metrics(year_pairs), [YEAR], **key_counts
    ).frame
    return year_pairs.filter("_current_keys > 0 and _previous_keys > 0").drop(
        *key_counts
    )
