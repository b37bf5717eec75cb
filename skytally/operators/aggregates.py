"""Aggregations that use map-side partial aggregation to handle groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.operators.joins import join_null_safe
from skytally.operators.pinning import Pinned, checkpoint_with_metrics


def aggregate_by(
    frame: DataFrame, keys: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Group by `keys` and alias each aggregate with its keyword name."""
    return frame.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def roll_up(
    frame: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum pre-aggregated measures to a coarser grain, ignoring null and NaN; empty sums are 0."""
    dtypes = dict(frame.dtypes)
    sums = {
        name: total(F.nanvl(name, F.lit(None)) if dtypes[name] == "double" else name)
        for name in measures
    }
    return aggregate_by(frame, keys, **sums)


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest `order_by` value per key. Values must be unique within a key."""
    first_values = {
        name: F.min_by(name, order_by) for name in frame.columns if name not in keys
    }
    return aggregate_by(frame, keys, **first_values).select(*frame.columns)


def with_group_totals(rows: Pinned, keys: Sequence[str], **measures: Column) -> Pinned:
    """Add group-level aggregates to each row. Null keys form their own group.

    A window function needs only one shuffle but sends each whole group to a single task, so it is
    used only for small DataFrames. Larger ones are aggregated and joined back.
    """
    if rows.small:
        window = Window.partitionBy(*keys)
        columns = {name: measure.over(window) for name, measure in measures.items()}
        return rows.transform(lambda frame: frame.withColumns(columns))
    totals_df = checkpoint_with_metrics(
        aggregate_by(rows.frame, keys, **measures)
    ).for_join()
    return rows.transform(
        lambda frame: join_null_safe(frame.drop(*measures), totals_df, keys)
    )
