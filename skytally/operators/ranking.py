"""Exact ranks, row numbers and running totals that never sort a large group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.measures import null_to_zero
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.joins import join_null_safe
from skytally.operators.pinning import Pinned, checkpoint_with_metrics

_SALT_BUCKETS = 256
_BINS_PER_UNIT = 512
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort keys as used by all exports: strings by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first `limit` rows, numbered from 1 in `rank_col`.

    `order_by` must be a total order. Spark applies the limit to each input partition before the
    shuffle, but only up to `windowGroupLimitThreshold`. Larger limits are first applied to salted
    buckets of each group instead.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
    return rank_and_limit(df, *keys).withColumn(rank_col, F.col(rank_col).cast("long"))


def with_running_totals(
    pinned: Pinned,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> Pinned:
    """Add a per-group running total of each non-null value, including the current row.

    `order_by` must be a total order within each group. A large DataFrame is range-partitioned;
    each range is summed independently and then offset by the totals of the preceding ranges.
    """

    def build_running_sums(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {name: F.sum(value).over(window) for name, value in values.items()}

    def add_totals_by_range(df: DataFrame) -> DataFrame:
        # Range bounds are sampled, so checkpoint to give both branches the same partitioning.
        partitioned = df.repartitionByRange(*keys, *order_by)
        partitioned = checkpoint_with_metrics(
            partitioned.withColumn("_range", F.spark_partition_id())
        ).frame
        range_keys = [*keys, "_range"]
        preceding_window = Window.partitionBy(*keys).orderBy("_range")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        range_totals = aggregate_by(
            partitioned,
            range_keys,
            **{name: F.sum(value) for name, value in values.items()},
        )
        preceding_totals = F.struct(
            *(
                null_to_zero(F.sum(name).over(preceding_window)).alias(name)
                for name in values
            )
        )
        offsets = checkpoint_with_metrics(
            range_totals.select(*range_keys, preceding_totals.alias("_before"))
        )
        totals = {
            name: F.col("_before")[name] + local_sum
            for name, local_sum in build_running_sums(*range_keys).items()
        }
        joined = join_null_safe(partitioned, offsets.for_join(), range_keys)
        return joined.withColumns(totals).drop("_range", "_before")

    if pinned.small:
        return pinned.transform(lambda df: df.withColumns(build_running_sums(*keys)))
    return pinned.transform(add_totals_by_range)


def with_rank(
    pinned: Pinned, keys: Sequence[str], measure_col: str, rank_col: str
) -> Pinned:
    """Add each row's rank in its group by descending `measure_col`; ties share a rank, with gaps.

    A large DataFrame is ranked using a histogram of its values, which collapses ties into one row.
    """
    if pinned.small:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(measure_col)))
        return pinned.transform(lambda df: df.withColumn(rank_col, rank.cast("long")))
    histogram_keys = [*keys, measure_col]
    histogram = checkpoint_with_metrics(
        aggregate_by(pinned.frame, histogram_keys, _ties=F.count("*"))
    )
    cumulative_counts = with_running_totals(
        histogram, keys, [F.desc(measure_col)], _through=F.col("_ties")
    )
    ranks = checkpoint_with_metrics(
        cumulative_counts.frame.select(
            *histogram_keys, (F.col("_through") - F.col("_ties") + 1).alias(rank_col)
        )
    )
    return pinned.transform(
        lambda df: join_null_safe(df, ranks.for_join(), histogram_keys)
    )


def weighted_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Return each group's exact weighted `median` and its sums of `weight_col` and `also_sum`.

    The median is the lowest value whose cumulative weight reaches half of the group's total.
    Values must be non-negative and weights must be positive integers. The first pass finds the
    median's histogram bin and the second considers only that bin's rows, so the input rows are
    never sorted or shuffled.
    """
    sums = {name: F.sum(name) for name in (weight_col, *also_sum)}
    binned = df.withColumn("_bin", F.floor(F.log1p(value_col) * _BINS_PER_UNIT))
    bins = checkpoint_with_metrics(
        aggregate_by(binned, [*keys, "_bin"], _in_bin=F.sum(weight_col), **sums)
    )
    bins = with_running_totals(bins, keys, ["_bin"], _through=F.col("_in_bin"))
    bins = with_group_totals(bins, keys, **sums).frame
    remaining_weight = F.expr(
        f"`{weight_col}` - `{weight_col}` div 2 - (_through - _in_bin)"
    )
    median_bins = checkpoint_with_metrics(
        bins.withColumn("_lacking", remaining_weight).filter(
            "_lacking between 1 and _in_bin"
        )
    )

    weighted_values = binned.select(
        *keys, "_bin", value_col, F.col(weight_col).alias("_weight")
    )
    median_bin_rows = join_null_safe(
        weighted_values, median_bins.for_join(), [*keys, "_bin"]
    )
    value_weights = checkpoint_with_metrics(
        aggregate_by(
            median_bin_rows,
            [*keys, *sums, "_lacking", value_col],
            _weight=F.sum("_weight"),
        )
    )
    value_weights = with_running_totals(
        value_weights, keys, [value_col], _reached=F.col("_weight")
    ).frame
    return aggregate_by(
        value_weights.filter("_reached >= _lacking"),
        [*keys, *sums],
        median=F.min(value_col),
    )


def sort_with_row_number(
    df: DataFrame, order_by: Sequence[Column], row_number_col: str
) -> DataFrame:
    """Sort the DataFrame globally and add consecutive row numbers from 1, in parallel.

    The result stays sorted within and across partitions. Only one row count per partition is
    collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    checkpointed = checkpoint_with_metrics(sorted_df).frame
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(checkpointed.groupBy(partition_id).count().collect())
    partition_sizes = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    start_rows = accumulate(partition_sizes, initial=1)
    start_row = F.expr(f"array({', '.join(f'{row}L' for row in start_rows)})")[
        partition_id
    ]
    offset = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return checkpointed.withColumn(row_number_col, start_row + offset).drop("_id")
