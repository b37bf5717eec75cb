"""Find each group's heavy hitters in a single pass with a bounded shuffle size.

Each task keeps a weighted Misra-Gries summary per group. Summaries can be merged without
losing their error bound (Agarwal et al., "Mergeable summaries", 2012).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics

_BUFFERED_ROWS = 50_000


def find_heavy_hitters(
    df: DataFrame,
    keys: Sequence[str],
    item_cols: Sequence[str],
    weight_col: str,
    min_share: float,
    max_error: float,
) -> DataFrame:
    """Return the items that account for at least `min_share` of their group's total weight.

    Keys and items must be non-null, and `weight_col` must hold positive integers. The result has
    the exact `group_weight` and an `estimate` that never overcounts and undercounts by at most
    `max_error` times the group weight. Every item at or above `min_share` is returned, and none
    below `min_share - max_error`.
    """
    keys, item_cols, max_counters = (
        list(keys),
        list(item_cols),
        round(1 / max_error) + 1,
    )

    def merge_and_prune(chunks: list[pd.DataFrame]) -> pd.DataFrame:
        """Merge the chunks and prune each group to at most `max_counters` counters.

        The largest counter that does not fit is subtracted from every counter in its group.
        """
        merged = (
            pd.concat(chunks)
            .groupby(keys + item_cols, as_index=False, sort=False)
            .sum()
        )
        estimates = merged["estimate"].to_numpy(copy=True)
        for indices in merged.groupby(keys, sort=False).indices.values():
            if len(indices) > max_counters:
                estimates[indices] -= np.partition(
                    estimates[indices], -max_counters - 1
                )[-max_counters - 1]
        return merged.assign(estimate=estimates)[estimates > 0]

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks, group_totals = [], None
        for batch in batches:
            group_totals = (
                pd.concat([group_totals, batch[[*keys, "estimate"]]])
                .groupby(keys, as_index=False)
                .sum()
            )
            chunks.append(batch)
            if sum(map(len, chunks)) > max(2 * len(chunks[0]), _BUFFERED_ROWS):
                chunks = [merge_and_prune(chunks)]
        if chunks:
            yield merge_and_prune(chunks).assign(seen=0)
            yield group_totals.assign(
                seen=group_totals["estimate"], estimate=0, **dict.fromkeys(item_cols)
            )

    weighted_items = df.select(
        *keys, *item_cols, F.col(weight_col).cast("long").alias("estimate")
    )
    schema = weighted_items.selectExpr("*", "estimate as seen").schema.toNullable()
    summaries = weighted_items.mapInPandas(summarise_partition, schema)
    merged = aggregate_by(
        summaries, keys + item_cols, estimate=F.sum("estimate"), seen=F.sum("seen")
    )
    merged = with_group_totals(
        checkpoint_with_metrics(merged), keys, group_weight=F.sum("seen")
    ).frame
    heavy_hitters = merged.where(
        F.col("estimate") > max(min_share - max_error, 0) * F.col("group_weight")
    )
    return heavy_hitters.select(*keys, *item_cols, "group_weight", "estimate")
