"""Transformations on DataFrames of graph links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.rows import explode_rows
from skytally.operators.pinning import Pinned


def with_reverse_links(links: DataFrame) -> DataFrame:
    """Return every link and its reverse, scanning the input once."""
    endpoints = explode_rows({"src": "src", "dst": "dst"}, {"src": "dst", "dst": "src"})
    return links.select(
        *(name for name in links.columns if name not in ("src", "dst")), endpoints
    )


def relabel_nodes(
    df: DataFrame, leaders: Pinned, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Replace the nodes in `columns` with their `leader`, leaving unmatched nodes unchanged."""
    for column in columns:
        lookup = leaders.for_join().selectExpr(
            *keys, f"node as {column}", "leader as _leader"
        )
        df = df.join(lookup, [*keys, column], "left")
        df = df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
    return df
