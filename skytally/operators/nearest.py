"""Exact nearest-neighbor search on the globe, with no distance limit and no cross join.

Targets are indexed in a hierarchical grid of cubic cells around the unit sphere. Each query point
descends the levels through equi-joins, pruning cells that cannot contain its nearest target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import great_circle_km, to_unit_vector
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics

# Each level divides the cell edge by four, down to about 12 metres at the deepest level.
LEVELS = 10
TARGETS_PER_CELL = 32
_AXES = "xyz"
_ROUNDING_TOLERANCE = 1e-12


def _cell_id(level: int | str) -> Column:
    indexes = (f"floor(({axis} + 1) / 2.000001 * pow(4, {level}))" for axis in _AXES)
    return F.expr(
        " | ".join(f"shiftleft({index}, {20 * n})" for n, index in enumerate(indexes))
    )


def _distance_to_box(delta_template: str) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({delta_template.format(axis)}, 2)' for axis in _AXES)})"
    )


def find_nearest_points(
    query_points: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each query point's `nearest` target with the same `keys`, and its `distance_km`.

    Both DataFrames must have `id`, `lat` and `lon`. Ties are broken by lowest id. Query points
    whose keys match no target are dropped.
    """
    unit_vector = to_unit_vector("lat", "lon")
    unique_targets = checkpoint_with_metrics(
        aggregate_by(targets, [*keys, "lat", "lon"], id=F.min("id")).withColumns(
            unit_vector
        )
    )
    bounds = {
        f"{axis}_{agg_func.__name__}": agg_func(axis)
        for axis in _AXES
        for agg_func in (F.min, F.max)
    }
    bounding_boxes = checkpoint_with_metrics(
        aggregate_by(
            unique_targets.frame.withColumn(
                "level", F.expr(f"explode(sequence(1, {LEVELS}))")
            ),
            [
                *keys,
                "level",
                _cell_id("level - 1").alias("cell"),
                _cell_id("level").alias("child"),
            ],
            targets=F.count("*"),
            **bounds,
        ),
        crowded=F.max(F.when(F.col("targets") > TARGETS_PER_CELL, F.col("level"))),
    )
    depth = min((bounding_boxes.metrics["crowded"] or 0) + 1, LEVELS)

    min_distance = _distance_to_box("greatest({0}_min - {0}, {0} - {0}_max, 0)")
    max_distance = _distance_to_box("greatest({0} - {0}_min, {0}_max - {0})")
    upper_bound = F.min(max_distance).over(Window.partitionBy(*keys, "id"))
    query_points = query_points.select(*keys, "id", "lat", "lon").withColumns(
        unit_vector
    )
    candidate_cells = query_points.withColumn("cell", _cell_id(0))
    for level in range(1, depth + 1):
        candidate_cells = (
            candidate_cells.join(
                bounding_boxes.for_join().filter(f"level = {level}"), [*keys, "cell"]
            )
            .withColumn("_bound", upper_bound)
            .filter(min_distance <= F.col("_bound") + _ROUNDING_TOLERANCE)
            .select(*query_points.columns, F.col("child").alias("cell"))
        )

    target = F.struct("id", "lat", "lon").alias("target")
    leaf_targets = unique_targets.for_join().select(
        *keys, _cell_id(depth).alias("cell"), target
    )
    distance_km = great_circle_km("lat", "lon", "target.lat", "target.lon")
    # Compare distances at micrometre precision so that floating-point error does not break ties.
    nearest = F.col("target.id").alias("nearest")
    candidate = F.struct(
        F.rint(distance_km * 1e9), nearest, distance_km.alias("distance_km")
    )
    best_matches = aggregate_by(
        candidate_cells.join(leaf_targets, [*keys, "cell"]),
        [*keys, "id"],
        best=F.min(candidate),
    )
    return best_matches.select(*keys, "id", "best.nearest", "best.distance_km")
