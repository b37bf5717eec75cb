"""Multi-source breadth-first search, with roots, nodes and links partitioned across tasks.

Roots are partitioned by `lane` and indexed by `seat`; nodes are partitioned by `block` and indexed
by `slot`. A panel is one (lane, block) tile of the root-by-node matrix, and a cell is one (root,
node) entry. A panel's cells are packed into a single row, as are the links from one block to
another. Spark co-locates them with shuffles; a task holds one panel and its block's outgoing links,
and no data is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.operators.aggregates import aggregate_by
from skytally.operators.joins import join_role_playing_dimension
from skytally.operators.pinning import Pinned, checkpoint_with_metrics, checkpoint_state
from skytally.session import estimate_task_count
from skytally.shipping import ship_package

BLOCK_NODES = 8192
LANE_ROOTS = 128

_BLOCK_LINKS = 4_000_000
_BYTES_PER_LINK = 16
_PANEL_KEYS = ["lane", "block"]

_Arrays = Iterator[tuple[int, *tuple[np.ndarray, ...]]]


def _assign_node_groups(
    nodes: DataFrame, num_groups: int, group_col: str, index_col: str
) -> DataFrame:
    """Hash each `node` into one of `num_groups` groups and assign it a zero-based index there."""
    grouped = nodes.withColumn(
        group_col, F.pmod(F.xxhash64(F.lit(group_col), "node"), F.lit(num_groups))
    )
    window = Window.partitionBy(group_col).orderBy("node")
    return grouped.withColumn(index_col, F.row_number().over(window) - 1)


def _packed(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Return one row per key, collecting `columns` into parallel arrays sorted by the first."""
    collected = aggregate_by(
        df, keys, items=F.sort_array(F.collect_list(F.struct(*columns)))
    )
    return collected.select(*keys, *(f"items.{name}" for name in columns))


def _flatten_column(panel: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(panel[column]).to_numpy()


def _propagate_values(panel: pa.Table, slots: int) -> _Arrays:
    """Propagate the panel's `values` along its links and yield their sums per destination block."""
    cells = _flatten_column(panel, "cells")
    if not cells.size:
        return
    values = np.zeros((cells.max() // slots + 1, slots))
    values.put(cells, _flatten_column(panel, "values"))
    active_slots = values.any(axis=0)
    for block, senders, receivers in zip(
        panel["to_block"], panel["sender"], panel["receiver"]
    ):
        if (
            block.is_valid
            and (active_links := active_slots[senders.values.to_numpy()]).any()
        ):
            sources = senders.values.to_numpy()[active_links].astype(np.intp)
            targets, offsets = np.unique(
                receivers.values.to_numpy()[active_links], return_index=True
            )
            sums = np.stack(
                [
                    np.add.reduceat(root_values.take(sources), offsets)
                    for root_values in values
                ]
            )
            root_indices, target_indices = sums.nonzero()
            yield block.as_py(), root_indices * slots + targets[target_indices], sums[
                root_indices, target_indices
            ]


def _reach(panel: pa.Table, slots: int) -> _Arrays:
    """Yield the next BFS frontier: newly visited cells and their shortest-path counts."""
    visited = _flatten_column(panel, "cells")
    path_counts = np.bincount(
        _flatten_column(panel, "reached"),
        _flatten_column(panel, "sent"),
        visited.max(initial=0) + 1,
    )
    path_counts[visited] = 0
    if (cells := np.flatnonzero(path_counts)).size:
        yield panel["block"][0].as_py(), cells, path_counts[cells]


def _compute_dependencies(panel: pa.Table, slots: int, at_roots: bool) -> _Arrays:
    """Yield a BFS level's per-path dependencies to propagate backwards, along with each node's sum
    of dependencies and sum of squared dependencies.
    """
    cells = _flatten_column(panel, "cells")
    path_counts = _flatten_column(panel, "values")
    if not cells.size:
        return
    successor_sums = np.bincount(
        _flatten_column(panel, "reached"),
        _flatten_column(panel, "sent"),
        cells.max() + 1,
    )
    root_indices, node_indices = np.divmod(cells, slots)
    flow = (
        _flatten_column(panel, "weight")[node_indices]
        + path_counts * successor_sums[cells]
    )
    # A root is an intermediate node only for leaves collapsed into it, and lies on all their paths.
    search_counts = _flatten_column(panel, "folded" if at_roots else "searches")[
        root_indices
    ]
    dependency = flow - (2 if at_roots else 1)
    sums = (
        np.bincount(node_indices, search_counts * dependency**power) for power in (1, 2)
    )
    yield panel["block"][0].as_py(), cells, flow / path_counts, *sums


@dataclass(frozen=True)
class BlockGraph:
    """A block-partitioned undirected graph.

    `nodes` are split into `blocks` blocks of at most `slots` nodes each, and `links` are packed
    into one row per source and destination block.
    """

    nodes: Pinned
    links: Pinned
    blocks: int
    slots: int

    @classmethod
    def of(
        cls, nodes: Pinned, links: Pinned, block_nodes: int = BLOCK_NODES
    ) -> "BlockGraph":
        """Partition `nodes` (with `node` and `weight`) and the links between them into blocks.

        `links` must contain both directions of each link.
        """
        ship_package(nodes.frame.sparkSession)
        num_blocks = math.ceil(
            max(2, nodes.rows / block_nodes, links.rows / _BLOCK_LINKS)
        )
        nodes = checkpoint_with_metrics(
            _assign_node_groups(nodes.frame, num_blocks, "block", "slot"),
            last=F.max("slot"),
        )
        node_positions = nodes.for_join().select("node", "block", "slot")
        roles = {"src": ["block", "sender"], "dst": ["to_block", "receiver"]}
        indexed_links = join_role_playing_dimension(
            links.frame, node_positions, roles, "inner"
        )
        packed_links = checkpoint_state(
            _packed(indexed_links, ["block", "to_block"], "receiver", "sender")
        )
        return cls(nodes, packed_links, num_blocks, (nodes.metrics["last"] or 0) + 1)

    def dependencies(self, roots: Pinned) -> Pinned:
        """Return each node's dependency `sum` and sum of `squares`, keyed by `block` and `slot`.

        Each root `node` is weighted by its number of `searches`, of which `folded` are on behalf of
        collapsed leaf nodes.
        """
        num_lanes = max(1, math.ceil(roots.rows / LANE_ROOTS))
        slots = self.slots
        all_lanes = F.explode(F.expr(f"sequence(0L, {num_lanes - 1}L)"))
        links = self.links.frame.withColumn("lane", all_lanes)
        # AQE sizes partitions by bytes alone, which greatly underestimates a panel's compute cost.
        num_tasks = estimate_task_count(
            links.sparkSession, roots.rows * self.links.size // _BYTES_PER_LINK
        )
        num_tasks = min(num_tasks, num_lanes * self.blocks)

        def map_panels(func: Callable, columns_ddl: str, *dfs: DataFrame) -> DataFrame:
            spark_schema = StructType.fromDDL(f"lane long, block long, {columns_ddl}")
            arrow_schema = to_arrow_schema(spark_schema)

            def process_panel(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                panel = pa.Table.from_batches(batches)
                for block, *arrays in func(panel, slots):
                    row = [panel["lane"][0].as_py(), block, *arrays]
                    yield pa.record_batch(
                        [[value] for value in row], arrow_schema.names
                    ).cast(arrow_schema)

            combined = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), dfs
            )
            return (
                combined.repartition(num_tasks, *_PANEL_KEYS)
                .groupBy(*_PANEL_KEYS)
                .applyInArrow(process_panel, spark_schema)
            )

        def propagate(level: Pinned) -> DataFrame:
            values = level.frame.select(*_PANEL_KEYS, "cells", "values")
            return map_panels(
                _propagate_values,
                "reached array<int>, sent array<double>",
                values,
                links,
            )

        # `seat` is an array index, so drop roots outside the graph first to keep it contiguous.
        indexed_roots = checkpoint_with_metrics(
            _assign_node_groups(
                roots.frame.join(self.nodes.for_join(), "node"),
                num_lanes,
                "lane",
                "seat",
            )
        )
        root_cells = indexed_roots.frame.selectExpr(
            *_PANEL_KEYS, f"seat * {slots} + slot as cells", "1d as values"
        )
        levels = [checkpoint_state(_packed(root_cells, _PANEL_KEYS, "cells", "values"))]
        level_ddl = "cells array<int>, values array<double>"
        while levels[-1].rows:
            # The graph is undirected, so any already visited neighbour is in the last two levels.
            visited = (
                level.frame.select(*_PANEL_KEYS, "cells") for level in levels[-2:]
            )
            levels.append(
                checkpoint_state(
                    map_panels(_reach, level_ddl, propagate(levels[-1]), *visited)
                )
            )

        weights = _packed(self.nodes.frame, ["block"], "slot", "weight").drop("slot")
        search_counts = _packed(
            indexed_roots.frame, ["lane"], "seat", "searches", "folded"
        ).drop("seat")
        factors = checkpoint_state(
            weights.withColumn("lane", all_lanes).join(search_counts, "lane")
        )
        dependency_ddl = f"{level_ddl}, sum array<double>, squares array<double>"
        processed_levels = [levels.pop()]
        for level in reversed(levels):
            compute_dependencies = partial(
                _compute_dependencies, at_roots=level is levels[0]
            )
            inputs = (level.frame, factors.frame, propagate(processed_levels[-1]))
            processed_levels.append(
                level.replaced_by(
                    map_panels(compute_dependencies, dependency_ddl, *inputs)
                )
            )

        partial_sums = self.nodes.frame.selectExpr(
            "block", "slot", "0d as sum", "0d as squares"
        )
        for level in processed_levels[1:]:
            by_slot = level.frame.select(
                "block", F.posexplode(F.arrays_zip("sum", "squares"))
            )
            partial_sums = partial_sums.union(by_slot.select("block", "pos", "col.*"))
        sums = checkpoint_state(sum_dependencies(partial_sums))
        for checkpoint in (factors, *processed_levels):
            checkpoint.release()
        return sums


def sum_dependencies(partial_sums: DataFrame) -> DataFrame:
    """Aggregate the partial `sum` and `squares` into totals for each node."""
    return aggregate_by(
        partial_sums, ["block", "slot"], sum=F.sum("sum"), squares=F.sum("squares")
    )
