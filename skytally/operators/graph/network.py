"""Pregel-style message passing until convergence, with one join and one aggregation per step.

All graphs are processed together. A high-degree node's links are salted into parts, and each
graph's parts are assigned to the fewest buckets (bands) that keep the links per band bounded. Links
are partitioned by band once and never reshuffled. Only values are shuffled: to the bands that hold
their node's links, and back, pre-aggregated to one row per band and destination node. Several steps
run in one query.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.rows import explode_rows
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import Pinned, checkpoint_state
from skytally.session import changed_settings, estimate_task_count

PART_LINKS_SETTING = "spark.skytally.partLinks"
DEFAULT_PART_LINKS = 500_000

_STEPS_PER_QUERY = 8
_COPARTITION_CONF = {
    # Rows with the same band are already co-partitioned, regardless of the other join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Band sizes are bounded, so there is no skew for AQE to fix, and replanning every step is slow.
    "spark.sql.adaptive.enabled": "false",
}


def _band(keys: Sequence[str]) -> Column:
    return F.xxhash64(
        *keys, F.pmod(F.xxhash64("src") % F.col("bands") + F.col("part"), "bands")
    )


@dataclass(frozen=True)
class Network:
    """Checkpointed `links` and `nodes`, prepared for message passing.

    Each node has its `out_degree`, the number of `parts` its links are split into, and the number
    of `bands` in its graph. The bands are distributed across `tasks` partitions.

    A state DataFrame has one row per node: the `node_key` columns, the node's values, and whether
    they `changed` in the last step.
    """

    keys: Sequence[str]
    nodes: Pinned
    links: Pinned
    tasks: int

    @classmethod
    def of(cls, links: DataFrame, keys: Sequence[str]) -> "Network":
        """Build a network from `links`, keeping any extra columns. The input is scanned twice."""
        max_links = int(
            links.sparkSession.conf.get(PART_LINKS_SETTING, str(DEFAULT_PART_LINKS))
        )
        endpoints = explode_rows(
            {"node": "src", "leaves": "true"}, {"node": "dst", "leaves": "false"}
        )
        out_degree = F.count_if("leaves")
        nodes = aggregate_by(
            links.select(*keys, endpoints), [*keys, "node"], out_degree=out_degree
        )
        nodes = checkpoint_state(
            nodes.selectExpr("*", f"out_degree div {max_links} + 1 as parts")
        )
        # Add a constant grouping key so that a single graph with no keys still forms a group.
        grouped = nodes.transform(lambda df: df.withColumn("graph", F.lit(0)))
        with_link_counts = with_group_totals(
            grouped, [*keys, "graph"], links=F.sum("out_degree")
        ).frame
        bands_expr = f"links div {max_links} + 1 as bands"
        nodes = nodes.replaced_by(
            with_link_counts.selectExpr(*nodes.frame.columns, bands_expr)
        )
        lookup = nodes.for_join()
        senders = lookup.selectExpr(*keys, "node as src", "parts as src_parts", "bands")
        receivers = lookup.selectExpr(*keys, "node as dst", "parts")
        links = links.join(senders, [*keys, "src"]).join(receivers, [*keys, "dst"])
        links = links.selectExpr(
            "*", "pmod(xxhash64(dst), src_parts) as part", "false as own"
        )
        # Self-loops carry each node's previous values, so a step reads the state only once.
        self_loops = nodes.frame.selectExpr(
            *keys,
            "node as src",
            "node as dst",
            "parts",
            "bands",
            "0L as part",
            "true as own",
        )
        links = links.unionByName(self_loops, allowMissingColumns=True).withColumn(
            "band", _band(keys)
        )
        checkpointed = checkpoint_state(links.drop("src_parts", "bands"))
        return cls(
            keys,
            nodes,
            checkpointed,
            estimate_task_count(links.sparkSession, checkpointed.size),
        )

    @property
    def node_key(self) -> list[str]:
        """The grouping columns used to aggregate incoming messages."""
        return [*self.keys, "node", "parts", "bands"]

    def _placed_links(self) -> DataFrame:
        return self.links.frame.repartition(self.tasks, "band")

    def send(self, state: DataFrame, senders: str) -> DataFrame:
        """Send each node's values to itself, flagged as `own`, and also along its outgoing links
        if it satisfies the SQL predicate `senders`.
        """
        parts_expr = f"explode(sequence(0L, if({senders}, parts - 1, 0))) as part"
        outgoing = (
            state.selectExpr("*", parts_expr)
            .drop("parts")
            .withColumnRenamed("node", "src")
        )
        outgoing = outgoing.withColumn("band", _band(self.keys)).repartition(
            self.tasks, "band"
        )
        join_keys = ["band", *self.keys, "src", "part"]
        messages = outgoing.hint("shuffle_hash").join(self._placed_links(), join_keys)
        return messages.filter(f"own or ({senders})").withColumnRenamed("dst", "node")

    def settle(
        self, initial_state: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> Pinned:
        """Apply `step` until no node changes, then release the network's checkpoints."""
        settings = _COPARTITION_CONF | {"spark.sql.shuffle.partitions": self.tasks}
        with changed_settings(initial_state.sparkSession, settings):
            cached_links, state = self._placed_links().persist(), None
            try:
                while state is None or state.metrics["changes"]:
                    df = state.frame if state else initial_state
                    for _ in range(_STEPS_PER_QUERY):
                        df = step(df)
                    state = (state or self.nodes).replaced_by(
                        df, changes=F.count_if("changed")
                    )
            finally:
                cached_links.unpersist()
        self.links.release()
        return state
