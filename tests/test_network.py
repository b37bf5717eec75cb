"""Tests for shuffle behaviour during graph message passing."""

from itertools import permutations

from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.operators.graph.network import Network
from skytally.operators.graph.pagerank import pagerank
from skytally.session import changed_settings
from tests.support.compare import assert_same_rows
from tests.support.frames import executed_plans, frame

NODES = [f"N{n:02}" for n in range(20)]
YEARS = (1, 2)


def complete_graphs(spark):
    rows = [(year, *edge, 1) for year in YEARS for edge in permutations(NODES, 2)]
    return frame(spark, rows, "year bigint, src string, dst string, weight bigint")


def test_messages_from_one_bucket_to_a_node_share_one_partition(
    spark, nothing_is_small
):
    network = Network.of(complete_graphs(spark), ["year"])

    def count_tasks(state_df):
        messages_df = network.send(state_df, senders="true").withColumn(
            "task", F.spark_partition_id()
        )
        task_count = F.size(F.collect_set("task"))
        return aggregate_by(
            messages_df, network.node_key, tasks=task_count, changed=F.lit(False)
        )

    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        state_df = network.settle(network.nodes.frame, count_tasks).frame
    assert_same_rows(state_df.select("tasks"), [(1,)] * len(YEARS) * len(NODES))


def test_iterations_reuse_cached_edges_and_restore_session_state(spark, either_size):
    initial_conf = spark.conf.getAll
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with executed_plans(spark) as plans:
        scores_df = pagerank(complete_graphs(spark), ["year"])
    iteration_plans = [plan for plan in plans if "changed" in plan and "share#" in plan]
    assert iteration_plans
    for plan in iteration_plans:
        assert "InMemoryTableScan" in plan
        assert "SortMergeJoin" not in plan and "BroadcastExchange" not in plan
    assert spark.conf.getAll == initial_conf
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    assert_same_rows(
        scores_df, [(year, node, 1 / len(NODES)) for year in YEARS for node in NODES]
    )
