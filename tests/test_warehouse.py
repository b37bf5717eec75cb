"""Test warehouse table publishing and merging, and the session's shared directory."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from skytally.operators.pinning import checkpoint_with_metrics
from skytally.session import (
    changed_settings,
    run_concurrently,
    make_scratch_path,
    shared_folder,
)
from skytally.sources.files import Location
from skytally.sources.warehouse import DELETED, MAX_CHANGE_SETS, Warehouse
from tests.support.compare import assert_same_rows
from tests.support.frames import frame

SCHEMA = "ano bigint, value string"


def test_publish_overwrites_all_partitions_and_preserves_schema(spark, warehouse):
    for rows in ([(2019, "a"), (2020, "b")], [(2020, "c")]):
        warehouse.publish("years", frame(spark, rows, SCHEMA), partition_by=["ano"])
    reloaded_df = Warehouse(spark, warehouse.root).table("years")
    assert reloaded_df.dtypes == [("ano", "bigint"), ("value", "string")]
    assert_same_rows(reloaded_df, [(2020, "c")])
    assert_same_rows(spark.table("years"), [(2020, "c")])


def test_old_version_remains_readable_after_publish(spark, warehouse):
    old_df = warehouse.publish("numbers", spark.range(2))
    warehouse.publish("numbers", spark.range(5))
    assert old_df.count() == 2
    [superseded_path] = warehouse.superseded("numbers")
    assert all(Path(superseded_path).name in file for file in old_df.inputFiles())


def test_failed_write_preserves_previous_table(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.publish("numbers", failing_df)
    assert warehouse.table("numbers").count() == 2


def test_write_with_the_current_label_is_skipped(spark, warehouse):
    warehouse.publish("numbers", spark.range(2), label="january")
    assert warehouse.publish("numbers", spark.range(3), label="january").count() == 2
    assert (
        warehouse.merge("numbers", spark.range(4), ["id"], label="january").count() == 2
    )
    assert warehouse.publish("numbers", spark.range(5), label="february").count() == 5


def test_merge_applies_upserts_and_deletes_before_and_after_compaction(
    spark, warehouse
):
    rng, expected = random.Random(0), {}
    for step in range(MAX_CHANGE_SETS + 2):
        keys = rng.sample([None, "", "a", "b", "c", "d"], 3)
        changes = [(key, rng.choice([step, None]), rng.random() < 0.3) for key in keys]
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
        changes_df = frame(spark, changes, f"key string, value int, {DELETED} boolean")
        assert_same_rows(
            warehouse.merge("pairs", changes_df, ["key"]), list(expected.items())
        )
    assert len(warehouse.superseded("pairs")) == MAX_CHANGE_SETS + 1


def test_registered_view_shows_merged_rows_to_another_session(spark, warehouse):
    warehouse.publish(
        "years", frame(spark, [(2019, "a")], SCHEMA), partition_by=["ano"]
    )
    warehouse.register("years", "shared")
    assert (
        spark.newSession().table("shared.years").dtypes
        == warehouse.table("years").dtypes
    )
    warehouse.merge("years", frame(spark, [(2019, "b"), (2020, "c")], SCHEMA), ["ano"])
    warehouse.register("years", "shared")
    assert_same_rows(
        spark.newSession().table("shared.years"), [(2019, "b"), (2020, "c")]
    )


def test_file_is_overwritten_when_plain_rename_fails(spark, tmp_path):
    (tmp_path / "pointer").write_text("old")
    location = Location(spark, tmp_path / "pointer")
    location._storage = Mock(wraps=location._storage, rename=Mock(return_value=False))
    location.write_text("new")
    assert [file.read_text() for file in tmp_path.iterdir()] == ["new"]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_unknown_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="missing"):
        warehouse.table("missing")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    shared_folder(spark)
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with changed_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first_path, second_path = (
                make_scratch_path(spark, "trial") for _ in range(2)
            )
    assert first_path != second_path
    assert Path(first_path).is_relative_to(tmp_path)


def test_checkpoint_collects_metrics_and_truncates_lineage(spark):
    checkpointed = checkpoint_with_metrics(
        spark.range(10).withColumn("noise", F.rand()), most=F.max("id")
    )
    assert (checkpointed.rows, checkpointed.small, checkpointed.metrics) == (
        10,
        True,
        {"most": 9},
    )
    assert b"ReliableCheckpointRDD" in checkpointed.frame.rdd.toDebugString()


@pytest.mark.parametrize("holder", ["{}", "array(struct({}))", "map(1, {})"])
def test_size_estimate_accounts_for_long_strings(spark, holder):
    long_string_expr = "repeat('x', 1000000 + int(id))"
    assert not checkpoint_with_metrics(
        spark.range(40).selectExpr(f"{holder.format(long_string_expr)} as value")
    ).small


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
