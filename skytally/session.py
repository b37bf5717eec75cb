"""Spark session setup, the shared working directory and concurrent job execution."""

import atexit
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # A sum that overflows 64 bits must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by hub airports, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column triples the time needed to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_BYTES_PER_TASK = 64 * 1024 * 1024
_MAX_CONCURRENT_JOBS = 4


def build_session(
    master: str | None = None, conf_overrides: dict | None = None
) -> SparkSession:
    """Get or create a session with the tuned default config and any `conf_overrides`."""
    builder = SparkSession.builder.appName("skytally").config(
        map=DEFAULT_SPARK_CONF | (conf_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for `size_bytes` where adaptive query execution cannot choose it."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / _BYTES_PER_TASK)
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs in one process may leave the setting out. It then gets a temporary
    folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if urlparse(configured_dir).path.rstrip("/") not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by all executors."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="skytally-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/skytally/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so one can start while another is finishing.

    Wait for all of them, then return their results in order or raise the first failure.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
