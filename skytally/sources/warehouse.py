"""Named Parquet tables with atomic commits.

Every write goes to a new directory, and a small pointer file is updated only after the write has
succeeded. A failed job therefore leaves the previous version in place, and in-flight reads finish
on the version they started with. This module never deletes old versions.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.operators.aggregates import first_per_key
from skytally.operators.joins import join_null_safe
from skytally.session import changed_settings, make_scratch_path
from skytally.sources.files import Location, Scratch
from skytally.sources.tables import empty_table

DELETED = "_deleted"
MAX_CHANGE_SETS = 8


@dataclass(frozen=True)
class _TableVersion:
    """Version metadata stored in a table's pointer file."""

    schema: dict
    label: str | None = None
    snapshot: str | None = None
    change_sets: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)


class Warehouse:
    """Manages the tables under a root directory. Each table supports one writer at a time.

    Writes take an optional `label`, such as a delivery date, as an idempotency key. A write is
    skipped if its label matches the table's current one, so a restarted job does not repeat it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def exists(self, name: str) -> bool:
        """Return whether the table has been published."""
        return self._pointer(name).exists()

    def label(self, name: str) -> str | None:
        """Return the table's current label, if any."""
        version = self._version(name)
        return version.label if version else None

    def stamp(self, name: str) -> str:
        """Return a version token that changes with every write to the table, labelled or not."""
        version = self._version(name)
        return (
            " ".join([version.snapshot or "", *version.change_sets]) if version else ""
        )

    def table(self, name: str) -> DataFrame:
        """Read the current version of the table."""
        version = self._version(name)
        if version is None:
            raise LookupError(f"No table {name} has been published in {self.root}.")
        return self._read(name, version)

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(name):
            self._point_to(name, _TableVersion(schema.jsonValue()))

    def publish(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table, register it as a temporary view and return it."""
        if label is None or label != self.label(name):
            snapshot = self._write(name, df, partition_by)
            self._point_to(name, _TableVersion(df.schema.jsonValue(), label, snapshot))
        return self.expose(name)

    def publish_parts(
        self,
        df: DataFrame,
        table_col: str,
        columns_by_table: Mapping[str, Sequence[str]],
        label: str | None,
    ) -> None:
        """Overwrite several tables in one pass over `df`, routing each row to the table named in
        `table_col`. Tables are committed in the order of `columns_by_table`.
        """
        if label is None or any(label != self.label(name) for name in columns_by_table):
            sibling = Location(self.spark, f"{self.root}/{table_col}")
            # Keep one writer open per table to avoid sorting by the partition column.
            writer_conf = {
                "spark.sql.maxConcurrentOutputFileWriters": len(columns_by_table) + 1
            }
            with Scratch(self.spark, "draft", sibling) as staging_dir:
                with changed_settings(self.spark, writer_conf):
                    df.write.parquet(staging_dir.path, partitionBy=table_col)
                for name, columns in columns_by_table.items():
                    partition_dir = Location(
                        self.spark, f"{staging_dir.path}/{table_col}={name}"
                    )
                    snapshot = uuid.uuid4().hex if partition_dir.exists() else None
                    partition_dir.move_to(f"{self.root}/{name}/{snapshot}")
                    schema = df.select(*columns).schema.jsonValue()
                    self._point_to(name, _TableVersion(schema, label, snapshot))
        for name in columns_by_table:
            self.expose(name)

    def merge(
        self,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
    ) -> DataFrame:
        """Upsert rows by `keys`, deleting those whose `DELETED` column is true.

        `changes` must have at most one row per key, and key matching is null-safe. Only the changes
        are written; once `MAX_CHANGE_SETS` accumulate, they are compacted into a new snapshot.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        version = self._version(name)
        if version is None or version.snapshot is None:
            return self.publish(
                name, changes.filter(~F.col(DELETED)).drop(DELETED), label
            )
        if label is None or label != version.label:
            change_sets = [*version.change_sets, self._write(name, changes)]
            version = replace(version, change_sets=change_sets, keys=list(keys))
            if len(change_sets) >= MAX_CHANGE_SETS:
                version = self._folded(name, version)
            self._point_to(name, replace(version, label=label or version.label))
        return self.expose(name)

    def expose(self, name: str) -> DataFrame:
        """Register the table's current version as a temporary view and return it."""
        df = self.table(name)
        df.createOrReplaceTempView(name)
        return df

    def register(self, name: str, database: str) -> None:
        """Create or replace a catalog view of the table's current version for other applications."""
        cast_exprs = (
            f"cast(`{c}` as {sql_type}) as `{c}`"
            for c, sql_type in self.table(name).dtypes
        )
        version = self._version(name)
        if version.change_sets or version.snapshot is None:
            version = self._folded(name, version)
            self._point_to(name, version)
        snapshot_path = Location(
            self.spark, f"{self.root}/{name}/{version.snapshot}"
        ).full_path()
        self.spark.sql(f"create database if not exists `{database}`")
        self.spark.sql(
            f"create or replace view `{database}`.`{name}` as "
            f"select {', '.join(cast_exprs)} from parquet.`{snapshot_path}`"
        )

    def superseded(self, name: str) -> list[str]:
        """List the directories the table's current version does not use, for retention cleanup."""
        version = self._version(name)
        active_dirs = {version.snapshot, *version.change_sets} if version else set()
        entries = Location(self.spark, f"{self.root}/{name}").entries()
        return [
            entry.path
            for entry in entries
            if not entry.is_hidden and entry.name not in active_dirs
        ]

    def _pointer(self, name: str) -> Location:
        return Location(self.spark, f"{self.root}/{name}/_current.json")

    def _version(self, name: str) -> _TableVersion | None:
        text = self._pointer(name).read_text()
        return _TableVersion(**json.loads(text)) if text else None

    def _point_to(self, name: str, version: _TableVersion) -> None:
        self._pointer(name).write_text(json.dumps(asdict(version)))

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        dir_name = uuid.uuid4().hex
        df.write.parquet(
            f"{self.root}/{name}/{dir_name}", partitionBy=list(partition_by)
        )
        return dir_name

    def _folded(self, name: str, version: _TableVersion) -> _TableVersion:
        snapshot = self._write(name, self._read(name, version))
        return replace(version, snapshot=snapshot, change_sets=[])

    def _read(self, name: str, version: _TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if version.snapshot is None:
            return empty_table(self.spark, schema)

        def read_parquet(dir_name: str, read_schema: StructType) -> DataFrame:
            return self.spark.read.schema(read_schema).parquet(
                f"{self.root}/{name}/{dir_name}"
            )

        df = read_parquet(version.snapshot, schema)
        if version.change_sets:
            change_schema = StructType(list(schema)).add(DELETED, "boolean")
            change_sets = [
                read_parquet(dir_name, change_schema).withColumn("_age", F.lit(age))
                for age, dir_name in enumerate(reversed(version.change_sets))
            ]
            changes = reduce(DataFrame.union, change_sets)
            df = join_null_safe(
                df, changes.select(*version.keys), version.keys, "left_anti"
            )
            if len(change_sets) > 1:
                changes = first_per_key(changes, version.keys, "_age")
            df = df.unionByName(changes.filter(~F.col(DELETED)).drop(DELETED, "_age"))
        return df.selectExpr(*(f"`{column}`" for column in schema.names))
