"""Helpers for building small test inputs and inspecting query plans."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.plans.layers.staging import stage
from skytally.schema import RAW_COLUMNS, RAW_SCHEMA, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
}

_COLUMN_ALIASES = {
    "carrier": "empresa_sigla",
    "name": "empresa_nome",
    "year": "ano",
    "month": "mes",
    "origin": "aeroporto_de_origem_sigla",
    "state": "aeroporto_de_origem_uf",
    "region": "aeroporto_de_origem_regiao",
    "destination": "aeroporto_de_destino_sigla",
    "nature": "natureza",
    "paid": "passageiros_pagos",
    "free": "passageiros_gratis",
    "departures": "decolagens",
    "km": "distancia_voada_km",
}
_DEFAULT_VALUES = {
    "carrier": "C1",
    "year": 2019,
    "month": 1,
    "origin": "AAAA",
    "destination": "BBBB",
}


def make_raw_row(**cells) -> dict:
    """Build a raw row from values keyed by column name or alias, casting non-nulls to strings."""
    values = {
        _COLUMN_ALIASES.get(k, k): v
        for k, v in (_DEFAULT_VALUES | {"departures": 1} | cells).items()
    }
    assert set(values) <= set(RAW_COLUMNS)
    return {
        name: None if values.get(name) is None else str(values[name])
        for name in RAW_COLUMNS
    }


def as_line(row: dict) -> str:
    """Serialize a raw row as a semicolon-delimited line, quoting fields where needed."""
    cells = (row[name] or "" for name in RAW_COLUMNS)
    return ";".join(
        '"' + c.replace('"', '""') + '"' if set(c) & set(';"') else c for c in cells
    )


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, using Arrow to avoid running Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def staged(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a staging DataFrame from raw rows."""
    return stage(frame(spark, rows, RAW_SCHEMA))


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows as a Parquet file with the schema of an input table."""
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def parse_strict_json(text: str):
    """Parse JSON as a browser would, rejecting NaN and Infinity."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    start_id = get_next_execution_id()
    yield plans
    for execution_id in range(start_id, get_next_execution_id()):
        plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )
