"""Repair and log the issues that the audits report, without modifying the raw or staging layers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import blank_to_null, all_non_empty, parse_decimal_comma
from skytally.functions.rows import explode_rows
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import Pinned, checkpoint_with_metrics, checkpoint_state
from skytally.plans.layers.staging import stage
from skytally.schema import (
    CARRIER,
    DESTINATION,
    MEASURE_COLUMNS,
    FILING_KEYS,
    INTEGER_COLUMNS,
    ORIGIN,
    STAGED_COLUMNS,
    STAGED_NAMES,
    YEAR,
)
from skytally.sources.tables import read_table
from skytally.sources.warehouse import Warehouse

REPAIRED_TABLE = "repaired_flights"
REPAIR_LOG_TABLE = "repair_log"

_DOUBLE_COLUMNS = [name for name in MEASURE_COLUMNS if name not in INTEGER_COLUMNS]
_ENTITY_TYPE_BY_CODE_COLUMN = {
    CARRIER: "carrier",
    ORIGIN: "airport",
    DESTINATION: "airport",
}


def _get_name_column(code_column: str) -> str:
    return code_column.replace("sigla", "nome")


def _normalize_raw_rows(raw: DataFrame) -> DataFrame:
    """Stage rows, parse decimal commas and normalize codes, keeping the original values in `raw`."""
    repairable_columns = {
        old: new
        for old, new in STAGED_NAMES.items()
        if new in (*_DOUBLE_COLUMNS, *_ENTITY_TYPE_BY_CODE_COLUMN)
    }
    raw_values = F.struct(
        *(F.col(old).alias(new) for old, new in repairable_columns.items())
    )
    parsed_decimals = {
        f"{name}_comma": parse_decimal_comma(f"raw.{name}") for name in _DOUBLE_COLUMNS
    }
    measures = {name: F.coalesce(name, f"{name}_comma") for name in _DOUBLE_COLUMNS}
    codes = {
        name: F.translate(blank_to_null(name), ascii_lowercase, ascii_uppercase)
        for name in _ENTITY_TYPE_BY_CODE_COLUMN
    }
    return (
        stage(raw.withColumn("raw", raw_values))
        .withColumns(parsed_decimals)
        .withColumns(measures | codes)
    )


def _build_unique_code_lookup(flights: DataFrame) -> Pinned:
    """Map each carrier or airport name to its `code`, where that code is unique within the year."""
    entity_exprs = (
        {"kind": f"'{k}'", "name": _get_name_column(c), "code": c}
        for c, k in _ENTITY_TYPE_BY_CODE_COLUMN.items()
    )
    name_code_pairs = flights.select(YEAR, explode_rows(*entity_exprs)).filter(
        all_non_empty("name", "code")
    )
    codes = aggregate_by(
        name_code_pairs, [YEAR, "kind", "name"], code=F.min("code"), last=F.max("code")
    )
    return checkpoint_with_metrics(codes.filter("code = last"))


def _fill_missing_codes(flights: DataFrame) -> DataFrame:
    """Fill missing codes by name lookup. Only the few rows with a missing code are joined."""
    code_lookup = _build_unique_code_lookup(flights)
    incomplete_rows = flights.filter(~all_non_empty(*_ENTITY_TYPE_BY_CODE_COLUMN))
    for code_column, entity_type in _ENTITY_TYPE_BY_CODE_COLUMN.items():
        entity_codes = code_lookup.for_join().filter(F.col("kind") == entity_type)
        entity_codes = entity_codes.select(
            YEAR, F.col("name").alias(_get_name_column(code_column)), "code"
        )
        incomplete_rows = incomplete_rows.join(
            entity_codes, [YEAR, _get_name_column(code_column)], "left"
        )
        incomplete_rows = incomplete_rows.withColumn(
            code_column, F.coalesce(code_column, "code")
        ).drop("code")
    return flights.filter(all_non_empty(*_ENTITY_TYPE_BY_CODE_COLUMN)).unionByName(
        incomplete_rows
    )


def _build_change_log_entries() -> Column:
    def build_entry(name: str, has_changed: Column) -> Column:
        old_value = F.col("raw")[name].alias("raw_text")
        new_value = F.col(name).cast("string")
        entry = F.struct(
            F.lit(name).alias("column_name"), old_value, new_value.alias("new_value")
        )
        return F.when(has_changed, entry)

    measure_entries = (
        build_entry(name, F.isnotnull(f"{name}_comma")) for name in _DOUBLE_COLUMNS
    )
    code_entries = (
        build_entry(name, ~F.col(name).eqNullSafe(F.col("raw")[name]))
        for name in _ENTITY_TYPE_BY_CODE_COLUMN
    )
    return F.array_compact(F.array(*code_entries, *measure_entries))


def repair_filings(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Publish and return the repaired rows, and publish a log with one row per changed value.

    Measures with a decimal comma are parsed. Codes are trimmed and uppercased, and a missing code is
    looked up by name if that name had exactly one code in the year. Identical rows are then
    deduplicated, with their counts in `source_rows` and `repaired_rows`; conflicting versions of a
    filing are all retained.
    """
    cleaned_rows = _fill_missing_codes(_normalize_raw_rows(raw))
    checkpoint = checkpoint_state(
        cleaned_rows.select(
            *STAGED_COLUMNS, _build_change_log_entries().alias("changes")
        )
    )
    warehouse.publish(
        REPAIR_LOG_TABLE, checkpoint.frame.select(*FILING_KEYS, F.inline("changes"))
    )
    counts = {
        "source_rows": F.count("*"),
        "repaired_rows": F.count_if(F.size("changes") > 0),
    }
    repaired = warehouse.publish(
        REPAIRED_TABLE, aggregate_by(checkpoint.frame, STAGED_COLUMNS, **counts)
    )
    checkpoint.release()
    return repaired


def run_filing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse decimal commas, repair malformed codes, deduplicate filings and log every change."""
    return repair_filings(
        Warehouse.scratch(spark), read_table(spark, data_dir, "flight_stats")
    )
