"""Raw table audits that report data quality issues staging would otherwise hide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.cells import parse_decimal_comma, to_double, to_integer
from skytally.functions.measures import is_finite, total
from skytally.functions.text import normalize_text
from skytally.operators.aggregates import aggregate_by, with_group_totals
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import has_valid_period
from skytally.schema import MEASURE_COLUMNS, INTEGER_COLUMNS, RAW_COLUMNS, YEAR
from skytally.sources.tables import read_table
from skytally.sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_rows"

# The raw columns whose values become chart categories or filter choices.
CATEGORY_COLUMNS = (
    "empresa_nacionalidade",
    "natureza",
    "grupo_de_voo",
    *(
        name
        for name in RAW_COLUMNS
        if name.endswith(("_uf", "_regiao", "_pais", "_continente"))
    ),
)

_BLANK_PATTERN = r"^\s*\z"


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that staging drops, unchanged, with the first matching rejection reason."""
    reason = (
        F.when(F.col(YEAR).rlike(rf"(?i)^{YEAR}\z"), "header")
        .when(F.expr(f"concat_ws('', {', '.join(RAW_COLUMNS)}) = ''"), "empty")
        .when(to_integer(YEAR).isNull(), "bad_year")
        .otherwise("bad_month")
    )
    return raw.filter(~has_valid_period()).withColumn("reason", reason)


def profile_cast_failures(raw: DataFrame) -> DataFrame:
    """Count missing, converted and non-finite values and failed casts, per year and measure.

    For failed casts, also count and sum the decimal-comma values and report the most frequent string.
    Only failed casts keep their raw text in the first aggregation, which keeps its cardinality low.
    """
    valid_rows = raw.filter(has_valid_period()).withColumn(YEAR, to_integer(YEAR))
    cells = valid_rows.unpivot(YEAR, list(MEASURE_COLUMNS), "column_name", "text")
    is_integer = F.col("column_name").isin(*INTEGER_COLUMNS)
    cast_value = F.when(is_integer, to_integer("text").cast("double")).otherwise(
        to_double("text")
    )
    is_cast_failure = F.isnull("finite") & ~F.col("text").rlike(_BLANK_PATTERN)
    outcomes = aggregate_by(
        cells.withColumn("finite", is_finite(cast_value)),
        [
            YEAR,
            "column_name",
            "finite",
            F.when(is_cast_failure, F.col("text")).alias("lost"),
        ],
        cells=F.count("*"),
    )
    failed_text, count = F.col("lost"), F.col("cells")
    recovered_value = parse_decimal_comma("lost")
    return aggregate_by(
        outcomes,
        [YEAR, "column_name"],
        missing=total(count, F.isnull("finite") & failed_text.isNull()),
        converted=total(count, F.col("finite")),
        non_finite=total(count, ~F.col("finite")),
        failed=total(count, failed_text.isNotNull()),
        comma_cells=total(count, recovered_value.isNotNull()),
        comma_total=total(count * recovered_value),
        commonest_failure=F.min_by(
            failed_text, F.when(failed_text.isNotNull(), F.struct(-count, failed_text))
        ),
    )


def audit_categories(raw: DataFrame) -> DataFrame:
    """List each distinct category value with the most frequent spelling of its normalized form.

    Blank values and variant spellings would appear as spurious categories.
    """
    cells = raw.withColumn("staged", has_valid_period()).unpivot(
        "staged", list(CATEGORY_COLUMNS), "column_name", "raw_value"
    )
    value_counts = aggregate_by(
        cells,
        ["column_name", "raw_value"],
        row_count=F.count("*"),
        staged_count=F.count_if("staged"),
    )
    spellings = with_group_totals(
        checkpoint_with_metrics(
            value_counts.withColumn("plain", normalize_text("raw_value"))
        ),
        ["column_name", "plain"],
        usual=F.min_by("raw_value", F.struct(-F.col("row_count"), "raw_value")),
    )
    return spellings.frame.select(
        *value_counts.columns,
        F.isnull("plain").alias("blank"),
        F.when(F.isnotnull("plain"), F.col("usual")).alias("usual_value"),
    )


def run_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that staging drops, each with its rejection reason."""
    rejected = rejected_rows(read_table(spark, data_dir, "flight_stats"))
    return Warehouse.scratch(spark).publish(QUARANTINE_TABLE, rejected)


def run_cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each measure column that staging silently casts to null."""
    return profile_cast_failures(
        read_table(spark, data_dir, "flight_stats", spread=True)
    )


def run_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find header values, blanks and variant spellings in the raw category columns."""
    return audit_categories(read_table(spark, data_dir, "flight_stats"))
