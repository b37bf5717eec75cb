"""Name history for each carrier code, and lineage of the codes used by the same company."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.cells import blank_to_null, all_non_empty
from skytally.functions.periods import month_start_date, is_valid_period, month_number
from skytally.operators.aggregates import first_per_key, aggregate_by, with_group_totals
from skytally.operators.graph.components import connected_components
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import read_flights
from skytally.schema import CARRIER, CARRIER_NAME, YEAR


def build_carrier_name_history(flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per carrier code from each reported month's most frequent name."""
    valid_flights = flights.filter(
        all_non_empty(CARRIER, CARRIER_NAME) & is_valid_period()
    )
    name_counts = aggregate_by(
        valid_flights,
        [CARRIER, month_number().alias("month"), CARRIER_NAME],
        n=F.count("*"),
    )
    monthly_names = first_per_key(
        name_counts, [CARRIER, "month"], F.struct(-F.col("n"), CARRIER_NAME)
    )
    carrier_window = Window.partitionBy(CARRIER).orderBy("month")
    name_changed = (
        ~F.lag(CARRIER_NAME).over(carrier_window).eqNullSafe(F.col(CARRIER_NAME))
    )
    monthly_names = monthly_names.withColumn("renamed", name_changed)
    name_versions = aggregate_by(
        monthly_names.withColumn("run", F.count_if("renamed").over(carrier_window)),
        [CARRIER, "run", CARRIER_NAME],
        month=F.min("month"),
        months=F.count("*"),
    )
    return name_versions.select(
        CARRIER,
        month_start_date(F.col("month")).alias("valid_from"),
        CARRIER_NAME,
        F.lead(month_start_date(F.col("month"))).over(carrier_window).alias("valid_to"),
        "months",
    )


def build_carrier_lineage(flights: DataFrame) -> DataFrame:
    """Group carrier codes into connected components by shared name, ignoring case and padding.

    Each code is linked only to the lowest code that used the same name, so the edge count is linear
    rather than quadratic in the number of codes sharing a name.
    """
    year_aggs = {"first_year": F.min("first_year"), "last_year": F.max("last_year")}
    valid_flights = flights.filter(all_non_empty(CARRIER))
    carrier_names = aggregate_by(
        valid_flights,
        [CARRIER, CARRIER_NAME],
        first_year=F.min(YEAR),
        last_year=F.max(YEAR),
    )
    carrier_names = checkpoint_with_metrics(
        carrier_names.withColumn(CARRIER_NAME, F.lower(blank_to_null(CARRIER_NAME)))
    )
    non_null_names = carrier_names.transform(lambda df: df.dropna(subset=CARRIER_NAME))
    edges = with_group_totals(non_null_names, [CARRIER_NAME], dst=F.min(CARRIER)).frame
    edges = edges.withColumnRenamed(CARRIER, "src").filter("src != dst")
    components = connected_components(edges, []).withColumnRenamed("node", CARRIER)

    codes = aggregate_by(carrier_names.frame, [CARRIER], **year_aggs).join(
        components, CARRIER, "left"
    )
    codes = codes.select(
        CARRIER, F.coalesce("component", CARRIER).alias("lineage"), *year_aggs
    )
    lineages = with_group_totals(
        checkpoint_with_metrics(codes), ["lineage"], codes=F.count("*"), **year_aggs
    ).frame
    return lineages.select(CARRIER, "lineage", "codes", *year_aggs)


def run_carrier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names used by each carrier code, with their validity periods."""
    return build_carrier_name_history(read_flights(spark, data_dir))


def run_carrier_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the carrier codes that belong to one company."""
    return build_carrier_lineage(read_flights(spark, data_dir))
