"""Filing changes between successive deliveries, and estimates of future revisions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.fingerprints import DIGEST_COLUMNS, digest_sums, with_row_digest
from skytally.functions.measures import total
from skytally.functions.periods import month_start_date, is_valid_period, month_number
from skytally.operators.aggregates import first_per_key, aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import stage
from skytally.schema import (
    CARRIER,
    DELIVERY_DATE,
    FILING_KEYS,
    FILING_VALUE_COLUMNS,
    PAID_PASSENGERS,
    PERIOD_KEYS,
)
from skytally.sources.tables import (
    date_array_literal,
    delivery_dates,
    next_delivery_date,
    read_table,
)


def delivery_diff(archive: DataFrame) -> DataFrame:
    """Return the filings that each delivery added, removed or revised relative to the previous one.

    Each row has weight +1 in its own delivery and -1 in the next. One aggregation of row digests then
    compares consecutive deliveries on all columns, without a join or shuffling the full rows.
    """
    delivery_calendar = date_array_literal(delivery_dates(archive))
    next_delivery = next_delivery_date(delivery_calendar)
    is_after = F.col("is_after")
    comparison_rows = (
        with_row_digest(stage(archive), FILING_VALUE_COLUMNS)
        .withColumn("is_after", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn(
            DELIVERY_DATE,
            F.when(is_after, F.col(DELIVERY_DATE)).otherwise(next_delivery),
        )
        .filter(F.col(DELIVERY_DATE) > F.array_min(delivery_calendar))
    )
    metrics = {
        "rows_before": F.count_if(~is_after),
        "rows_after": F.count_if(is_after),
        "paid_before": F.sum(F.when(~is_after, F.col(PAID_PASSENGERS))),
        "paid_after": F.sum(F.when(is_after, F.col(PAID_PASSENGERS))),
    }
    digest_deltas = digest_sums(F.when(is_after, 1).otherwise(-1))
    change_type = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .when(F.expr(" or ".join(f"{name} != 0" for name in DIGEST_COLUMNS)), "revised")
    )
    filings = aggregate_by(
        comparison_rows, [DELIVERY_DATE, *FILING_KEYS], **metrics, **digest_deltas
    )
    classified_filings = filings.select(
        DELIVERY_DATE, *FILING_KEYS, change_type.alias("change"), *metrics
    )
    return classified_filings.dropna(subset="change")


def summarize_late_filings(archive: DataFrame) -> DataFrame:
    """Aggregate each carrier's filings and passengers by the number of deliveries missed.

    A filing is first expected in the first delivery after its month ends. Filings in the oldest
    delivery are excluded because their arrival date is unknown.
    """
    delivery_calendar = date_array_literal(delivery_dates(archive))
    valid_rows = stage(archive).filter(is_valid_period())
    filing_totals = aggregate_by(
        valid_rows, [*FILING_KEYS, DELIVERY_DATE], paid=F.sum(PAID_PASSENGERS)
    )
    first_deliveries = first_per_key(filing_totals, FILING_KEYS, DELIVERY_DATE)
    month_end = F.last_day(month_start_date(month_number()))
    first_seen_date = F.col(DELIVERY_DATE)
    missed_deliveries = F.filter(
        delivery_calendar, lambda day: (day > month_end) & (day < first_seen_date)
    )
    return aggregate_by(
        first_deliveries.filter(first_seen_date > F.array_min(delivery_calendar)),
        [CARRIER, F.cardinality(missed_deliveries).cast("long").alias("delay")],
        filings=F.count("*"),
        paid_passengers=total("paid"),
    )


def estimate_final_traffic(
    archive: DataFrame, development_months: int = 6
) -> DataFrame:
    """Estimate totals after late filings and revisions for the latest delivery's recent months.

    A month's age is the number of calendar months between it and the delivery. As in the chain-ladder
    method for insurance claims, earlier deliveries give the development factor from each age to the
    next, and a recent month's total is multiplied by the factors up to `development_months`.
    """
    latest_delivery = F.array_max(date_array_literal(delivery_dates(archive)))
    age = F.year(DELIVERY_DATE) * 12 + F.month(DELIVERY_DATE) - 1 - month_number()
    valid_rows = stage(archive).filter(is_valid_period())
    totals = aggregate_by(
        valid_rows, [*PERIOD_KEYS, DELIVERY_DATE], paid=total(PAID_PASSENGERS)
    ).withColumn("age", age)
    # From here on there are at most `development_months` rows per delivery.
    recent_totals = checkpoint_with_metrics(totals).frame.filter(
        F.col("age").between(1, development_months)
    )
    recent_totals = first_per_key(
        recent_totals, [*PERIOD_KEYS, "age"], -F.unix_date(DELIVERY_DATE)
    )
    next_age_window = Window.partitionBy(*PERIOD_KEYS).orderBy("age").rangeBetween(1, 1)
    is_current = F.col(DELIVERY_DATE) == latest_delivery
    has_next_age = F.isnotnull("later")
    growth_by_age = aggregate_by(
        recent_totals.withColumn("later", F.max("paid").over(next_age_window)),
        ["age"],
        growth=F.coalesce(
            F.try_divide(F.sum("later"), total("paid", has_next_age)), F.lit(1.0)
        ),
        current=F.max(
            F.when(
                is_current, F.struct(*PERIOD_KEYS, F.expr("paid as paid_passengers"))
            )
        ),
    )
    cumulative_growth = F.product("growth").over(Window.orderBy(F.desc("age")))
    return (
        growth_by_age.select(
            "current.*", "age", cumulative_growth.alias("expected_growth")
        )
        .dropna(subset="paid_passengers")
        .withColumn(
            "settled_passengers", F.col("paid_passengers") * F.col("expected_growth")
        )
    )


def run_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the filings each delivery added, removed or revised, which a full overwrite hides."""
    return delivery_diff(read_table(spark, data_dir, "stats_archive", spread=True))


def run_late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each carrier's filing delays as the number of deliveries missed."""
    return summarize_late_filings(read_table(spark, data_dir, "stats_archive"))


def run_settled_traffic_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final passenger totals for recent months from historical revision patterns."""
    return estimate_final_traffic(read_table(spark, data_dir, "stats_archive"))
