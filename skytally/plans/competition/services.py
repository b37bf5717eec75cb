"""Service lifecycle analysis. A service is one carrier operating one directed route.

Windows run over the monthly totals of one service or route, so their size is bounded by the
number of months.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.measures import total
from skytally.functions.periods import month_start_date, is_valid_period, month_number
from skytally.functions.rows import explode_rows
from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.plans.layers.staging import read_flights
from skytally.plans.scope import has_service, has_departures
from skytally.plans.year_pairs import compare_year_over_year
from skytally.schema import (
    CARRIER,
    DEPARTURES,
    PAID_PASSENGERS,
    ROUTE_KEYS,
    SERVICE_KEYS,
    YEAR,
)


def filter_operated_services(flights: DataFrame) -> DataFrame:
    """Keep rows that have a known carrier and route, departures, and a valid period."""
    return flights.filter(has_service() & has_departures() & is_valid_period())


def service_months(flights: DataFrame) -> DataFrame:
    """Sum departures and paid passengers per service for each `month` it operated."""
    keys = [*SERVICE_KEYS, month_number().alias("month")]
    return aggregate_by(
        filter_operated_services(flights),
        keys,
        departures=F.sum(DEPARTURES),
        paid=total(PAID_PASSENGERS),
    )


def service_spells(flights: DataFrame) -> DataFrame:
    """Return each service's spells (runs of consecutive months) and the gap before each."""
    service_window = Window.partitionBy(*SERVICE_KEYS).orderBy("month")
    # Gaps and islands: month minus row number is constant across consecutive months.
    spell_id = F.col("month") - F.row_number().over(service_window)
    spells = aggregate_by(
        service_months(flights).withColumn("spell", spell_id),
        [*SERVICE_KEYS, "spell"],
        month=F.min("month"),
        final=F.max("month"),
        departures=F.sum("departures"),
        paid_passengers=F.sum("paid"),
    )
    return spells.select(
        *SERVICE_KEYS,
        month_start_date(F.col("month")).alias("first_month"),
        month_start_date(F.col("final")).alias("last_month"),
        F.expr("final - month + 1 as months"),
        "departures",
        "paid_passengers",
        (F.col("month") - F.lag("final").over(service_window) - 1).alias(
            "pause_before"
        ),
    )


def route_churn(flights: DataFrame) -> DataFrame:
    """Split each carrier's yearly passenger change into opened, closed and retained routes."""
    operated_flights = flights.filter(has_service() & has_departures())
    yearly_totals = aggregate_by(
        operated_flights, [YEAR, *SERVICE_KEYS], paid=total(PAID_PASSENGERS)
    )
    is_opened = F.isnull("previous")
    is_closed = F.isnull("current")
    return aggregate_by(
        compare_year_over_year(yearly_totals, SERVICE_KEYS, "paid", F.sum),
        [YEAR, CARRIER],
        opened=F.count_if(is_opened),
        closed=F.count_if(is_closed),
        kept=F.count_if(~is_opened & ~is_closed),
        opened_passengers=total("current", is_opened),
        closed_passengers=total("previous", is_closed),
        kept_change=total(F.col("current") - F.col("previous")),
    )


def carrier_entry_effect(flights: DataFrame, window_months: int = 12) -> DataFrame:
    """Compare a route's traffic in the `window_months` before and after each carrier's entry.

    The entry month is part of the period after. Each operated month makes the carrier an incumbent
    from the next month until the window expires or a later operated month renews it. A running sum
    of these start and end events counts a route's incumbents in every month, which avoids joining
    entrants to incumbents.
    """
    month = F.col("month")
    service_window = Window.partitionBy(*SERVICE_KEYS).orderBy(month)
    monthly_services = service_months(flights).withColumns(
        {
            "is_entry": F.row_number().over(service_window) == 1,
            "entrant_after": F.sum("paid").over(
                service_window.rangeBetween(0, window_months - 1)
            ),
            "counts_until": F.least(
                month + window_months, F.lead(month).over(service_window)
            ),
        }
    )
    monthly_services = checkpoint_with_metrics(
        monthly_services.drop("departures")
    ).frame

    traffic_event = {
        "month": "month",
        "paid": "paid",
        "change": "0",
        "is_entry": "is_entry",
    }
    start_event = {
        "month": "month + 1",
        "paid": "0",
        "change": "1",
        "is_entry": "false",
    }
    end_event = {
        "month": "counts_until + 1",
        "paid": "0",
        "change": "-1",
        "is_entry": "false",
    }
    events = monthly_services.select(
        *ROUTE_KEYS, explode_rows(traffic_event, start_event, end_event)
    )
    aggregations = {
        "paid": F.sum("paid"),
        "change": F.sum("change"),
        "has_entry": F.max("is_entry"),
    }
    route_window = Window.partitionBy(*ROUTE_KEYS).orderBy(month)
    markets = aggregate_by(events, [*ROUTE_KEYS, "month"], **aggregations).select(
        *ROUTE_KEYS,
        month,
        "has_entry",
        F.sum("change").over(route_window).alias("incumbents"),
        F.sum("paid")
        .over(route_window.rangeBetween(-window_months, -1))
        .alias("passengers_before"),
        F.sum("paid")
        .over(route_window.rangeBetween(0, window_months - 1))
        .alias("all_after"),
    )
    contested_markets = checkpoint_with_metrics(
        markets.filter("has_entry and incumbents > 0")
    )
    return (
        monthly_services.filter("is_entry")
        .join(contested_markets.for_join(), [*ROUTE_KEYS, "month"])
        .select(
            *SERVICE_KEYS,
            month_start_date(month).alias("entry_month"),
            "incumbents",
            "passengers_before",
            "entrant_after",
            F.expr("all_after - entrant_after as others_after"),
            F.try_divide("all_after", "passengers_before").alias("market_ratio"),
        )
    )


def run_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each carrier's periods of continuous service on a route, and the gaps between them."""
    return service_spells(read_flights(spark, data_dir))


def run_route_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each carrier's yearly passenger change into opened, closed and retained routes."""
    return route_churn(read_flights(spark, data_dir))


def run_carrier_entry_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in a route's traffic in the year after a new carrier enters it."""
    return carrier_entry_effect(read_flights(spark, data_dir))
