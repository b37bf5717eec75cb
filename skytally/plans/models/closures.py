"""Logistic regression model of the risk that a carrier stops flying a route next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.operators.aggregates import aggregate_by
from skytally.operators.pinning import checkpoint_with_metrics
from skytally.operators.ranking import with_running_totals
from skytally.plans.competition.services import filter_operated_services
from skytally.plans.layers.staging import read_flights
from skytally.plans.models.fitted import ModelResult, linear_score
from skytally.schema import DEPARTURES, FLIGHT_GROUP, MONTH, SERVICE_KEYS, YEAR

LAST_TRAINING_YEAR = 2014
# The last year followed by a complete year of data, so a missing service is a true closure.
LAST_KNOWN_YEAR = 2024
SCHEDULED_FLIGHT_GROUP = "REGULAR"

# Features use only the information available about a service at year end.
_FEATURES = {
    "log_months": "ln(months)",
    "flew_in_december": "double(last_month = 12)",
    "idle_at_year_end": "(12 - last_month) / 12",
    "scheduled_share": "scheduled",
    "scheduled_in_december": "scheduled * double(last_month = 12)",
    "log_monthly_departures": "ln(departures / months)",
    "flew_year_before": "double(continued)",
    "log_years_flown": "ln(years_flown)",
}


def _build_service_year_features(flights: DataFrame) -> DataFrame:
    """Build one row per service and year flown, with `_FEATURES` and the `closed` label."""
    service_years = aggregate_by(
        filter_operated_services(flights),
        [*SERVICE_KEYS, YEAR],
        months=F.expr(f"bigint(bit_count(bit_or(shiftleft(1, int({MONTH})))))"),
        last_month=F.max(MONTH),
        departures=F.sum(F.col(DEPARTURES).cast("double")),
        scheduled=F.count_if(F.col(FLIGHT_GROUP) == SCHEDULED_FLIGHT_GROUP)
        / F.count("*"),
    )
    service_window = Window.partitionBy(*SERVICE_KEYS).orderBy(YEAR)
    year = F.col(YEAR)
    service_years = service_years.withColumns(
        {
            "continued": F.lag(year).over(service_window).eqNullSafe(year - 1),
            "years_flown": F.row_number().over(service_window),
            "closed": ~F.lead(year).over(service_window).eqNullSafe(year + 1),
        }
    )
    feature_exprs = (f"{sql} as {name}" for name, sql in _FEATURES.items())
    return service_years.selectExpr(
        *SERVICE_KEYS, YEAR, "months", "closed", *feature_exprs
    )


def _fit_closure_model(train_df: DataFrame, outcomes: int, closures: int) -> Column:
    if closures in (0, outcomes):
        # Fitting needs both classes. Fall back to a heuristic: fewer active months, higher risk.
        return 1 - F.col("months") / 13
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    labelled_df = assembler.transform(
        train_df.withColumn("label", F.col("closed").cast("double"))
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(labelled_df)
    return 1 / (1 + F.exp(-linear_score(model, _FEATURES)))


def compute_roc_auc(df: DataFrame, label_column: str, **scores: Column) -> DataFrame:
    """Compute the exact ROC AUC of each named score, giving ties half credit."""
    scored_df = df.withColumns(
        {name: score.cast("double") for name, score in scores.items()}
    )
    score_counts = aggregate_by(
        scored_df.unpivot(label_column, list(scores), "ranking", "score"),
        ["ranking", "score"],
        yes=F.count_if(F.col(label_column)),
        no=F.count_if(~F.col(label_column)),
    )
    score_counts = with_running_totals(
        checkpoint_with_metrics(score_counts),
        ["ranking"],
        ["score"],
        no_so_far=F.col("no"),
    )
    return aggregate_by(
        score_counts.frame,
        ["ranking"],
        positives=F.sum("yes"),
        negatives=F.sum("no"),
        area_under_curve=F.expr(
            "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no))"
        ),
    )


def route_closure_risk(
    flights: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
    last_known_year: int = LAST_KNOWN_YEAR,
) -> ModelResult:
    """Score the closure risk of every service from `last_training_year + 2` onwards.

    The year in between is skipped to avoid leakage, because it supplied the training labels.
    """
    year = F.col(YEAR)
    is_train = year <= last_training_year
    service_years = checkpoint_with_metrics(
        _build_service_year_features(flights),
        outcomes=F.count_if(is_train),
        closures=F.count_if(is_train & F.col("closed")),
    )
    risk = _fit_closure_model(
        service_years.frame.filter(is_train), **service_years.metrics
    )
    predictions = service_years.frame.filter(year >= last_training_year + 2).select(
        *SERVICE_KEYS,
        YEAR,
        "months",
        F.when(year <= last_known_year, F.col("closed")).alias("closed"),
        risk.alias("risk"),
    )
    labelled_df = predictions.dropna(subset="closed")
    report = compute_roc_auc(
        labelled_df, "closed", model=F.col("risk"), fewest_months=-F.col("months")
    )
    return ModelResult(predictions, report)


def run_route_closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of a carrier's routes it will stop flying next year."""
    return route_closure_risk(read_flights(spark, data_dir)).reported(
        "route_closure_quality"
    )
