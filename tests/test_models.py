"""Test that models beat their baselines on held-out data, avoid leakage and are deterministic."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skytally.catalog import jobs
from skytally.operators.clustering import fit_centroids, nearest_centroid
from skytally.operators.regression import fit_least_squares
from skytally.plans.layers.coordinates import read_coordinates
from skytally.plans.layers.staging import run_staged_flights, stage
from skytally.plans.models.closures import route_closure_risk
from skytally.plans.models.forecast import passenger_forecast
from skytally.plans.models.fuel import TEST_MONTHS, fuel_imputation
from skytally.plans.models.journeys import (
    ConnectionAssumptions,
    connecting_demand_estimate,
)
from skytally.plans.models.segments import route_segments
from skytally.plans.models.suggestions import carrier_airport_suggestions
from skytally.plans.revisions.changes import estimate_final_traffic
from skytally.schema import (
    CARRIER,
    DELIVERY_DATE,
    DESTINATION,
    DISTANCE,
    FUEL,
    MONTH,
    ORIGIN,
    PAID_PASSENGERS,
    ROUTE_KEYS,
    SERVICE_KEYS,
    YEAR,
)
from skytally.sources.tables import delivery_dates, select_delivery, read_table
from tests.support.compare import assert_same_rows, sql_result, sql_rows
from tests.support.frames import make_raw_row, frame, staged

COORDINATES_SCHEMA = "ident string, latitude_deg double, longitude_deg double"


@pytest.fixture(scope="module")
def flights(spark, sample_dir):
    return run_staged_flights(spark, sample_dir)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_forecast_beats_seasonal_naive_baseline_without_leakage(flights, sample_dir):
    route_months = (row.values() for row in sql_rows("route_months", sample_dir))
    actuals = Counter({tuple(key): passengers for *key, passengers in route_months})
    active_months = Counter(key[:2] for key in +actuals if key[2] == 2024)
    keys = [
        (*r, 2025, month)
        for r, n in active_months.items()
        if n >= 6
        for month in range(1, 13)
    ]
    forecast_df, report_df = passenger_forecast(flights)
    assert_same_rows(
        forecast_df.drop("forecast"), [(*key, actuals[key]) for key in keys]
    )

    errors = report_df.first()
    assert errors.last_year_error == sum(
        abs(actuals[k] - actuals[*k[:2], 2024, k[3]]) for k in keys
    )
    assert errors.forecast_error == pytest.approx(
        sum(abs(r[4] - r[5]) for r in forecast_df.collect())
    )
    assert errors.forecast_error < errors.last_year_error
    backtest_df = passenger_forecast(
        flights.where(F.col(YEAR) <= 2024).repartition(5)
    ).rows
    assert_same_rows(
        backtest_df.drop("actual_passengers"),
        forecast_df.drop("actual_passengers"),
        tolerance=0,
    )


def test_forecast_is_exact_for_purely_seasonal_history(spark):
    history = [
        make_raw_row(
            origin=f"A{route}",
            year=year,
            month=month,
            paid=1 + (route + 3) * month**2 % 17,
        )
        for route in range(3)
        for year in range(2021, 2026)
        for month in range(1, 13)
    ]
    assert passenger_forecast(staged(spark, history)).report.first().forecast_error == 0


def test_fuel_model_beats_flat_rate_baseline_without_leakage(flights):
    estimates_df, report_df = fuel_imputation(flights)
    estimates_pdf = estimates_df.toPandas()
    train, test = (
        estimates_pdf[estimates_pdf.split == split] for split in ("train", "test")
    )
    baseline = test[DISTANCE] * train.reported_litres.sum() / train[DISTANCE].sum()
    predictions = (test.estimated_litres, baseline)
    errors = [
        (litres / test.reported_litres - 1).abs().median() for litres in predictions
    ]
    assert errors[0] <= 0.6 * errors[1]
    assert list(report_df.first()) == pytest.approx([len(test), *errors], rel=0.01)

    perturbed_fuel = F.when(
        F.col(MONTH).isin(*TEST_MONTHS), F.col(FUEL) * 50
    ).otherwise(F.col(FUEL))
    refit_df = fuel_imputation(
        flights.withColumn(FUEL, perturbed_fuel).repartition(5)
    ).rows
    assert_same_rows(
        refit_df.drop("reported_litres"),
        estimates_df.drop("reported_litres"),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "litres", [[], [500], [400, 625]], ids=["none", "one", "all alike"]
)
def test_fuel_model_handles_minimal_training_data(spark, litres):
    rows = [
        make_raw_row(km=100, payload=9000, combustivel_litros=fuel)
        for fuel in [*litres, "NaN"]
    ]
    imputed = (
        fuel_imputation(staged(spark, rows)).rows.where("split = 'impute'").first()
    )
    assert imputed.estimated_litres == pytest.approx(500 if litres else 0, rel=1e-4)


def test_closure_risk_beats_fewest_months_baseline_without_leakage(flights, sample_dir):
    service_months = sql_rows("service_months", sample_dir)
    month_counts = Counter(
        (*(row[name] for name in SERVICE_KEYS), row["flown"].year)
        for row in service_months
    )
    expected = [
        (*key, n, (*key[:3], key[3] + 1) not in month_counts if key[3] < 2025 else None)
        for key, n in month_counts.items()
        if key[3] >= 2016
    ]
    risk_df, report_df = route_closure_risk(flights)
    assert_same_rows(risk_df.drop("risk"), expected)

    labelled_pdf = risk_df.dropna().toPandas()
    auc_scores = {
        "model": area_under_curve(labelled_pdf.closed, labelled_pdf.risk),
        "fewest_months": area_under_curve(labelled_pdf.closed, -labelled_pdf.months),
    }
    assert auc_scores["model"] > auc_scores["fewest_months"]
    assert dict(
        report_df.select("ranking", "area_under_curve").collect()
    ) == pytest.approx(auc_scores)
    cutoff_filter = F.col(YEAR) <= 2018
    backtest_df = route_closure_risk(flights.where(cutoff_filter).repartition(5)).rows
    assert_same_rows(
        backtest_df.drop("closed"),
        risk_df.where(cutoff_filter).drop("closed"),
        tolerance=0,
    )


def test_segments_are_compact_converged_and_independent_of_partitioning(flights):
    segments_df, report_df = route_segments(flights)
    segments_pdf = segments_df.toPandas()
    features = np.c_[
        np.log(segments_pdf[["departures", "stage_km", "seats_per_flight"]]),
        segments_pdf.occupancy,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.99
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()
    assert dict(report_df.select("segment", "routes").collect()) == Counter(
        segments_pdf.segment
    )
    assert_same_rows(route_segments(flights.repartition(5)).rows, segments_df)


@pytest.mark.parametrize("distinct, clusters", [(1, 1), (2, 2), (100, 3)])
def test_clustering_maximizes_non_empty_clusters_within_single_grid_cell(
    spark, distinct, clusters
):
    points_df = spark.range(200).selectExpr(f"id % {distinct} / 1000 as x", "0d as y")
    centroids = fit_centroids(points_df, ["x", "y"], 3)
    assert (
        points_df.select(nearest_centroid(["x", "y"], centroids)).distinct().count()
        == clusters
    )


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        fit_centroids(
            spark.range(200).selectExpr("id / 1000 as x"), ["x"], 3, max_passes=1
        )


def test_suggestions_match_or_beat_popularity_baseline_without_leakage(
    flights, sample_dir
):
    train, test, active_carriers = defaultdict(set), defaultdict(set), set()
    for row in sql_rows("service_months", sample_dir):
        (train if row["flown"].year <= 2014 else test)[row[CARRIER]] |= {
            row[endpoint] for endpoint in ROUTE_KEYS
        }
        active_carriers |= {row[CARRIER]} if row["flown"].year == 2014 else set()
    carrier_counts = Counter(
        airport for airports in train.values() for airport in airports
    )
    ranking = sorted(
        carrier_counts, key=lambda airport: (-carrier_counts[airport], airport)
    )
    baseline = {
        carrier: [a for a in ranking if a not in train[carrier]][:10]
        for carrier in active_carriers
    }

    suggestions_df, report_df = carrier_airport_suggestions(flights)
    ranked_pdf = suggestions_df.toPandas().sort_values("suggestion_rank")
    assert set(ranked_pdf[CARRIER]) == {
        carrier for carrier in active_carriers if baseline[carrier]
    }
    for carrier, carrier_pdf in ranked_pdf.groupby(CARRIER):
        assert list(carrier_pdf.suggestion_rank) == list(
            range(1, len(baseline[carrier]) + 1)
        )
        assert (
            carrier_pdf.score.is_monotonic_decreasing and carrier_pdf.airport.is_unique
        )
        assert set(carrier_pdf.airport) <= set(carrier_counts) - train[carrier]
    hits = {
        "similar_carriers": sum(
            a in test[carrier]
            for carrier, a in zip(ranked_pdf[CARRIER], ranked_pdf.airport)
        ),
        "most_visited": sum(
            a in test[carrier] for carrier in active_carriers for a in baseline[carrier]
        ),
    }
    assert hits["similar_carriers"] >= hits["most_visited"]
    assert dict(report_df.select("method", "hits").collect()) == hits
    history_df = flights.where(F.col(YEAR) <= 2014).repartition(5)
    backtest_df = carrier_airport_suggestions(history_df, big_peer_airports=12).rows
    assert_same_rows(backtest_df, suggestions_df, tolerance=0)


def test_suggestion_scores_use_only_top_k_peers(spark):
    networks = {"OWN": "AB", "TWIN": "ABC", "FAR": "ADEF"}
    rows = [
        make_raw_row(carrier=c, year=2014, destination=dst)
        for c in networks
        for dst in networks[c]
    ]
    suggestions_df = carrier_airport_suggestions(
        staged(spark, rows), limit=2, peers=1
    ).rows
    actual = suggestions_df.where(F.col(CARRIER) == "OWN").select(
        "airport", F.round("score", 3)
    )
    assert_same_rows(actual, [("C", 0.667), ("D", 0.0)])


def test_gravity_model_matches_least_squares_fit_per_year(spark, awkward_dir):
    flights_pdf = sql_result("located_flights", awkward_dir).to_pandas()
    routes = flights_pdf.groupby([YEAR, *ROUTE_KEYS], as_index=False).agg(
        {PAID_PASSENGERS: "sum", "direct_km": "max"}
    )
    expected = []
    for _, group in routes[
        (routes[PAID_PASSENGERS] > 0) & (routes.direct_km >= 1)
    ].groupby(YEAR):
        if len(group) >= 10:
            airport_totals = [
                group.groupby(endpoint)[PAID_PASSENGERS].transform("sum")
                for endpoint in ROUTE_KEYS
            ]
            design_matrix = np.c_[
                np.ones(len(group)), np.log(np.c_[*airport_totals, group.direct_km])
            ]
            fitted = np.exp(
                design_matrix
                @ np.linalg.lstsq(design_matrix, np.log(group[PAID_PASSENGERS]))[0]
            )
            fit_pdf = group.astype({PAID_PASSENGERS: int}).assign(
                fitted=fitted, ratio=group[PAID_PASSENGERS] / fitted
            )
            expected += list(fit_pdf.itertuples(index=False))
    assert expected
    assert_same_rows(jobs()["gravity_demand_model"](spark, awkward_dir), expected)
    assert spark.table("gravity_coefficients").count() == len(
        {row[0] for row in expected}
    )


def test_least_squares_ignores_constant_and_collinear_features(spark):
    train_df = spark.range(20).selectExpr(
        "7d fixed", "id / 3 x", "1 - id / 9 twin", "5 + 2 * x y"
    )
    fit_df = fit_least_squares(train_df, [], ["fixed", "x", "twin"], "y")
    assert_same_rows(fit_df, [(20, 5.0, 0.0, 2.0, 0.0)])


def test_journeys_connect_through_hub_without_backtracking(spark):
    airports = [
        ("WEST", 0.0, -10.0),
        ("HUB", 0.0, 0.0),
        ("EAST", 0.0, 10.0),
        ("NEAR", 0.5, -10.0),
    ]
    legs = [
        ("WEST", "HUB", 1000),
        *(("HUB", dst, 1000) for dst in ("EAST", "NEAR", "UNLISTED")),
    ]
    flights_df = staged(
        spark,
        [
            make_raw_row(origin=src, destination=dst, paid=paid)
            for src, dst, paid in legs
        ],
    )
    # The hub has four times the traffic of the others, so 400 passengers per leg may connect there.
    # Those from WEST split evenly over the two onward legs with coordinates; NEAR is rejected as a detour.
    model = connecting_demand_estimate(
        flights_df,
        frame(spark, airports, COORDINATES_SCHEMA),
        ConnectionAssumptions(0.5),
    )
    expected = [
        (2019, "WEST", "EAST", 200.0, 0.0, 200.0, "HUB", 0, 0.0),
        (2019, "WEST", "HUB", 800.0, 800.0, 0.0, None, 1000, 200.0),
        (2019, "HUB", "EAST", 800.0, 800.0, 0.0, None, 1000, 200.0),
        (2019, "HUB", "NEAR", 1000.0, 1000.0, 0.0, None, 1000, 0.0),
        (2019, "HUB", "UNLISTED", 1000.0, 1000.0, 0.0, None, 1000, 0.0),
    ]
    assert_same_rows(model.rows, expected)


def test_hub_with_low_volume_spokes_preserves_connecting_passengers(spark):
    west, east = ([f"{side}{number}" for number in range(50)] for side in "WE")
    airports = [
        ("HUB", 0.0, 0.0),
        *((w, 0.0, -10.0) for w in west),
        *((e, 0.0, 10.0) for e in east),
    ]
    legs = [*((w, "HUB") for w in west), *(("HUB", e) for e in east)]
    flights_df = staged(
        spark, [make_raw_row(origin=src, destination=dst, paid=10) for src, dst in legs]
    )
    # Each inbound leg contributes nearly five connecting passengers, about 0.1 per onward leg.
    transfers = 0.5 * 10 * 1000 / 1010
    expected = [
        (2019, *leg, 10 - transfers, 10 - transfers, 0.0, None, 10, transfers)
        for leg in legs
    ]
    expected += [
        (2019, origin, None, transfers, 0.0, transfers, "HUB", 0, 0.0)
        for origin in west
    ]
    model = connecting_demand_estimate(
        flights_df, frame(spark, airports, COORDINATES_SCHEMA)
    )
    assert_same_rows(model.rows, expected)


def test_journeys_reconcile_with_reported_passengers(spark, flights, sample_dir):
    reported_by_leg = Counter()
    for row in sql_rows("routed_flights", sample_dir):
        if row[ORIGIN] != row[DESTINATION]:
            reported_by_leg[row[YEAR], row[ORIGIN], row[DESTINATION]] += (
                row[PAID_PASSENGERS] or 0
            )
    coordinates_df = read_coordinates(spark, sample_dir)
    markets = connecting_demand_estimate(flights, coordinates_df).rows.collect()
    estimated_by_leg = Counter(
        {m[:3]: m.nonstop_journeys + m.transfer_passengers for m in markets}
    )
    assert dict(+estimated_by_leg) == pytest.approx(dict(+reported_by_leg), rel=1e-12)
    assert all(row.nonstop_journeys >= 0 and row.journeys > 0 for row in markets)
    total_connecting = sum(row.connecting_journeys for row in markets)
    total_transfers = sum(row.transfer_passengers for row in markets)
    assert 0 < 2 * total_connecting == pytest.approx(total_transfers, rel=1e-9)
    coarse_markets = connecting_demand_estimate(
        flights, coordinates_df, listed_from=1000
    ).rows.collect()
    assert sum(row.connecting_journeys for row in coarse_markets) == pytest.approx(
        total_connecting, rel=1e-9
    )


def test_connection_rate_and_airports_match_survey(spark, flights, sample_dir):
    survey_pdf = read_table(spark, sample_dir, "journey_survey").toPandas()
    markets = connecting_demand_estimate(
        flights, read_coordinates(spark, sample_dir)
    ).rows
    markets = markets.toPandas()
    connection_rate = markets.connecting_journeys.sum() / markets.journeys.sum()
    assert connection_rate == pytest.approx(survey_pdf.via.notna().mean(), rel=0.35)
    estimated = markets.groupby(DESTINATION).transfer_passengers.sum()
    connections_pdf = survey_pdf.dropna(subset="via")
    surveyed = pd.concat(
        [connections_pdf.via, connections_pdf.destination]
    ).value_counts()
    assert estimated.corr(surveyed.reindex(estimated.index, fill_value=0)) > 0.9


def test_final_traffic_estimate_is_closer_to_latest_delivery_than_preliminary_figures(
    spark, sample_dir
):
    deliveries_df = read_table(spark, sample_dir, "delivery_series")
    dates = delivery_dates(deliveries_df)
    latest_df = (
        stage(select_delivery(deliveries_df, dates[-1]))
        .groupBy(YEAR, MONTH)
        .agg(F.sum(PAID_PASSENGERS).alias(PAID_PASSENGERS))
    )
    estimates_df = estimate_final_traffic(
        deliveries_df.where(F.col(DELIVERY_DATE) <= dates[-8])
    )
    monthly_pdf = estimates_df.join(latest_df, [YEAR, MONTH]).toPandas()
    errors = (
        monthly_pdf[["settled_passengers", "paid_passengers"]]
        .sub(monthly_pdf[PAID_PASSENGERS], axis=0)
        .abs()
        .sum()
    )
    assert (
        len(monthly_pdf) == 6
        and errors.settled_passengers < 0.5 * errors.paid_passengers
    )


@pytest.mark.parametrize(
    "name, estimate, highest",
    [
        ("passenger_forecast", "forecast", 1e6),
        ("fuel_imputation", "estimated_litres", 1e12),
        ("route_closure_risk", "risk", 1),
        ("route_segments", "segment", 5),
        ("carrier_airport_suggestions", "score", 100),
        ("connecting_demand_estimate", "nonstop_journeys", 1e6),
    ],
)
def test_estimates_stay_in_range_on_edge_case_data(
    spark, awkward_dir, name, estimate, highest
):
    values = [row[estimate] for row in jobs()[name](spark, awkward_dir).collect()]
    assert values and all(0 <= value <= highest for value in values)
