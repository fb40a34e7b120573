"""Tests that evaluate models on holdout data and check for target leakage."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    exp,
    expr,
    floor,
    lit,
    pmod,
    when,
)

from roadledger.defaults import HOLDOUT_START
from roadledger.operators.solver import ConvergenceError, conjugate_gradients
from roadledger.plans.models import corridors, lateness, learning, queries, trips
from roadledger.plans.telemetry.deviation import check_deviation
from roadledger.session import run_concurrently
from roadledger.sources.tables import read_table, read_tables
from tests.support import (
    get_executed_plan,
    run_sql,
    sorted_tuples,
    tuples,
    write_source,
)

TRAINERS = {
    "fuel": trips.train_fuel_model,
    "duration": trips.train_duration_model,
    "risk": lateness.train_risk_model,
}


def train_all(spark, source: str, folder) -> dict:
    jobs = {
        name: partial(train, spark, source, str(folder / name), HOLDOUT_START)
        for name, train in TRAINERS.items()
    }
    return run_concurrently(spark, jobs)


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory) -> dict:
    return train_all(spark, sample, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def outcomes_hidden(spark, sample, tmp_path_factory) -> str:
    """Copy the sample with trips and deliveries in reverse order and outcome columns set to null for holdout rows."""

    def mask_outcomes(table: str, time_col: str, *columns: str):
        mask_exprs = ", ".join(
            f"if({time_col} >= DATE '{HOLDOUT_START}', NULL, {name}) AS {name}"
            for name in columns
        )
        return run_sql(
            sample, f"SELECT * REPLACE ({mask_exprs}) FROM {table} ORDER BY 1 DESC"
        )

    return write_source(
        tmp_path_factory.mktemp("hidden"),
        trips=mask_outcomes(
            "trips",
            "departure_datetime",
            "arrival_datetime",
            "fuel_consumed_liters",
            "status",
        ),
        deliveries=mask_outcomes(
            "deliveries",
            "scheduled_datetime",
            "delivered_datetime",
            "delivery_status",
            "recipient_signature",
        ),
        routes=run_sql(sample, "FROM routes"),
        vehicles=run_sql(sample, "FROM vehicles"),
    )


@pytest.mark.parametrize(
    "model, unit, baseline, bound",
    [("fuel", "liters", "baseline", 0.7), ("duration", "minutes", "estimated", 0.8)],
)
def test_trip_models_outperform_baselines(trained, model, unit, baseline, bound):
    pdf = (
        trained[model].predictions.where(f"actual_{unit} > 0").toPandas().astype(float)
    )
    mae, baseline_mae = (
        (pdf[f"{prefix}_{unit}"] - pdf[f"actual_{unit}"]).abs().mean()
        for prefix in ("predicted", baseline)
    )
    assert mae <= bound * baseline_mae
    expected_metrics = {
        "rows": len(pdf),
        "mean_absolute_error": mae,
        "baseline_mean_absolute_error": baseline_mae,
    }
    assert trained[model].evaluation == pytest.approx(expected_metrics)


def test_late_risk_model_meets_auc_threshold_and_is_calibrated(trained):
    pdf = trained["risk"].predictions.where("is_late IS NOT NULL").toPandas()
    late_scores, on_time_scores = (
        pdf.late_probability[pdf.is_late == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2
    assert auc >= 0.62 and abs(pdf.late_probability.mean() - pdf.is_late.mean()) <= 0.05
    assert trained["risk"].evaluation["area_under_roc"] == pytest.approx(auc)


def test_logistic_regression_converges_with_many_duplicate_rows(spark):
    group_id = col("id") % 400
    df = spark.range(400 * 5000).select(
        learning.traits(route=group_id % 20, hour=floor(group_id / 20)).alias("traits"),
        (pmod(F.hash(group_id), lit(5)) == 0).alias("is_late"),
    )
    scored_df = learning.score(learning.fit_logistic(df, col("is_late")), df)
    probability = 1 / (1 + exp(-col("score")))
    route_rates_df = scored_df.groupBy("traits.route").agg(
        avg(probability), expr("avg(int(is_late))")
    )
    for _, predicted, actual in tuples(route_rates_df):
        assert predicted == pytest.approx(actual, abs=0.001)


@pytest.mark.parametrize(
    "fit", [learning.fit_linear, partial(learning.fit_logistic, shrinkage=1.0)]
)
def test_fits_high_cardinality_route_effects_without_forced_broadcast(
    spark, configure, fit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The data is skewed toward the last route, and the label is the parity of the route ID.
    route = when(col("id") < 60_000, col("id") % 6000).otherwise(6001)
    df = spark.range(400_000).select(
        learning.traits(route=route, weekday=col("id") % 7).alias("traits")
    )
    is_odd = col("traits.route") % 2
    model = fit(df, is_odd)
    assert (
        model.where("trait = 'route' AND effect * (int(value) % 2 - 0.5) > 0.2").count()
        == 6001
    )
    score_ranges_df = (
        learning.score(model, df).groupBy(is_odd).agg(F.min("score"), F.max("score"))
    )
    assert "Broadcast" not in get_executed_plan(score_ranges_df)
    (_, _, max_even_score), (_, min_odd_score, _) = sorted_tuples(score_ranges_df)
    assert max_even_score + 0.9 < min_odd_score


def test_solver_raises_on_non_convergence():
    with pytest.raises(ConvergenceError):
        conjugate_gradients(lambda vector: vector * np.nan, np.ones(3), np.ones(3))


def test_predictions_are_independent_of_holdout_outcomes_and_row_order(
    spark, trained, outcomes_hidden, tmp_path
):
    masked_results = train_all(spark, outcomes_hidden, tmp_path)
    for model, label_col in (
        ("fuel", "actual_liters"),
        ("duration", "actual_minutes"),
        ("risk", "is_late"),
    ):
        assert (
            masked_results[model]
            .predictions.where(f"{label_col} IS NOT NULL")
            .isEmpty()
        )
        assert sorted_tuples(
            masked_results[model].predictions.drop(label_col)
        ) == sorted_tuples(trained[model].predictions.drop(label_col))


def test_every_holdout_row_has_valid_prediction(spark, awkward, tmp_path):
    trips_sql = "SELECT trip_id FROM trips JOIN routes USING (route_id) WHERE departure_datetime >= '2026-04-01'"
    expectations = {
        "fuel": (
            "predicted_liters BETWEEN 0 AND 1e300",
            f"{trips_sql} AND distance_km > 0",
        ),
        "duration": (
            "predicted_minutes BETWEEN 1e-9 AND 1e300",
            f"{trips_sql} AND estimated_duration_hours > 0",
        ),
        "risk": (
            "late_probability BETWEEN 0 AND 1",
            "SELECT delivery_id FROM deliveries WHERE scheduled_datetime >= '2026-04-01'",
        ),
    }
    for model, result in train_all(spark, awkward, tmp_path).items():
        valid_condition, holdout_sql = expectations[model]
        assert [
            row[:1] for row in sorted_tuples(result.predictions.where(valid_condition))
        ] == sorted_tuples(run_sql(awkward, holdout_sql))


@pytest.mark.parametrize(
    "model, apply",
    [
        ("fuel", trips.apply_fuel_model),
        ("duration", trips.apply_duration_model),
        ("risk", lateness.apply_risk_model),
    ],
)
def test_saved_model_reproduces_holdout_predictions(
    spark, trained, outcomes_hidden, model, apply
):
    predictions_df = apply(spark, outcomes_hidden, trained[model].model, HOLDOUT_START)
    assert sorted_tuples(predictions_df) == sorted_tuples(
        trained[model].predictions.select(predictions_df.columns)
    )


def test_saved_model_scores_unseen_trips(spark, trained, source_of):
    source = source_of(
        trips=[(1, 404, None, 404, "2027-01-01")],
        routes=[{"route_id": 404, "distance_km": 100}],
    )
    features_df = trips.build_fuel_features(
        *read_tables(spark, source, "trips", "routes", "vehicles")
    )
    assert (
        3
        < trips.predict_fuel(trained["fuel"].model, features_df)
        .first()
        .predicted_liters
        < 40
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_driver_effects_match_dense_ridge_regression(spark, request, source):
    source = request.getfixturevalue(source)
    pdf = run_sql(
        source,
        """SELECT driver_id, route_id, vehicle_type, ln(fuel_consumed_liters / distance_km) AS y
        FROM trips t JOIN routes USING (route_id) JOIN vehicles USING (vehicle_id)
        WHERE t.status = 'completed' AND driver_id IS NOT NULL AND fuel_consumed_liters > 0 AND distance_km > 0
          AND vehicle_type IS NOT NULL""",
    ).to_pandas()
    design = np.hstack(
        [pd.get_dummies(pdf[factor], dtype=float) for factor in pdf.columns[:3]]
    )
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (pdf.y - pdf.y.mean()),
    )
    assert sorted_tuples(queries.driver_fuel_effects(spark, source)) == [
        (driver_id, count, pytest.approx(math.exp(effect), rel=1e-9))
        for (driver_id, count), effect in zip(
            pdf.groupby("driver_id").size().items(), effects
        )
    ]


def test_forecast_outperforms_seasonal_naive_baseline_and_ignores_future_trips(
    spark, sample, source_of
):
    forecast_df = queries.trip_demand_forecast(spark, sample)
    expected_counts = run_sql(
        sample,
        """WITH departures AS (
            SELECT origin_city, departure_datetime::DATE AS day FROM trips JOIN routes USING (route_id)
        )
        SELECT city, DATE '2026-06-03' + n::INT AS wanted,
               (SELECT count(*) FROM departures WHERE origin_city = city AND day = wanted),
               (SELECT count(*) FROM departures WHERE origin_city = city AND day = DATE '2026-05-27' + n::INT % 7)
        FROM (SELECT DISTINCT origin_city AS city, unnest(range(28)) AS n FROM departures
              WHERE day < '2026-06-03' AND origin_city IS NOT NULL)""",
    )
    assert sorted_tuples(forecast_df.drop("predicted_trips")) == sorted_tuples(
        expected_counts
    )
    pdf = forecast_df.toPandas()
    assert np.linalg.norm(
        pdf.predicted_trips - pdf.actual_trips
    ) <= 0.9 * np.linalg.norm(pdf.baseline_trips - pdf.actual_trips)

    history_source = source_of(
        trips=run_sql(sample, "FROM trips WHERE departure_datetime < '2026-06-03'"),
        routes=run_sql(sample, "FROM routes"),
    )
    history_only_df = queries.trip_demand_forecast(spark, history_source)
    assert sorted_tuples(history_only_df.drop("actual_trips")) == sorted_tuples(
        forecast_df.drop("actual_trips")
    )


def test_customer_segments_are_compact_ordered_and_deterministic(
    spark, sample, source_of, configure
):
    segment_rows = sorted_tuples(queries.customer_segments(spark, sample))
    expected_activity = run_sql(
        sample,
        """SELECT customer_name, count(*), sum(package_weight_kg), DATE '2026-07-01' - max(delivered_datetime)::DATE
        FROM deliveries
        WHERE customer_name IS NOT NULL AND delivery_status = 'delivered' AND delivered_datetime < '2026-07-01'
          AND package_weight_kg > 0 AND package_weight_kg < 10000
        GROUP BY 1""",
    )
    assert [row[:4] for row in segment_rows] == sorted_tuples(expected_activity)

    values = np.array([row[1:] for row in segment_rows], dtype=float)
    log_values = np.log1p(values[:, :3])
    labels = values[:, 3].astype(int) - 1
    features = (log_values - log_values.mean(axis=0)) / log_values.std(axis=0)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(3)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.97
    mean_delivery_counts = [values[labels == segment, 0].mean() for segment in range(3)]
    assert mean_delivery_counts == sorted(mean_delivery_counts, reverse=True)

    configure({"spark.sql.shuffle.partitions": "3"})
    reordered_source = source_of(
        deliveries=run_sql(sample, "FROM deliveries ORDER BY 1 DESC")
    )
    assert (
        sorted_tuples(queries.customer_segments(spark, reordered_source))
        == segment_rows
    )


def test_customers_with_identical_features_share_a_segment(spark, source_of):
    source = source_of(
        deliveries=[
            (n, None, None, f"Firm {n}", None, 5, None, "2026-06-01", "delivered")
            for n in range(4)
        ]
    )
    assert [row[4] for row in tuples(queries.customer_segments(spark, source))] == [
        1,
        1,
        1,
        1,
    ]


def make_route_pings(route_id: int, vehicle_id: int, lon: float = 1.0) -> list[tuple]:
    """Generate GPS pings about 2 km apart from latitude 1 to latitude 2."""
    ts = "2026-06-01"
    first_id = (route_id * 100 + vehicle_id) * 100
    return [
        (
            first_id + n,
            ts,
            ts,
            vehicle_id,
            None,
            route_id,
            (1 + n / 50, lon),
            (2.0, 1.0),
        )
        for n in range(51)
    ]


def test_proposes_waypoints_only_when_stored_ones_are_sparse_outdated_or_missing(
    spark, source_of
):
    def make_line(lon: float, num_points: int) -> list[tuple]:
        return [(1 + n / (num_points - 1), lon) for n in range(num_points)]

    pings = [
        ping
        for route in (1, 2, 3, 4)
        for vehicle in (1, 2, 3)
        for ping in make_route_pings(route, vehicle)
    ]
    detour_pings = make_route_pings(1, 4, lon=1.1)
    single_journey_pings = make_route_pings(5, 1)
    invalid_pings = [
        (-n, *pings[0][1:6], location, (2.0, 1.0))
        for n, location in enumerate([(0.0, 0.0), (7.0, 7.0), (math.nan, 1.0), None])
    ]
    source = source_of(
        gps_pings=pings * 2 + detour_pings + single_journey_pings + invalid_pings,
        routes_waypoints=[
            (1, make_line(1.0, 28)),
            (2, make_line(1.0, 3)),
            (3, make_line(1.2, 28)),
            (4, []),
            (5, make_line(1.2, 28)),
        ],
    )
    pdf = (
        queries.route_waypoints_from_pings(spark, source)
        .toPandas()
        .sort_values(["route_id", "position"])
    )
    assert sorted(set(zip(pdf.route_id, pdf.stored_state, pdf.proposed))) == [
        (1, "current", False),
        (2, "sparse", True),
        (3, "outdated", True),
        (4, "missing", True),
        (5, "unconfirmed", False),
    ]
    assert (pdf.lon == 1).all() and pdf.groupby("route_id").lat.diff().dropna().between(
        0.01, 0.05
    ).all()
    assert pdf[pdf.route_id == 4].journeys.tolist() == [3] * 28


def test_gps_outliers_do_not_create_waypoint_on_high_traffic_route(spark, source_of):
    pings = [ping for vehicle in range(1, 51) for ping in make_route_pings(1, vehicle)]
    outliers = [
        (-vehicle, *make_route_pings(1, vehicle)[0][1:6], (0.5, 1.0), (2.0, 1.0))
        for vehicle in range(1, 5)
    ]
    corridors_df = corridors.learn_corridors(
        read_table(spark, source_of(gps_pings=pings + outliers), "gps_pings")
    )
    assert corridors_df.agg(F.min("point.lat")).first()[0] == 1


def test_learned_corridors_generalize_to_holdout_vehicles(spark, sample):
    pings_df = read_table(spark, sample, "gps_pings").where("route_id = 7")
    corridors_df = corridors.learn_corridors(pings_df.where("vehicle_id % 3 != 0"))
    waypoints_df = corridors_df.groupBy("route_id").agg(
        collect_list("point").alias("waypoints")
    )
    pdf = (
        check_deviation(pings_df.where("vehicle_id % 3 = 0"), waypoints_df)
        .where("outcome = 'ok'")
        .toPandas()
    )
    assert (
        len(pdf) > 200
        and pdf.deviation_km.median() < 2
        and pdf.is_deviated.mean() < 0.1
    )
