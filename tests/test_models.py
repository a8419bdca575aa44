"""Test the models against reference solutions, holdout data and injected anomalies."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import column, dimensions, trips
from tests.comparing import assert_same_rows, run_sql
from tripmart.models.anomalies import (
    compute_peer_baselines,
    score_trips,
    trip_anomaly_scores,
)
from tripmart.models.fare_rates import fare_rate_fit, fit_fare_rates
from tripmart.models.features import HOLDOUT_START
from tripmart.models.tips import fit_tipping, predict_tipping, tip_model
from tripmart.models.trip_time import fit_trip_time, predict_trip_time, trip_time_model
from tripmart.models.zone_demand import (
    cluster_by_hourly_profile,
    forecast_demand,
    zone_demand_clusters,
    zone_demand_forecast,
)
from tripmart.plans.datasets import DELIVERY_COLUMNS, FHVHV
from tripmart.sources.inputs import Inputs

TRIP_KEY_SQL = "hvfhs_license_num, pickup_datetime, pulocationid, dolocationid"
VALID_TRIPS_SQL = "fhvhv_trips WHERE trip_miles > 0 AND trip_miles <= 200 AND trip_time BETWEEN 1 AND 86400"
AFTER_CUTOFF_SQL = "pickup_datetime >= '2023-04-01'"


class TestFareRates:
    def test_rates_match_least_squares_solution(self, spark, data_dir):
        _, groups = run_sql(
            data_dir,
            f"""SELECT hvfhs_license_num, list([1, trip_miles, trip_time / 60, base_passenger_fare])
            FROM {VALID_TRIPS_SQL} AND base_passenger_fare > 0 AND base_passenger_fare <= 2000
                AND hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
            GROUP BY ALL""",
        )
        expected = []
        for license_num, rows in groups:
            features = np.array(rows)[:, :3]
            fares = np.array(rows)[:, 3]
            rates = np.linalg.lstsq(features, fares)[0]
            rmse = math.sqrt(np.mean((features @ rates - fares) ** 2))
            expected.append((license_num, len(rows), *rates.tolist(), rmse))
        assert_same_rows(fare_rate_fit(spark, data_dir), expected)

    @staticmethod
    def fit(spark, lengths):
        overrides = (
            {
                "trip_miles": miles,
                "trip_time": seconds,
                FHVHV.fare: 2.5 + 1.7 * miles + 0.01 * seconds,
            }
            for miles, seconds in lengths
        )
        return fit_fare_rates(trips(spark, FHVHV, *overrides)).first()[2:]

    def test_recovers_exact_rates_from_noiseless_fares(self, spark):
        rates = self.fit(spark, [(1.1, 400), (7.3, 900), (3.3, 2000)])
        assert rates == pytest.approx((2.5, 1.7, 0.6, 0), abs=1e-9)

    @pytest.mark.parametrize(
        "lengths",
        [
            [(1.1, 400), (7.3, 900)],
            [(0.1, 7 * step) for step in range(1, 100)],
            [(0.3 + 0.1 * step, 7 * step) for step in range(1, 100)],
        ],
        ids=["two trips", "one distance", "one speed"],
    )
    def test_rank_deficient_fit_returns_nulls(self, spark, lengths):
        assert self.fit(spark, lengths) == (None,) * 4


class TestTripTime:
    def test_every_holdout_trip_has_positive_prediction(self, spark, data_dir):
        scored_rows = trip_time_model(spark, data_dir).collect()
        sql = f"SELECT {TRIP_KEY_SQL}, trip_miles, trip_time FROM {VALID_TRIPS_SQL} AND {AFTER_CUTOFF_SQL}"
        assert_same_rows([row[:-1] for row in scored_rows], run_sql(data_dir, sql)[1])
        assert all(0 < row.predicted_seconds < math.inf for row in scored_rows)

    @pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
    def test_holdout_mae_is_well_below_median_baseline(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        scored_pdf = trip_time_model(spark, data_dir).toPandas()
        sql = f"SELECT median(trip_time) FROM {VALID_TRIPS_SQL} AND NOT {AFTER_CUTOFF_SQL}"
        [(median,)] = run_sql(data_dir, sql)[1]
        mae = (scored_pdf.trip_time - scored_pdf.predicted_seconds).abs().mean()
        assert mae < 0.35 * (scored_pdf.trip_time - median).abs().mean()


class TestTips:
    def test_every_holdout_trip_has_valid_probability(self, spark, data_dir):
        scored_rows = tip_model(spark, data_dir).collect()
        sql = f"""SELECT {TRIP_KEY_SQL}, base_passenger_fare, tips > 0 FROM fhvhv_trips WHERE {AFTER_CUTOFF_SQL}
            AND isfinite(tips + base_passenger_fare) AND tips >= 0 AND base_passenger_fare > 0"""
        assert_same_rows([row[:-1] for row in scored_rows], run_sql(data_dir, sql)[1])
        assert all(0 <= row.tip_probability <= 1 for row in scored_rows)

    def test_holdout_probabilities_meet_auc_and_calibration_thresholds(
        self, spark, medium_dir
    ):
        scored_pdf = tip_model(spark, medium_dir).toPandas()
        n_tipped = scored_pdf.tipped.sum()
        n_untipped = (~scored_pdf.tipped).sum()
        rank_sum = scored_pdf.tip_probability.rank()[scored_pdf.tipped].sum()
        assert (rank_sum - n_tipped * (n_tipped + 1) / 2) / (
            n_tipped * n_untipped
        ) > 0.65
        assert scored_pdf.tip_probability.mean() == pytest.approx(
            scored_pdf.tipped.mean(), abs=0.02
        )


@pytest.mark.parametrize(
    ("fit", "predict"),
    [(fit_trip_time, predict_trip_time), (fit_tipping, predict_tipping)],
)
def test_learns_per_location_effects_and_treats_unseen_locations_as_neutral(
    spark, fit, predict
):
    low = {"pulocationid": 39, "trip_time": 300, "tips": 0.0}
    high = {"pulocationid": 999, "trip_time": 1200, "tips": 2.0}
    model = fit(trips(spark, FHVHV, *[low, high] * 50))
    test_df = trips(
        spark, FHVHV, *({"pulocationid": location} for location in (39, 999, 359, None))
    )
    predictions = {
        row.pulocationid: row[-1] for row in predict(model, test_df).collect()
    }
    assert (
        1.5 * predictions[39]
        < predictions[359]
        == predictions[None]
        < predictions[999] / 1.5
    )


class TestForecast:
    def test_actual_and_naive_counts_use_latest_deliveries(self, spark, data_dir):
        _, expected = run_sql(
            data_dir,
            """WITH latest AS (
                SELECT * FROM fhvhv_trips
                QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY source_month)
            ),
            days AS (SELECT DISTINCT locationid, unnest(range(28))::INT AS ahead FROM taxi_zone_dim)
            SELECT
                locationid,
                DATE '2023-04-01' + ahead,
                count(*) FILTER (pickup_datetime::DATE = DATE '2023-04-01' + ahead),
                count(*) FILTER (pickup_datetime::DATE = DATE '2023-03-25' + ahead % 7)
            FROM days LEFT JOIN latest ON pulocationid = locationid
            WHERE locationid IS NOT NULL
            GROUP BY ALL""",
        )
        rows = zone_demand_forecast(spark, data_dir).collect()
        assert_same_rows([row[:-1] for row in rows], expected)
        assert all(0 <= row.forecast_trips < math.inf for row in rows)

    @pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
    def test_forecast_beats_seasonal_naive_baseline(self, spark, request, tables):
        forecast_pdf = zone_demand_forecast(
            spark, request.getfixturevalue(tables)
        ).toPandas()
        squared_error = (
            (forecast_pdf.forecast_trips - forecast_pdf.actual_trips) ** 2
        ).sum()
        assert (
            squared_error
            < 0.75 * ((forecast_pdf.naive_trips - forecast_pdf.actual_trips) ** 2).sum()
        )

    def test_extrapolates_trend_and_ignores_outage_day(self, spark):
        raw_df = spark.range(-91, 28).selectExpr(
            "explode(sequence(1, IF(id = -3, 1, int(1000 * pow(1.01, id / 7)))))",
            "TIMESTAMP_NTZ '2023-04-01 12:00:00' + make_dt_interval(id) AS pickup_datetime",
            "1L AS pulocationid",
            *(f"DATE '2023-05-01' AS {name}" for name in DELIVERY_COLUMNS),
        )
        rows = forecast_demand(
            raw_df, dimensions(spark, locations=[1]).zones, HOLDOUT_START
        ).collect()
        assert len(rows) == 28
        assert all(
            row.forecast_trips == pytest.approx(row.actual_trips, abs=3) for row in rows
        )

    def test_holdout_trips_do_not_leak_into_forecast(self, spark, small_dir):
        inputs = Inputs(spark, small_dir)
        raw_df = inputs.trips(FHVHV)
        perturbed_df = raw_df.withColumn(
            "pulocationid", F.expr(f"IF({AFTER_CUTOFF_SQL}, 7, pulocationid)")
        )
        before_df, after_df = (
            forecast_demand(df, inputs.zones, HOLDOUT_START)
            for df in (raw_df, perturbed_df)
        )
        assert_same_rows(before_df.drop("actual_trips"), after_df.drop("actual_trips"))


class TestClusters:
    def test_assigns_each_location_to_nearest_centroid(self, spark, data_dir):
        _, pickups = run_sql(
            data_dir,
            """SELECT pulocationid, hour(pickup_datetime) FROM fhvhv_trips
            WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL""",
        )
        counts = {location: np.zeros(24) for location, _ in pickups}
        for location, hour in pickups:
            counts[location][hour] += 1
        rows = zone_demand_clusters(spark, data_dir).collect()
        assert_same_rows(
            [row[:2] for row in rows], [(k, int(v.sum())) for k, v in counts.items()]
        )

        profiles = pd.DataFrame([counts[row.pulocationid] / row.trips for row in rows])
        centroids = profiles.groupby(pd.Series([row.cluster_id for row in rows])).mean()
        assert len(centroids) == min(4, len(profiles.drop_duplicates()))
        for row, profile in zip(rows, profiles.to_numpy()):
            distances = ((centroids - profile) ** 2).sum(axis=1) ** 0.5
            assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-9)
            assert row.distance <= distances.min() + 1e-9
            members = [
                other.pulocationid
                for other in rows
                if other.cluster_id == row.cluster_id
            ]
            assert row.cluster_id == min(members)

    def test_cluster_count_does_not_exceed_distinct_profiles(self, spark):
        pickups = (
            {
                "pulocationid": location,
                "pickup_datetime": datetime(2023, 1, 1, location % 3 + hour),
            }
            for location in range(30)
            for hour in (0, 1, 2)
        )
        clusters_df = cluster_by_hourly_profile(trips(spark, FHVHV, *pickups))
        assert column(clusters_df, "cluster_id") == [0] * 10 + [1] * 10 + [2] * 10


class TestAnomalies:
    def test_every_trip_is_scored(self, spark, data_dir):
        scored_df = trip_anomaly_scores(spark, data_dir)
        assert_same_rows(
            scored_df.select(*FHVHV.raw_columns), Inputs(spark, data_dir).trips(FHVHV)
        )
        assert all(
            0 <= score < math.inf for score in column(scored_df, "anomaly_score")
        )

    @pytest.mark.parametrize(
        ("reason", "name", "planted"),
        [
            ("fare", "base_passenger_fare", "base_passenger_fare * 10"),
            ("pay", "driver_pay", "driver_pay / 10"),
            ("pay", "driver_pay", "double('NaN')"),
            ("clock", "dropoff_datetime", "dropoff_datetime + INTERVAL 5 HOURS"),
        ],
    )
    def test_flags_injected_anomalies_with_expected_reason(
        self, spark, medium_dir, reason, name, planted
    ):
        raw_df = Inputs(spark, medium_dir).trips(FHVHV)
        baselines = compute_peer_baselines(raw_df.where(f"NOT {AFTER_CUTOFF_SQL}"))
        holdout_df = raw_df.where(AFTER_CUTOFF_SQL)

        def compute_flag_rate(df):
            is_flagged = f"needs_audit AND main_reason = '{reason}'"
            return (
                score_trips(df, baselines)
                .selectExpr(f"avg(int({is_flagged}))")
                .first()[0]
            )

        assert compute_flag_rate(holdout_df) < 0.02
        assert compute_flag_rate(holdout_df.withColumn(name, F.expr(planted))) > 0.9

    def test_extreme_outlier_without_peers_scores_in_top_percentile(
        self, spark, medium_dir, tmp_path
    ):
        start = datetime(2023, 3, 1, 9)
        timestamps = {
            "pickup_datetime": start,
            "dropoff_datetime": start + timedelta(seconds=60),
        }
        outlier = {
            "pulocationid": 777,
            "trip_miles": 900.0,
            "trip_time": 60,
            **timestamps,
        }
        outlier_df = trips(
            spark, FHVHV, {**outlier, FHVHV.fare: 90_000.0, "driver_pay": 0.01}
        )
        raw_df = Inputs(spark, medium_dir).trips(FHVHV)
        raw_df.union(outlier_df).write.parquet(f"{tmp_path}/{FHVHV.raw_table}.parquet")

        scored_pdf = trip_anomaly_scores(spark, str(tmp_path)).toPandas()
        outlier_row = scored_pdf.query("pulocationid == 777").squeeze()
        assert (
            outlier_row.needs_audit
            and (scored_pdf.anomaly_score > outlier_row.anomaly_score).mean() < 0.01
        )
        elapsed_seconds = (
            scored_pdf.dropoff_datetime - scored_pdf.pickup_datetime
        ).dt.total_seconds()
        normal_pdf = scored_pdf[
            (elapsed_seconds - scored_pdf.trip_time).abs() <= 60
        ].query(
            "0.1 < trip_miles < 100 and 1 < base_passenger_fare < 200 and driver_pay > 1"
        )
        assert (
            len(normal_pdf) > 0.9 * len(scored_pdf)
            and normal_pdf.needs_audit.mean() < 0.02
        )

    def test_flags_distance_outlier_within_route(self, spark):
        def make_trip(miles):
            start = datetime(2023, 3, 1, 9)
            timestamps = {
                "pickup_datetime": start,
                "dropoff_datetime": start + timedelta(minutes=10),
            }
            return {"trip_miles": miles, "trip_time": 600, **timestamps}

        raw_df = trips(
            spark,
            FHVHV,
            *(make_trip(2 + step / 100) for step in range(40)),
            make_trip(30.0),
        )
        flagged_df = score_trips(raw_df, compute_peer_baselines(raw_df)).where(
            "needs_audit"
        )
        assert_same_rows(flagged_df["trip_miles", "main_reason"], [(30.0, "distance")])
