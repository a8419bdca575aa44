"""Peer-group anomaly scoring of for-hire trips, for audit.

Each metric is compared against a peer group: distance by route, duration by distance and hour, and
fare and pay by operator, distance and duration. Baselines use log-scale medians and quartiles, so
they are robust to outliers.

An extreme outlier may be alone in its peer group. Small-group baselines are therefore shrunk toward
the global baseline, and speed and fare per mile use groups independent of the measured values.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.barriers import pushdown_barrier
from tripmart.functions.times import hour_of, seconds_between
from tripmart.operators.broadcast import broadcast_if_few_rows, broadcast_if_small
from tripmart.plans.datasets import FHVHV, ROUTE_COLUMNS
from tripmart.scratch import materialize
from tripmart.sources.inputs import Inputs

# Deviation assigned to null, non-positive or non-finite values.
UNUSABLE_DEVIATION = 8.0
# Trips scoring at or above this threshold are flagged for audit.
ANOMALY_SCORE_THRESHOLD = 6.0

_BINS_PER_LOG_UNIT = 50
# Prior spread and its pseudo-count in trips, used to smooth small peer groups.
_PRIOR_SPREAD, _PRIOR_TRIPS = 0.3, 5
_MIN_SPREAD = 0.05
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _safe_log_sql(column: str) -> str:
    return f"IF({column} > 0 AND {column} < double('Infinity'), ln({column}), NULL)"


@dataclass(frozen=True)
class _AnomalyMetric:
    """A log-scale trip metric (``measure``) and its peer-group keys (``peers``).

    If set, ``blames`` names a related metric to report as the reason for this metric's deviation.
    """

    name: str
    measure: str
    peers: tuple[str, ...]
    blames: str | None = None

    @property
    def peer_group(self) -> str:
        """SQL expression that hashes the metric name and peer keys into a peer-group ID."""
        keys_sql = ", ".join(f"{key}, {key} IS NULL" for key in self.peers)
        return f"xxhash64('{self.name}', {keys_sql})"


_PRICING_PEER_KEYS = (
    "hvfhs_license_num",
    "floor(log_miles * 4)",
    "floor(log_seconds * 4)",
)
_ANOMALY_METRICS = (
    _AnomalyMetric("distance", "log_miles", ROUTE_COLUMNS),
    _AnomalyMetric("duration", "log_seconds", ("floor(log_miles * 4)", "hour")),
    _AnomalyMetric(
        "clock", "log_clock - coalesce(log_seconds, log_clock)", ("hvfhs_license_num",)
    ),
    _AnomalyMetric(
        "fare",
        "log_fare",
        (*_PRICING_PEER_KEYS, "(upper(shared_request_flag) <=> 'Y')"),
    ),
    _AnomalyMetric("pay", "log_pay", _PRICING_PEER_KEYS),
    _AnomalyMetric("speed", "log_miles - log_seconds", ("hour",)),
    # Add one mile to account for the base charge; otherwise every short trip looks overpriced.
    _AnomalyMetric(
        "fare_per_mile",
        "log_fare - log1p(exp(log_miles))",
        ("hvfhs_license_num",),
        "fare",
    ),
)


def _add_log_features(trips: DataFrame) -> DataFrame:
    elapsed = seconds_between("pickup_datetime", "dropoff_datetime")
    return trips.withColumns(
        {"clock": elapsed, "hour": hour_of("pickup_datetime")}
    ).selectExpr(
        "*",
        f"{_safe_log_sql('trip_miles')} AS log_miles",
        f"{_safe_log_sql('trip_time')} AS log_seconds",
        f"{_safe_log_sql('clock')} AS log_clock",
        f"{_safe_log_sql('base_passenger_fare')} AS log_fare",
        f"{_safe_log_sql('driver_pay')} AS log_pay",
    )


def compute_peer_baselines(trips: DataFrame) -> DataFrame:
    """Compute the smoothed median (``typical``) and scale (``spread``) of each ``peer_group``.

    Values are pre-aggregated into a fine histogram, so group size is bounded for any trip count.
    """
    stack_args = ", ".join(
        f"{i}, {m.peer_group}, {m.measure}" for i, m in enumerate(_ANOMALY_METRICS)
    )
    histogram = materialize(
        _add_log_features(trips)
        .selectExpr(
            f"stack({len(_ANOMALY_METRICS)}, {stack_args}) AS (aspect, peer_group, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy(
            "aspect",
            "peer_group",
            F.expr(f"int(rint(value * {_BINS_PER_LOG_UNIT})) AS bin"),
        )
        .count()
    )
    global_baselines = _summarise_histogram(histogram, "aspect").selectExpr(
        "aspect", "typical AS overall_typical", "spread AS overall_spread"
    )
    # The global baseline replaces one observation per group, as that may be the scored trip itself.
    return (
        _summarise_histogram(histogram, "aspect", "peer_group")
        .join(broadcast_if_few_rows(global_baselines, len(_ANOMALY_METRICS)), "aspect")
        .selectExpr(
            "peer_group",
            "(typical * (trips - 1) + overall_typical) / trips AS typical",
            "sqrt((pow(spread, 2) * (trips - 1) + pow(overall_spread, 2)) / trips) AS spread",
        )
    )


def _summarise_histogram(histogram: DataFrame, *keys: str) -> DataFrame:
    quartiles = histogram.groupBy(*keys).agg(
        F.expr("sum(count) AS trips"),
        F.expr(
            f"percentile(bin / {_BINS_PER_LOG_UNIT}, array(0.25, 0.5, 0.75), count) AS marks"
        ),
    )
    weighted_var = f"pow((marks[2] - marks[0]) / {_NORMAL_IQR}D, 2) * trips"
    smoothed_std = f"sqrt(({weighted_var} + {_PRIOR_SPREAD**2 * _PRIOR_TRIPS}D) / (trips + {_PRIOR_TRIPS}))"
    return quartiles.selectExpr(
        *keys,
        "trips",
        "marks[1] AS typical",
        f"greatest({smoothed_std}, {_MIN_SPREAD}D) AS spread",
    )


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add a robust z-score per metric and an overall anomaly score to each trip.

    ``anomaly_score`` is the L2 norm of the z-scores, ``main_reason`` names the largest in magnitude
    and ``needs_audit`` flags high scores. A metric with no peer baseline has a z-score of zero.
    """
    baselines = broadcast_if_small(baselines)
    scored = _add_log_features(trips)
    for metric in _ANOMALY_METRICS:
        z_score = f"coalesce(({metric.measure} - typical) / spread, 0)"
        deviation = F.expr(
            f"IF({metric.measure} IS NULL, {UNUSABLE_DEVIATION}D, {z_score})"
        )
        with_baseline = scored.join(
            baselines, F.expr(f"{metric.peer_group} = peer_group"), "left"
        )
        scored = with_baseline.select(
            F.expr("* EXCEPT (peer_group, typical, spread)"),
            pushdown_barrier(deviation).alias(f"{metric.name}_deviation"),
        )

    sum_squares = " + ".join(
        f"{m.name}_deviation * {m.name}_deviation" for m in _ANOMALY_METRICS
    )
    magnitudes = {
        metric: f"abs({metric.name}_deviation)" for metric in _ANOMALY_METRICS
    }
    reason_cases = " ".join(
        f"WHEN {sql} THEN '{m.blames or m.name}'" for m, sql in magnitudes.items()
    )
    return scored.selectExpr(
        *trips.columns,
        *(f"{metric.name}_deviation" for metric in _ANOMALY_METRICS),
        f"sqrt({sum_squares}) AS anomaly_score",
        f"CASE greatest({', '.join(magnitudes.values())}) {reason_cases} END AS main_reason",
        f"sqrt({sum_squares}) >= {ANOMALY_SCORE_THRESHOLD}D AS needs_audit",
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peer-group baselines from for-hire trips and score every trip against them."""
    trips = Inputs(spark, data_dir).trips(FHVHV)
    return score_trips(trips, materialize(compute_peer_baselines(trips)))
