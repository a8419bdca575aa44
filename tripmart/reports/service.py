"""Service quality reports for the for-hire operators: wait times and request fulfilment."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import hour_of, month_of, seconds_between
from tripmart.operators.lookups import attach_zone_attribute
from tripmart.operators.quantiles import exact_quantiles
from tripmart.plans.datasets import FHVHV
from tripmart.scratch import materialize
from tripmart.sources.inputs import Inputs

WAIT_PERCENTS = (50, 90, 99)
# Shared rides and wheelchair-accessible vehicles. Each has a request flag and a match flag.
SPECIAL_SERVICES = ("shared", "wav")


def group_by_month_and_license(fhvhv_fact: DataFrame) -> GroupedData:
    """Group trips with a non-null pickup date key by pickup month and operator."""
    return fhvhv_fact.filter("pickup_date_key IS NOT NULL").groupBy(
        month_of("pickup_datetime").alias("pickup_month"),
        F.col("hvfhs_license_key").alias("hvfhs_license_key"),
    )


def compute_wait_percentiles(fhvhv_fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact percentiles of the wait from request to pickup, in seconds.

    Pre-booked rides, where the pickup precedes the request time, are excluded.
    """
    trips = attach_zone_attribute(
        fhvhv_fact, zones, "pick_up_location_key", "borough", "pickup_borough"
    )
    wait_times = trips.filter("pickup_datetime >= request_datetime").select(
        F.col("hvfhs_license_key").alias("hvfhs_license_key"),
        "pickup_borough",
        hour_of("request_datetime").alias("request_hour"),
        seconds_between("request_datetime", "pickup_datetime").alias("wait"),
    )
    group_cols = ["hvfhs_license_key", "pickup_borough", "request_hour"]
    # Materialize first: exact percentiles take several passes, and each would recompute the joins.
    return exact_quantiles(
        materialize(wait_times), group_cols, "wait", WAIT_PERCENTS
    ).selectExpr(
        *group_cols,
        "group_size AS trips",
        *(f"p{p} AS p{p}_seconds" for p in WAIT_PERCENTS),
    )


def compute_request_fulfilment(fhvhv_fact: DataFrame) -> DataFrame:
    """Compute request counts and fulfilment rates per month, operator and special service."""

    def build_counts_sql(service: str) -> str:
        is_requested = f"({service}_request_flag IN ('Y', 'y'))"
        is_matched = f"({service}_match_flag IN ('Y', 'y'))"
        return f"""struct(
            '{service}' AS service,
            count(*) AS trips,
            count_if({is_requested}) AS requested,
            count_if({is_matched} AND {is_requested}) AS fulfilled,
            count_if({is_matched} AND {is_requested} IS NOT TRUE) AS unrequested
        )"""

    service_counts = F.array(
        *(F.expr(build_counts_sql(service)) for service in SPECIAL_SERVICES)
    )
    return (
        group_by_month_and_license(fhvhv_fact)
        .agg(service_counts.alias("services"))
        .selectExpr("pickup_month", "hvfhs_license_key", "inline(services)")
        .selectExpr("*", "try_divide(fulfilled, requested) AS fulfilled_share")
    )


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact wait time percentiles by operator, pickup borough and request hour."""
    inputs = Inputs(spark, data_dir)
    return compute_wait_percentiles(inputs.fact(FHVHV), inputs.zones)


def shared_and_wav_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request fulfilment rates for shared rides and wheelchair-accessible vehicles."""
    return compute_request_fulfilment(
        Inputs(spark, data_dir).fact(FHVHV.requiring("pickup_date"))
    )
