"""Audit the dimension tables for missing codes and duplicate natural keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.lookups import count_code_uses, count_matches
from tripmart.plans.datasets import FramesByDataset, Dataset, Lookup
from tripmart.plans.facts import union_datasets
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs


def count_unmatched(
    trips: DataFrame, dataset: Dataset, dimensions: Dimensions
) -> DataFrame:
    """Count unmatched trips per lookup and raw value. Each lookup is evaluated independently."""
    column_types = {name.lower(): data_type for name, data_type in trips.dtypes}
    stack_args = ", ".join(
        f"IF({lookup.matches} = 0, '{lookup.name}', NULL), "
        f"IF({lookup.matches} = 0, {_as_text(lookup, column_types[lookup.column])}, NULL)"
        for lookup in dataset.lookups
    )
    return (
        count_matches(trips, dataset.lookups, dimensions)
        .filter(" OR ".join(f"{lookup.matches} = 0" for lookup in dataset.lookups))
        .selectExpr(
            f"stack({len(dataset.lookups)}, {stack_args}) AS (lookup_name, raw_value)"
        )
        .filter("lookup_name IS NOT NULL")
        .groupBy("lookup_name", "raw_value")
        .agg(F.count("*").alias("trips"))
    )


def _as_text(lookup: Lookup, data_type: str) -> str:
    """Return SQL that formats a lookup value as it would appear in the dimension.

    Values that can never be a valid code, such as fractions and NaN, become ``invalid``.
    """
    column = lookup.column
    if lookup.dimension == "date":
        return f"string(to_date({column}))"
    if data_type not in ("float", "double"):
        return f"string({column})"
    is_long = f"{column} = rint({column}) AND {column} >= -pow(2, 63) AND {column} < pow(2, 63)"
    return f"IF({column} IS NULL OR {is_long}, string(try_cast({column} AS bigint)), 'invalid')"


def find_repeated_members(trips: FramesByDataset, dimensions: Dimensions) -> DataFrame:
    """Find duplicate zone and date natural keys, and count the trips that each one fans out."""

    def find_duplicates(
        dimension: str, natural_key: str, surrogate_key: str
    ) -> DataFrame:
        grouped = dimensions.table(dimension).groupBy(F.col(natural_key).alias("code"))
        duplicates = grouped.agg(
            F.count("*").alias("listings"),
            F.min(surrogate_key).alias("lowest_key"),
            F.max(surrogate_key).alias("highest_key"),
        ).filter("code IS NOT NULL AND listings > 1")
        trip_counts = count_code_uses(
            trips, dimension, suffix="rows", once_per_trip=True
        )
        report = duplicates.join(trip_counts, "code", "left").selectExpr(
            f"'{dimension}' AS dimension",
            "string(code) AS member_code",
            "* EXCEPT (code)",
        )
        return report.fillna({f"{dataset.name}_rows": 0 for dataset in trips})

    duplicate_zones = find_duplicates("zone", "locationid", "taxi_zone_key")
    return duplicate_zones.unionByName(find_duplicates("date", "full_date", "date_key"))


def unmatched_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every code, location and date with no dimension match, for all fifteen lookups."""
    inputs = Inputs(spark, data_dir)
    return union_datasets(inputs.all_trips(), count_unmatched, inputs.dimensions)


def dim_key_dups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate locations and dates in the dimensions, with affected trip counts."""
    inputs = Inputs(spark, data_dir)
    return find_repeated_members(inputs.all_trips(), inputs.dimensions)
