"""Read-only stage checks that report what a load would select, reject or ignore."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.text import ascii_upper
from tripmart.plans.datasets import DATASETS, FramesByDataset, Dataset
from tripmart.plans.facts import union_datasets
from tripmart.schemas import union_all
from tripmart.sources.dimensions import DIMENSION_NAMES, Dimensions, to_member_schema
from tripmart.sources.inputs import Inputs
from tripmart.sources.stage import FILE_PATTERN
from tripmart.staging.records import (
    OUTPUT_ROOT,
    POSITION_COLUMNS,
    convert_records,
    in_stage,
    matches_pattern,
    parse_json_objects,
    select_records,
)


def list_files(
    records: DataFrame, output_root: str = OUTPUT_ROOT, pattern: str = FILE_PATTERN
) -> DataFrame:
    """List each run's files with their stage (if any), load selection flag and record count."""
    stage_name = F.coalesce(
        *(
            F.when(in_stage(dataset, output_root), dataset.stage_name)
            for dataset in DATASETS
        )
    )
    file_counts = records.groupBy("run_date", "file_path").agg(
        F.count("*").alias("records")
    )
    return file_counts.select(
        "run_date",
        "file_path",
        stage_name.alias("stage_name"),
        (stage_name.isNotNull() & matches_pattern(pattern)).alias("selected"),
        "records",
    )


def count_duplicate_payloads(records: DataFrame) -> DataFrame:
    """Count records per run and file whose payload also appears in a file that sorts earlier.

    ``also_in`` is the first such file in path order. Payloads are hashed before the shuffle and
    pre-aggregated by file, so each window partition has at most one row per file.
    """
    payload_counts = (
        records.filter("payload IS NOT NULL")
        .groupBy("run_date", F.sha2("payload", 256).alias("digest"), "file_path")
        .count()
    )
    first_file = F.min("file_path").over(Window.partitionBy("run_date", "digest"))
    return (
        payload_counts.withColumn("also_in", first_file)
        .filter("file_path != also_in")
        .groupBy("run_date", "file_path", "also_in")
        .agg(F.sum("count").alias("repeated_records"))
    )


def list_faults(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per value that would fail to load, with its error message."""
    # inline_outer avoids the optimizer's empty-array filter, which would run the conversion twice.
    errors = convert_records(records, dataset).select(
        *POSITION_COLUMNS, F.inline_outer("faults")
    )
    return errors.filter("column_name IS NOT NULL")


def count_fields(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the records in each run where a field is populated, null or absent.

    Covers the table's columns and every top-level field found. Records are pre-aggregated by their
    list of field names, so only the few distinct lists are exploded.
    """
    target_columns = F.lit(list(dataset.table_columns)).cast("array<string>")
    field_list_counts = (
        parse_json_objects(records, "payload", None, "fields")
        .filter("fields IS NOT NULL")
        .groupBy(
            "run_date",
            F.map_keys("fields").alias("names"),
            F.expr(
                "map_keys(map_filter(fields, (name, text) -> text IS NULL)) AS null_names"
            ),
        )
        .agg(F.count("*").alias("records"))
    )
    run_counts = field_list_counts.groupBy("run_date").agg(
        F.sum("records").alias("run_records")
    )
    unpivot_sql = """stack(
        3,
        array_except(names, null_names), records, 0L,
        array_distinct(null_names), 0L, records,
        targets, 0L, 0L
    ) AS (names, with_value, with_null)"""
    field_counts = (
        field_list_counts.withColumn("targets", target_columns)
        .selectExpr("run_date", unpivot_sql)
        .withColumn("field_name", F.explode("names"))
        .groupBy("run_date", "field_name")
        .agg(
            F.sum("with_value").alias("with_value"),
            F.sum("with_null").alias("with_null"),
        )
    )
    status = (
        F.when(F.array_contains(target_columns, F.col("field_name")), "expected")
        .when(F.array_contains(target_columns, ascii_upper("field_name")), "wrong_case")
        .otherwise("unknown")
    )
    return field_counts.join(run_counts, "run_date").select(
        "run_date",
        "field_name",
        status.alias("field_status"),
        "with_value",
        "with_null",
        F.expr("run_records - with_value - with_null AS absent"),
    )


def find_orphan_keys(records: FramesByDataset, dimensions: Dimensions) -> DataFrame:
    """Count the loadable records for each surrogate key with no matching dimension row."""

    def unpivot_keys(selected: DataFrame, dataset: Dataset) -> DataFrame:
        stack_args = ", ".join(
            f"'{lookup.dimension}', '{lookup.key}', string({lookup.key})"
            for lookup in dataset.lookups
        )
        unpivot_sql = f"stack({len(dataset.lookups)}, {stack_args}) AS (dimension, key_column, key_value)"
        keys = convert_records(selected, dataset).selectExpr(
            "run_date", "faults", unpivot_sql
        )
        # A single predicate on both columns prevents pushdown below the conversion it depends on.
        return keys.filter("IF(faults IS NULL, key_value, NULL) IS NOT NULL").drop(
            "faults"
        )

    key_counts = (
        union_datasets(records, unpivot_keys)
        .groupBy("dataset", "dimension", "key_column", "key_value")
        .agg(F.count("*").alias("records"), F.min("run_date").alias("first_run_date"))
    )
    members = union_all(
        to_member_schema(dimensions.table(name), name) for name in DIMENSION_NAMES
    )
    dimension_keys = members.selectExpr("dimension", "string(member_key) AS key_value")
    orphans = key_counts.join(dimension_keys, ["dimension", "key_value"], "left_anti")
    return orphans.select(
        "dataset", "key_column", "key_value", "records", "first_run_date"
    )


def _select_records_by_dataset(inputs: Inputs) -> FramesByDataset:
    return {
        dataset: select_records(inputs.staged_records, dataset) for dataset in DATASETS
    }


def stage_file_listing(
    spark: SparkSession, data_dir: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """List files inside and outside each stage, flagging those that a load selects."""
    return list_files(Inputs(spark, data_dir).staged_records, pattern=pattern)


def stage_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find selected files, such as backup copies, that duplicate another file's records."""
    selected = _select_records_by_dataset(Inputs(spark, data_dir))
    return union_datasets(
        selected, lambda records, _: count_duplicate_payloads(records)
    )


def stage_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged value that would fail to load, by run, file, row and column."""
    errors = union_datasets(
        _select_records_by_dataset(Inputs(spark, data_dir)), list_faults
    )
    return errors.select(*POSITION_COLUMNS, "column_name", "dataset", "message")


def stage_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find table columns that would silently load as null, and fields that a load would ignore."""
    return union_datasets(
        _select_records_by_dataset(Inputs(spark, data_dir)), count_fields
    )


def staged_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surrogate keys in the loadable records that have no matching dimension row."""
    inputs = Inputs(spark, data_dir)
    return find_orphan_keys(_select_records_by_dataset(inputs), inputs.dimensions)
