"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number as ``output_col``. The ``order_by`` columns must form a unique key.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    # Range bounds are sampled, so materialize to give both uses below the same partitioning.
    materialized = materialize(partitioned)
    # This unpartitioned window only processes one aggregate row per range.
    running_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        materialized.groupBy("range")
        .count()
        .select(
            "range",
            (F.sum("count").over(running_window) - F.col("count")).alias("rows_before"),
        )
    )
    row_num = F.row_number().over(Window.partitionBy("range").orderBy(*order_by))
    numbered = materialized.join(offsets, "range").withColumn(
        output_col, F.col("rows_before") + row_num
    )
    return numbered.drop("range", "rows_before")
