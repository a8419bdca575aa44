"""Read and write CSV files with a header, preserving commas, quotes, newlines and whitespace."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import Columns, to_ddl
from tripmart.sinks.folders import check_safe_to_overwrite

ISO_DATE = "yyyy-MM-dd"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV. Nulls and empty strings both become empty fields."""
    check_safe_to_overwrite(df, path)
    df.write.csv(
        path, mode="overwrite", dateFormat=ISO_DATE, emptyValue="", **_CSV_OPTIONS
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, taking their names from the header. Empty fields are null."""
    return spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, columns: Columns, date_format: str = ISO_DATE
) -> DataFrame:
    """Read CSV with the schema ``columns``. A header mismatch or malformed value fails the job."""
    return spark.read.csv(
        path,
        schema=to_ddl(columns),
        enforceSchema=False,
        mode="FAILFAST",
        dateFormat=date_format,
        multiLine=True,
        **_CSV_OPTIONS,
    )
