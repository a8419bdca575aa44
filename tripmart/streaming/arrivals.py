"""Read raw files as a stream and start streaming queries.

None of the jobs sets a watermark. Trips arrive months late and some timestamps are decades in the
future, so any watermark would drop valid trips.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart import files
from tripmart.plans.datasets import Dataset
from tripmart.schemas import to_ddl

MAX_FILES_PER_BATCH = 1000
# By default Spark silently skips files more than a week older than the newest it has seen. A
# backfill that preserves modification times produces such files, so effectively disable the limit.
_MAX_FILE_AGE = "36500d"


def stream_trips(
    spark: SparkSession,
    dataset: Dataset,
    path: str,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream raw trips from existing and newly arriving Parquet files at ``path``."""
    if files.is_file(spark, path):
        # Spark streams only directories and globs, so turn the file path into a matching glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(to_ddl(dataset.raw_columns))
    return reader.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint``.

    With an ``interval`` such as ``"5 minutes"``, it keeps polling for new files. Without one, it
    processes the available files and stops, which suits a scheduled job.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
