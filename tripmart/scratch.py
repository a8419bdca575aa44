"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique folder under the checkpoint folder. It is deleted on application exit."""
    folder = f"{get_checkpoint_folder(spark)}/tripmart-{uuid.uuid4().hex}"
    files.make_folder(spark, folder, temporary=True)
    return folder


def is_scratch_path(path: str) -> bool:
    """Return whether ``path`` is in a folder created by :func:`create_scratch_folder`."""
    return re.search(r"/tripmart-[0-9a-f]{32}(/|$)", path) is not None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    This truncates the lineage and gives downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Faster than :func:`materialize`, but provides no accurate size statistics."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_checkpoint_folder(df.sparkSession))
    return df.checkpoint()
