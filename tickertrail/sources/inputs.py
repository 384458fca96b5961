"""Batch and streaming readers that apply the declared schemas to the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from tickertrail import schemas
from tickertrail.sources import files

FILES_PER_BATCH = 1_000


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of input ``name`` under ``data_dir``: a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read input ``name`` from the Parquet data at ``path``."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(path)


def stream_input(
    spark: SparkSession, name: str, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read input ``name`` as a stream of the Parquet files arriving at ``path``."""
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
