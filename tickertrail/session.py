"""SparkSession configuration for tickertrail jobs."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The queries share most of their stages; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_LOCAL_SPARK_CONF = {
    # On a local disk, the default manager starts a subprocess for nearly every file operation.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    # The default file system writes a checksum file per file, doubling the cost of small writes.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.ui.showConsoleProgress": "false",
}


def create_session_builder() -> SparkSession.Builder:
    """Create a builder with the library's config, leaving master and sizing to ``spark-submit``."""
    return SparkSession.builder.appName("tickertrail").config(map=_SPARK_CONF)


def create_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    return (
        create_session_builder()
        .master(f"local[{cores}]")
        .config(map=_LOCAL_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.driver.memory", memory)
        .getOrCreate()
    )
