"""Store shards in a directory that a training run can read, resume from and verify after a copy.

The directory contains ``rows`` (the data, partitioned by shard), ``columns`` (an empty table that
stores the schema) and ``manifest``, which is written last. The manifest lets a data loader find
the file containing a slot without opening any data files.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    to_json,
    when,
    xxhash64,
)

from tickertrail.llm.frames import pack_rows
from tickertrail.llm.sharding import write_shards

_FILE_KEY = ["shard", "file"]
_FILE_STATS_COLUMNS = ["first_slot", "n_rows", "checksum"]


def publish_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write unmodified sharding output to the new directory ``path`` and return its manifest.

    The manifest lists each ``file`` with its ``shard``, ``first_slot``, ``n_rows`` and a
    ``checksum`` of all its values. Empty input produces an empty manifest.
    """
    spark = sharded_df.sparkSession
    write_shards(sharded_df, f"{path}/rows")
    sharded_df.limit(0).write.parquet(f"{path}/columns")
    _compute_file_stats(read_shards(spark, path)).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest written by `publish_shards`."""
    return spark.read.parquet(f"{path}/manifest")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the published rows. Filters on ``shard`` or ``slot`` prune partitions and row groups."""
    return _reader_with_schema(spark, path).parquet(f"{path}/rows")


def find_damaged_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``shard``, ``file`` and ``fault`` for each file that does not match the manifest.

    The fault is ``lost`` if none of the file's rows can be read, ``altered`` if its rows differ,
    and ``unlisted`` if the file is not in the manifest.
    """
    readable_df = (
        _reader_with_schema(spark, path)
        .option("ignoreCorruptFiles", True)
        .parquet(f"{path}/rows")
    )
    actual_df = _compute_file_stats(readable_df).select(
        *_FILE_KEY, struct(*_FILE_STATS_COLUMNS).alias("found")
    )
    expected_df = read_manifest(spark, path).select(
        *_FILE_KEY, struct(*_FILE_STATS_COLUMNS).alias("listed")
    )
    fault = (
        when(isnull("found"), "lost")
        .when(isnull("listed"), "unlisted")
        .when(col("found") != col("listed"), "altered")
    )
    comparison_df = expected_df.join(actual_df, _FILE_KEY, "full").select(
        *_FILE_KEY, fault.alias("fault")
    )
    return comparison_df.filter(isnotnull("fault"))


def _reader_with_schema(spark: SparkSession, path: str) -> DataFrameReader:
    return spark.read.schema(spark.read.parquet(f"{path}/columns").schema)


def _compute_file_stats(stored_df: DataFrame) -> DataFrame:
    packed_df = pack_rows(
        stored_df, stored_df.metadataColumn("_metadata")["file_name"].alias("file")
    )
    # JSON makes every column type hashable. The slot stops duplicate rows cancelling in the XOR.
    row_hash = xxhash64(to_json("row", {"timeZone": "UTC"}))
    return packed_df.groupBy(col("row.shard").alias("shard"), "file").agg(
        F.min("row.slot").alias("first_slot"),
        count("*").alias("n_rows"),
        bit_xor(row_hash).alias("checksum"),
    )
