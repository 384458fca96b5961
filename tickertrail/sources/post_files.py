"""Read and write posts as JSON Lines, the format that timeline fetchers produce."""

from pyspark.sql import DataFrame, SparkSession

from tickertrail import schemas

_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "lineSep": "\n"}


def write_landing_posts(posts: DataFrame, landing_dir: str) -> None:
    """Append raw posts to a landing directory."""
    posts.write.mode("append").options(**_JSON_OPTIONS).json(landing_dir)


def read_landing_posts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read raw posts from a landing directory, failing fast so malformed records are noticed."""
    reader = spark.read.schema(schemas.INPUT_SCHEMAS["posts"])
    return reader.options(mode="FAILFAST", **_JSON_OPTIONS).json(landing_dir)
