"""Publish and read the report as sorted, spreadsheet-compatible CSV files.

Each version is written once to its own directory, and the latest complete version is current.
Nothing is moved or overwritten, so an interrupted publish leaves the previous report available.
"""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, monotonically_increasing_id
from pyspark.sql.types import StringType, StructType

from tickertrail.operators.running import with_running_aggregates, running_count
from tickertrail.sources import files
from tickertrail.sources.scratch import materialize

# Keeps each file, including its header, within the row limit of common spreadsheet programs.
ROWS_PER_FILE = 1_000_000

_EDITION_NAME = re.compile(r"(\d+)-\w+")
_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_current_report_dir(spark: SparkSession, editions_dir: str) -> str:
    """Return the directory of the latest complete version, which holds only that version's files."""
    for _, version_dir in sorted(
        _list_report_versions(spark, editions_dir), reverse=True
    ):
        if files.is_write_complete(spark, version_dir):
            return version_dir
    raise FileNotFoundError(f"no report has been published in {editions_dir}")


def publish_report(df: DataFrame, order: Sequence[str], editions_dir: str) -> None:
    """Write ``df`` as a new report version, globally sorted, with nulls as empty cells."""
    latest_version, _ = max(
        _list_report_versions(df.sparkSession, editions_dir), default=(0, None)
    )
    options = {"maxRecordsPerFile": ROWS_PER_FILE, **_CSV, **files.MARK_COMPLETE}
    version_dir = f"{editions_dir}/{latest_version + 1:06d}-{uuid4().hex[:8]}"
    df.orderBy(*order).write.options(**options).csv(version_dir)


def read_report(spark: SparkSession, editions_dir: str, schema: str) -> DataFrame:
    """Read the current report using the given ``schema``."""
    string_columns = [
        f.name for f in StructType.fromDDL(schema) if f.dataType == StringType()
    ]
    report_dir = get_current_report_dir(spark, editions_dir)
    reader = spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV
    )
    return reader.schema(schema).csv(report_dir).fillna("", string_columns)


def read_numbered_report(
    spark: SparkSession, editions_dir: str, schema: str
) -> DataFrame:
    """Read the current report with a 1-based ``row_no``, ordered by file name and then by line."""
    report_df = read_report(spark, editions_dir, schema)
    # Multiline CSV files are not splittable: one task reads each in order, so IDs increase within it.
    position_columns = {
        "file": input_file_name(),
        "line": monotonically_increasing_id(),
    }
    numbered_df = with_running_aggregates(
        materialize(report_df.withColumns(position_columns)),
        group=[],
        bucket=col("file"),
        order=["line"],
        n_above=running_count(),
    )
    return numbered_df.select((col("n_above") + 1).alias("row_no"), *report_df.columns)


def _list_report_versions(
    spark: SparkSession, editions_dir: str
) -> list[tuple[int, str]]:
    """List (version number, directory) for every report version, including incomplete ones."""
    matches = map(_EDITION_NAME.fullmatch, files.list_names(spark, editions_dir))
    return [(int(match[1]), f"{editions_dir}/{match[0]}") for match in matches if match]
