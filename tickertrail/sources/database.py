"""Read from and write to a database over JDBC using standard SQL."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickertrail.sources.scratch import materialize, release_materialized, is_local_mode

JDBC_URL_CONF_KEY = "spark.tickertrail.jdbc.url"
_JDBC_BATCH_SIZE = 10_000
# Strings are staged as unbounded text, which some databases can only compare as a bounded type.
MAX_TEXT_BYTES = 32_000
_COMPARABLE_TEXT_TYPE = f"VARCHAR({MAX_TEXT_BYTES})"


def fits_column_widths(widths: Mapping[str, int]) -> Column:
    """Return a predicate that each given column is null or within its width in code points."""
    return reduce(
        and_, [zeroifnull(length(name)) <= width for name, width in widths.items()]
    )


def _validate_text_lengths(df: DataFrame) -> None:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    max_lengths = df.agg(
        array(*[F.max(octet_length(name)) for name in string_columns])
    ).first()[0]
    for name, n_bytes in zip(string_columns, max_lengths):
        if n_bytes and n_bytes > MAX_TEXT_BYTES:
            raise ValueError(
                f"{name} has a text of {n_bytes} bytes; the limit is {MAX_TEXT_BYTES}"
            )


@dataclass(frozen=True)
class Database:
    """JDBC client for ``url``. ``options``, such as ``user``, are passed to Spark's JDBC source."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the session's configured database, defaulting to in-memory Derby in local mode."""
        url = spark.conf.get(JDBC_URL_CONF_KEY, None)
        if url:
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {JDBC_URL_CONF_KEY} to a database that all executors can reach"
            )
        return cls(spark, f"jdbc:derby:memory:tickertrail{uuid4().hex};create=true")

    def text_type(self, width: int) -> str:
        """Return a VARCHAR type for ``width`` code points. Derby counts surrogate pairs as two."""
        return f"VARCHAR({2 * width if self.url.startswith('jdbc:derby:') else width})"

    def recreate(self, table: str, schema: str) -> None:
        """Drop ``table`` if it exists and recreate it empty with the given ``schema``."""
        column_names = StructType.fromDDL(schema).names
        empty_df = self.spark.range(0).select(
            *[lit(None).cast("string").alias(n) for n in column_names]
        )
        self._write(empty_df, "overwrite", dbtable=table, createTableColumnTypes=schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` into ``table`` by column position, atomically and exactly once.

        A task that fails just after committing inserts duplicates when retried. Tasks therefore
        write to a staging table with unique row IDs, and a single statement deduplicates the rows
        into ``table``. Strings over `MAX_TEXT_BYTES` cannot be staged and raise ``ValueError``
        before anything is written.
        """
        staging_table = f"tickertrail_staging_{uuid4().hex}"
        staging_df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
        _validate_text_lengths(staging_df)
        staged_columns = ", ".join(
            (
                f'CAST("{name}" AS {_COMPARABLE_TEXT_TYPE}) AS "{name}"'
                if dtype == "string"
                else f'"{name}"'
            )
            for name, dtype in staging_df.dtypes
        )
        columns = ", ".join(f'"{name}"' for name in df.columns)
        self._write(staging_df.limit(0), "errorifexists", dbtable=staging_table)
        try:
            self._write(staging_df, "append", dbtable=staging_table)
            self._execute(
                f"INSERT INTO {table} SELECT {columns} "
                f"FROM (SELECT DISTINCT {staged_columns} FROM {staging_table}) staged"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")
            release_materialized(staging_df)

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Read the result of ``sql``, in parallel if given a numeric or date ``partition_column``."""
        subquery = f"({sql}) pulled"
        if partition_column is None:
            return self._read(dbtable=subquery)
        bounds_sql = f'SELECT MIN("{partition_column}") AS lowest, MAX("{partition_column}") AS highest FROM {subquery}'
        lower_bound, upper_bound = self._read(query=bounds_sql).first()
        if lower_bound is None:
            return self._read(dbtable=subquery)
        return self._read(
            dbtable=subquery,
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        )

    def _connection(self) -> dict[str, str]:
        return {
            "url": self.url,
            "numPartitions": str(self.max_connections),
            **self.options,
        }

    def _read(self, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("fetchsize", _JDBC_BATCH_SIZE)
        return reader.options(**self._connection(), **options).load()

    def _write(self, df: DataFrame, mode: str, **options: object) -> None:
        writer = (
            df.write.format("jdbc").mode(mode).option("batchsize", _JDBC_BATCH_SIZE)
        )
        writer.options(**self._connection(), **options).save()

    def _execute(self, statement: str) -> None:
        """Execute a DDL or DML statement directly, since Spark's JDBC source cannot."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)
