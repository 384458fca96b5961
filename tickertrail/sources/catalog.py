"""Manage the Spark catalog tables that expose results to SQL users."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertrail.sources.scratch import make_scratch_folder

_OWNED_TABLE_COMMENT = "Loaded by tickertrail, and replaced whole on every refresh"
_STAGING_INFIX = "_load_"
_STAGING_ID_PATTERN = re.compile("[0-9a-f]{32}")


def refresh_table(
    spark: SparkSession,
    name: str,
    schema: str,
    base_dir: str,
    batches: Iterable[DataFrame],
) -> DataFrame:
    """Fully refresh table ``name`` from ``batches``, inserted by column position, and return it.

    Batches are written to a staging table that replaces the target only once the load completes.
    Readers never see a partial load, and a failed load leaves the target unchanged.

    Each load is a managed table, so dropping the previous one also deletes its data. An existing
    table that tickertrail did not create raises ``ValueError``. A missing namespace is created
    under ``base_dir``.

    An in-memory catalog loses its metadata on restart but leaves table directories behind. If one
    blocks the rename, its files are preserved and ``name`` becomes a view of the staging table.
    """
    if namespace := name.rpartition(".")[0]:
        _create_namespace(spark, namespace, f"{base_dir}/{uuid4().hex}")
    previous_loads = _list_previous_loads(spark, name)

    staging_table = f"{name}{_STAGING_INFIX}{uuid4().hex}"
    table_schema = StructType.fromDDL(schema)
    spark.catalog.createTable(
        staging_table,
        source="parquet",
        schema=table_schema,
        description=_OWNED_TABLE_COMMENT,
    )
    try:
        for batch in batches:
            batch.write.insertInto(staging_table)
    except Exception:
        _drop_catalog_object(spark, "TABLE", staging_table)
        raise
    for object_type, object_name in previous_loads:
        _drop_catalog_object(spark, object_type, object_name)
    _promote_staging_table(spark, staging_table, name)
    return spark.table(name)


@contextmanager
def temporary_namespace(spark: SparkSession) -> Iterator[str]:
    """Yield a new namespace in a scratch directory, dropping it and its tables on exit."""
    name = f"tickertrail_{uuid4().hex}"
    _create_namespace(spark, name, make_scratch_folder(spark, "namespace"))
    try:
        yield name
    finally:
        spark.sql("DROP NAMESPACE IDENTIFIER(:name) CASCADE", args={"name": name})


def _list_previous_loads(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """List (object type, name) for previous loads of ``name``, including interrupted ones."""
    loads = []
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if existing_table.description != _OWNED_TABLE_COMMENT:
            raise ValueError(f"the table {name} exists and was not made by tickertrail")
        loads.append(("VIEW" if existing_table.tableType == "VIEW" else "TABLE", name))
    namespace, dot, unqualified_name = name.rpartition(".")
    prefix = unqualified_name + _STAGING_INFIX
    for table in spark.catalog.listTables(namespace or None, f"{prefix}*"):
        if table.description == _OWNED_TABLE_COMMENT and _STAGING_ID_PATTERN.fullmatch(
            table.name, len(prefix)
        ):
            loads.append(("TABLE", namespace + dot + table.name))
    return loads


def _promote_staging_table(spark: SparkSession, staging_table: str, name: str) -> None:
    # Views cannot use parameter markers. Spark has already validated both names as identifiers.
    unqualified_name = name.rpartition(".")[2]
    try:
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {unqualified_name}")
    except SparkRuntimeException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        spark.sql(
            f"CREATE VIEW {name} COMMENT '{_OWNED_TABLE_COMMENT}' AS SELECT * FROM {staging_table}"
        )


def _drop_catalog_object(spark: SparkSession, object_type: str, name: str) -> None:
    spark.sql(f"DROP {object_type} IDENTIFIER(:name)", args={"name": name})


def _create_namespace(spark: SparkSession, name: str, location: str) -> None:
    statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location"
    spark.sql(statement, args={"name": name, "location": location})
