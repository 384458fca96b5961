"""Round-trip and atomicity tests for tables, the CSV report, landing files and the database."""

import csv
import re
import shutil
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, raise_error, when

from tests import awkward
from tests.support import (
    assert_same_rows,
    with_row_counter,
    get_executed_plan,
    make_input_df,
    to_sorted_rows,
    table,
    unreadable,
)
from tickertrail.sources import catalog, files, report, scratch
from tickertrail.sources.database import Database
from tickertrail.sources.post_files import write_landing_posts, read_landing_posts
from tickertrail.sources.tables import AppendLog, Partitioning, VersionedTable

PAIRS_SCHEMA = "name STRING, value DOUBLE"


def make_failing_df(spark):
    """Return a DataFrame whose last row raises an error, after other tasks have written output."""
    value = when(col("id") == 3, raise_error(lit("broken"))).otherwise(1.0)
    return spark.range(4, numPartitions=4).select(
        lit("x").alias("name"), value.alias("value")
    )


def partition_by_initial() -> Partitioning:
    return Partitioning("initial", "STRING", left("name", lit(1)))


@pytest.fixture(params=["whole", "partitioned"])
def keyed(spark, tmp_path, request):
    partitioning = partition_by_initial() if request.param == "partitioned" else None
    return VersionedTable(
        spark, str(tmp_path / "table"), PAIRS_SCHEMA, ["name"], partitioning
    )


def test_new_table_is_empty_with_declared_schema(keyed):
    assert keyed.version() == -1
    assert keyed.read().dtypes == [("name", "string"), ("value", "double")]
    assert keyed.read().isEmpty()


def test_upsert_delete_and_time_travel(spark, keyed):
    keyed.upsert(table(spark, PAIRS_SCHEMA, [("a", 1.0), ("b", 1.0), ("c", 1.0)]))
    keyed.upsert(
        table(spark, PAIRS_SCHEMA, [("a", None)]),
        removed=table(spark, PAIRS_SCHEMA, [("b", 1.0)]),
    )
    keyed.upsert(
        table(spark, PAIRS_SCHEMA, [("b", 3.0)]),
        removed=table(spark, PAIRS_SCHEMA, [("c", 1.0)]),
    )
    assert to_sorted_rows(keyed.read()) == [("a", None), ("b", 3.0)]
    assert to_sorted_rows(keyed.read(1)) == [("a", None), ("c", 1.0)]
    assert to_sorted_rows(keyed.replace(table(spark, PAIRS_SCHEMA, [("z", 0.0)]))) == [
        ("z", 0.0)
    ]


def test_upsert_applies_custom_merge_function(spark, tmp_path):
    def sum_by_name(existing_df, updates_df):
        return (
            existing_df.unionByName(updates_df)
            .groupBy("name")
            .agg(F.sum("value").alias("value"))
        )

    totals = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    initial_df = table(
        spark, PAIRS_SCHEMA, [("a", 1.0), ("a", 2.0), ("b", 1.0), (None, 1.0)]
    )
    totals.upsert(initial_df, merge=sum_by_name)
    totals.upsert(
        table(spark, PAIRS_SCHEMA, [("a", 4.0), ("c", 5.0), (None, 6.0)]),
        merge=sum_by_name,
    )
    expected = [("a", 7.0), ("b", 1.0), ("c", 5.0), (None, 1.0), (None, 6.0)]
    assert_same_rows(totals.read(), expected)
    with pytest.raises(ValueError, match="no removals"):
        totals.upsert(initial_df, removed=initial_df, merge=sum_by_name)


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.replace(table(spark, PAIRS_SCHEMA, [("a", 1.0)]))
    for write in (keyed.replace, keyed.upsert):
        with pytest.raises(Exception, match="broken"):
            write(make_failing_df(spark))
        assert to_sorted_rows(keyed.read()) == [("a", 1.0)]
    keyed.upsert(table(spark, PAIRS_SCHEMA, [("b", 2.0)]))
    assert to_sorted_rows(keyed.read()) == [("a", 1.0), ("b", 2.0)]


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), PAIRS_SCHEMA)
    for batch_id in (0, 1, 1):
        appended_df = log.append(
            table(spark, PAIRS_SCHEMA, [("a", float(batch_id))]), batch_id
        )
        assert to_sorted_rows(appended_df) == [("a", float(batch_id))]
    assert log.read().count() == 2
    with pytest.raises(ValueError, match="beyond 0"):
        log.append(appended_df, 0)
    with pytest.raises(ValueError, match="lacks those before 3"):
        log.append(appended_df, 3)


def test_reads_only_latest_version_of_each_partition(spark, keyed):
    for batch_id in range(7):
        keyed.upsert(
            table(spark, PAIRS_SCHEMA, [("abc"[batch_id % 3], float(batch_id))]),
            batch_id,
        )
    assert to_sorted_rows(keyed.read(3)) == [("a", 3.0), ("b", 1.0), ("c", 2.0)]
    superseded_files = [
        path
        for folder in keyed.superseded_folders()
        for path in Path(folder).rglob("*.parquet")
    ]
    with unreadable(superseded_files):
        for reader in (keyed, VersionedTable(spark, keyed.path, PAIRS_SCHEMA)):
            assert to_sorted_rows(reader.read()) == [("a", 6.0), ("b", 4.0), ("c", 5.0)]


def test_truncated_table_is_empty_for_new_readers(spark, keyed):
    keyed.replace(table(spark, PAIRS_SCHEMA, [("a", 1.0)]))
    assert keyed.replace(keyed.read().limit(0)).isEmpty()
    assert VersionedTable(spark, keyed.path, PAIRS_SCHEMA).read().isEmpty()


def test_write_does_not_relist_known_version_folders(spark, keyed):
    keyed.replace(table(spark, PAIRS_SCHEMA, [("a", 1.0)]))
    for version in range(1, 50):
        shutil.copytree(f"{keyed.path}/version=0", f"{keyed.path}/version={version}")
    keyed.read()
    with mock.patch.object(
        files, "list_names", wraps=files.list_names
    ) as list_names_spy:
        keyed.upsert(table(spark, PAIRS_SCHEMA, [("b", 2.0)]))
        assert to_sorted_rows(keyed.read()) == [("a", 1.0), ("b", 2.0)]
    listed_folders = {folder for (_, folder), _ in list_names_spy.call_args_list}
    assert listed_folders == {keyed.path, f"{keyed.path}/version=50"}


@pytest.mark.parametrize(
    "names", [[], ["one"], ["a, b", "x=%2F", "line\nbreak", "Ж😀"]]
)
def test_list_names_preserves_special_characters(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(files.list_names(spark, str(tmp_path))) == sorted(names)


def make_pairs_df(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "CAST(id AS STRING) AS name", "sqrt(id) AS value"
    )


def test_upsert_and_delete_touch_only_affected_partitions(spark, tmp_path):
    target_table = VersionedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ["name"], partition_by_initial()
    )
    target_table.replace(make_pairs_df(spark, 20_000))
    with unreadable(tmp_path.glob("version=0/initial=[1-8]/*.parquet")):
        target_table.upsert(table(spark, PAIRS_SCHEMA, [("9", 0.5), ("x", 1.0)]))
        target_table.delete(table(spark, PAIRS_SCHEMA, [("0", 0.0)]))
    written_partitions = {
        path.parent.name for path in tmp_path.glob("version=[12]/*/*.parquet")
    }
    assert written_partitions == {"initial=9", "initial=x"}
    rows = dict(to_sorted_rows(target_table.read()))
    assert (len(rows), rows["9"], rows["x"], "0" in rows) == (20_000, 0.5, 1.0, False)


def test_delete_finds_affected_partitions_in_one_pass(spark, tmp_path):
    target_table = VersionedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ["name"], partition_by_initial()
    )
    target_table.replace(
        table(spark, PAIRS_SCHEMA, [("a", 1.0), ("ab", 2.0), ("b", 3.0), ("c", 4.0)])
    )
    rows_scanned = spark.sparkContext.accumulator(0)
    target_table.delete(
        with_row_counter(
            table(spark, PAIRS_SCHEMA, [("a", 1.0), ("b", 3.0)]), rows_scanned
        )
    )
    assert to_sorted_rows(target_table.read()) == [("ab", 2.0), ("c", 4.0)]
    # The second pass is the join that removes the rows.
    assert rows_scanned.value == 2 * 2


def test_append_log_never_copies_data_and_is_readable_as_plain_parquet(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), PAIRS_SCHEMA)
    single_row_df = make_pairs_df(spark, 1).coalesce(1)
    for _ in range(100):
        log.append(single_row_df)
    with pytest.raises(Exception, match="broken"):
        log.append(make_failing_df(spark))
    assert len(list(tmp_path.glob("batch=*/*.parquet"))) == log.read().count() == 100
    assert sorted(pq.read_table(tmp_path)["batch"].to_pylist()) == list(range(100))


@pytest.mark.parametrize(
    "kind, write",
    [(AppendLog, AppendLog.append), (VersionedTable, VersionedTable.replace)],
)
def test_partition_reads_use_partition_pruning(spark, tmp_path, kind, write):
    target_table = kind(
        spark, str(tmp_path), PAIRS_SCHEMA, ["name"], partition_by_initial()
    )
    write(target_table, make_pairs_df(spark, 100))
    keys_df = table(spark, "name STRING", [("7",), ("90",), (None,)])
    with unreadable(tmp_path.glob("*/initial=[0-6]/*.parquet")):
        for read, n_partitions in (
            (target_table.read_partitions_of, 2),
            (target_table.read_partitions_from, 3),
        ):
            assert re.search(
                r"PartitionFilters: \[[^\]]*Subquery", get_executed_plan(read(keys_df))
            )
            assert read(keys_df).count() == 11 * n_partitions


def test_report_round_trip_preserves_values_and_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report, "ROWS_PER_FILE", 4)
    names = [
        "",
        " a ",
        "NULL",
        "name",
        'q"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\\",
        "#",
        "ＺЖ😀",
    ]
    values = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308] * 3
    rows = sorted(zip(names, values))
    report.publish_report(
        table(spark, PAIRS_SCHEMA, rows[::-1]), ["name"], str(tmp_path)
    )

    numbered_df = report.read_numbered_report(spark, str(tmp_path), PAIRS_SCHEMA)
    assert sorted(to_sorted_rows(numbered_df)) == [
        (n, *row) for n, row in enumerate(rows, 1)
    ]
    csv_rows = []
    for path in sorted(
        Path(report.get_current_report_dir(spark, str(tmp_path))).glob("*.csv")
    ):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *body = csv.reader(csv_file)
        assert header == ["name", "value"]
        csv_rows += body
    assert [name for name, _ in csv_rows] == sorted(names)


def test_report_is_replaced_atomically(spark, tmp_path):
    folder = str(tmp_path)
    report.publish_report(
        table(spark, PAIRS_SCHEMA, [("a", 1.0), ("b", 2.0)]), ["name"], folder
    )
    with pytest.raises(Exception, match="broken"):
        report.publish_report(make_failing_df(spark), ["name"], folder)
    assert report.read_report(spark, folder, PAIRS_SCHEMA).count() == 2

    report.publish_report(table(spark, PAIRS_SCHEMA, []), ["name"], folder)
    assert report.read_report(spark, folder, PAIRS_SCHEMA).isEmpty()
    published_files = Path(report.get_current_report_dir(spark, folder)).rglob("*.csv")
    assert {path.read_text() for path in published_files} == {"name,value\n"}


def test_interrupted_publish_never_exposes_partial_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report, "ROWS_PER_FILE", 1)
    old_rows = [("a", 1.0), ("b", 2.0)]
    new_rows = [("c", 3.0), ("d", 4.0), ("e", 5.0)]
    for name, versions in (("stopped", [old_rows]), ("finished", [old_rows, new_rows])):
        for rows in versions:
            report.publish_report(
                table(spark, PAIRS_SCHEMA, rows), ["name"], f"{tmp_path}/{name}"
            )

    # Replay the finished run's files one by one; Spark writes the _SUCCESS marker last.
    finished_dir = Path(report.get_current_report_dir(spark, f"{tmp_path}/finished"))
    replay_dir = tmp_path / "stopped" / finished_dir.name
    replay_dir.mkdir()
    for path in [*finished_dir.glob("*.csv"), finished_dir / "_SUCCESS"]:
        assert (
            to_sorted_rows(
                report.read_report(spark, f"{tmp_path}/stopped", PAIRS_SCHEMA)
            )
            == old_rows
        )
        shutil.copy(path, replay_dir)
    assert (
        to_sorted_rows(report.read_report(spark, f"{tmp_path}/stopped", PAIRS_SCHEMA))
        == new_rows
    )


def test_landing_posts_round_trip(spark, tmp_path):
    posts_df = make_input_df(spark, "posts", awkward.generate_tables()["posts"])
    write_landing_posts(posts_df, str(tmp_path))
    assert_same_rows(read_landing_posts(spark, str(tmp_path)), posts_df)


def test_database_append_deduplicates_retried_task_inserts(spark):
    database = Database.of_session(spark)
    rows = [("a", 1.0), ("a", 1.0), (None, None), ("", 0.1 + 0.2)]
    original_write = Database._write

    def write_twice(self, df, mode, **options):
        for _ in range(2 if mode == "append" else 1):
            original_write(self, df, mode, **options)

    for _ in range(2):
        database.recreate("pairs", "other_name VARCHAR(5), amount DOUBLE")
        with mock.patch.object(Database, "_write", write_twice):
            database.append("pairs", table(spark, PAIRS_SCHEMA, rows))
        assert to_sorted_rows(database.query("SELECT * FROM pairs")) == to_sorted_rows(
            rows
        )


def test_string_too_long_to_stage_is_rejected_not_truncated(spark):
    with pytest.raises(ValueError, match="name has a text of 32001 bytes"):
        Database.of_session(spark).append(
            "pairs", table(spark, PAIRS_SCHEMA, [("a" * 32_001, 1.0)])
        )


def test_catalog_refresh_preserves_tables_and_files_it_does_not_own(spark, tmp_path):
    df = table(spark, PAIRS_SCHEMA, [("a", 1.0)])
    with catalog.temporary_namespace(spark) as namespace:
        df.write.saveAsTable(f"{namespace}.theirs")
        with pytest.raises(ValueError, match="not made by"):
            catalog.refresh_table(
                spark, f"{namespace}.theirs", PAIRS_SCHEMA, str(tmp_path), []
            )
        assert spark.table(f"{namespace}.theirs").count() == 1

        orphaned_path = f"{spark.catalog.getDatabase(namespace).locationUri}/ours"
        df.write.parquet(orphaned_path)
        refreshed_df = catalog.refresh_table(
            spark, f"{namespace}.ours", PAIRS_SCHEMA, str(tmp_path), [df, df]
        )
        assert (refreshed_df.count(), spark.read.parquet(orphaned_path).count()) == (
            2,
            1,
        )


def test_catalog_refresh_over_orphaned_folder_retains_only_latest_load(spark, tmp_path):
    with catalog.temporary_namespace(spark) as namespace:
        warehouse = Path(
            urlparse(spark.catalog.getDatabase(namespace).locationUri).path
        )
        table(spark, PAIRS_SCHEMA, [("forgotten", 0.0)]).write.parquet(
            f"{warehouse}/ours"
        )

        def refresh(df):
            catalog.refresh_table(
                spark, f"{namespace}.ours", PAIRS_SCHEMA, str(tmp_path), [df]
            )

        for value in (1.0, 2.0, 3.0):
            with pytest.raises(Exception, match="broken"):
                refresh(make_failing_df(spark))
            refresh(table(spark, PAIRS_SCHEMA, [("load", value)]))
            assert to_sorted_rows(spark.sql(f"SELECT * FROM {namespace}.ours")) == [
                ("load", value)
            ]
            parquet_files = [
                *warehouse.glob("*/*.parquet"),
                *tmp_path.rglob("*.parquet"),
            ]
            assert to_sorted_rows(pq.read_table(parquet_files)) == [
                ("forgotten", 0.0),
                ("load", value),
            ]
            assert len(spark.catalog.listTables(namespace)) == 2


@pytest.mark.parametrize("prefix", ["", "spark_catalog."])
def test_sql_reads_previous_load_until_refresh_completes(spark, tmp_path, prefix):
    old_rows = [("old", 1.0)]
    new_rows = [("new", 2.0)]
    with catalog.temporary_namespace(spark) as namespace:
        table_name = f"{prefix}{namespace}.ours"

        def refresh(batches, target=table_name):
            return catalog.refresh_table(
                spark, target, PAIRS_SCHEMA, str(tmp_path), batches
            )

        def yield_and_verify(*batches):
            for batch in batches:
                yield batch
                assert (
                    to_sorted_rows(spark.sql(f"SELECT * FROM {table_name}")) == old_rows
                )

        refresh([table(spark, PAIRS_SCHEMA, old_rows)], f"{table_name}_load_times")
        refresh([table(spark, PAIRS_SCHEMA, old_rows)])
        with pytest.raises(Exception, match="broken"):
            refresh(
                yield_and_verify(
                    table(spark, PAIRS_SCHEMA, new_rows), make_failing_df(spark)
                )
            )
        assert (
            to_sorted_rows(
                refresh(
                    yield_and_verify(
                        table(spark, PAIRS_SCHEMA, new_rows), spark.table(table_name)
                    )
                )
            )
            == new_rows + old_rows
        )
        tables = {
            (entry.name, entry.tableType)
            for entry in spark.catalog.listTables(namespace)
        }
        assert tables == {("ours", "MANAGED"), ("ours_load_times", "MANAGED")}


def test_cleanup_removes_only_folders_owned_by_current_run(spark, tmp_path):
    materialized_df = scratch.materialize(spark.range(3))
    [path, *_] = materialized_df.inputFiles()
    scratch.release_materialized(materialized_df)
    assert not files.exists(spark, path)
    with pytest.raises(ValueError, match="not a folder that this run has made"):
        files.remove_owned_folder(spark, str(tmp_path))


def test_scratch_folders_are_created_under_shared_folder(spark):
    assert scratch.make_scratch_folder(spark, "x").startswith(
        scratch.shared_folder(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("needs_sharing", [scratch.shared_folder, Database.of_session])
def test_cluster_does_not_fall_back_to_local_storage(master, needs_sharing):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="all executors"):
        needs_sharing(mock_spark)
