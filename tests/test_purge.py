"""Test that a purge deletes untracked accounts' rows from disk and recomputes derived results."""

import shutil
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    with_row_counter,
    post,
    to_sorted_rows,
    run_sql,
    fail_after_writes,
    write_dataset,
)
from tickertrail.cli import main
from tickertrail.dataset import Dataset
from tickertrail.jobs import purge as purging
from tickertrail.jobs.purge import AccountStores
from tickertrail.queries.upserts import REMAINING_POSTS_SQL


def make_dated_post(
    post_id, day, ticker, account="ours", text="", fetched="2021-01-31"
):
    return post(
        post_id, at(f"2021-01-{day:02d} 12:00"), [ticker], account, text, 0, at(fetched)
    )


ERASED_POSTS = [
    make_dated_post(1, 4, "KEPT", "gone"),
    make_dated_post(
        2, 4, "KEPT", "Ours", "RT @ours: a tracked source does not save it"
    ),
    *[make_dated_post(3, 4, "LATER", text="RT @gone: twice")] * 2,
    make_dated_post(4, 4, "ONLY", text="RT @gone:"),
    make_dated_post(5, 4, "ENDED", text="RT @Ours: names compare exactly"),
    make_dated_post(
        6, 4, "SAME", text="RT @gone: alone in its month", fetched="2021-03-01"
    ),
]
REMAINING_POSTS = [
    *[make_dated_post(10, 4, "KEPT", text="RT @ours: twice")] * 2,
    make_dated_post(11, 5, "LATER", text=None),
    make_dated_post(12, 9, "ENDED", text="RT @gone without a colon"),
    make_dated_post(
        13, 4, "SAME", text="see RT @gone: not at the start", fetched="2021-02-01"
    ),
]
EXPECTED_OUTCOMES = [
    ("gone", "KEPT", *[None] * 5, "erased"),
    ("Ours", "KEPT", *[None] * 5, "erased"),
    ("ours", "ONLY", *[None] * 5, "withdrawn"),
    ("ours", "ENDED", *[None] * 5, "withdrawn"),
    ("ours", "LATER", date(2021, 1, 5), *[1.0] * 4, "redated"),
    ("ours", "KEPT", date(2021, 1, 4), *[3.0] * 4, "kept"),
    ("ours", "SAME", date(2021, 1, 4), *[3.0] * 4, "kept"),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    candles = [
        make_candle(ticker, at(f"2021-01-{day:02d}"), price)
        for ticker in ("KEPT", "LATER", "ONLY", "ENDED", "SAME")
        for day, price in ((4, 1.0), (5, 2.0), (6, 4.0))
    ]
    tracked_accounts = [
        {"screen_name": name} for name in ("ours", "ours", None, "silent")
    ]
    inputs = {
        "posts": ERASED_POSTS + REMAINING_POSTS,
        "candles": candles,
        "tracked_accounts": tracked_accounts,
    }
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("purge"), **inputs))


def load_stores(data, output_dir) -> AccountStores:
    stores = AccountStores(data.spark, str(output_dir))
    stores.load(data.read("posts"), data.candles)
    return stores


def purge(data, stores):
    return stores.purge(data.read("tracked_accounts"), data.candles)


def assert_purged_from_disk(output_dir) -> None:
    def read_all_files(store_name):
        return pq.read_table(
            list((output_dir / store_name).rglob("*.parquet")), partitioning=None
        )

    assert sorted(read_all_files("post_store")["id"].to_pylist()) == [
        row["id"] for row in REMAINING_POSTS
    ]
    assert_same_rows(
        read_all_files("result_store"),
        [row[:-1] for row in EXPECTED_OUTCOMES if row[2]],
    )


def test_purge_returns_expected_outcomes_and_is_idempotent(data, tmp_path):
    stores = load_stores(data, tmp_path)
    unaffected_files = list(tmp_path.glob("post_store/*/month=2021-02-01/*.parquet"))
    outcomes_df, dirs_to_delete = purge(data, stores)
    assert_same_rows(outcomes_df, EXPECTED_OUTCOMES)
    assert_purged_from_disk(tmp_path)
    files_after_purge = set(tmp_path.rglob("*.parquet"))
    assert (
        dirs_to_delete == []
        and unaffected_files
        and files_after_purge.issuperset(unaffected_files)
    )

    assert {row[-1] for row in to_sorted_rows(purge(data, stores).outcomes)} == {"kept"}
    assert set(tmp_path.rglob("*.parquet")) == files_after_purge


def test_purge_avoids_redundant_scans_of_posts_and_candles(data, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    stores = load_stores(data, tmp_path)
    posts_read, candles_read = (
        data.spark.sparkContext.accumulator(0) for _ in range(2)
    )
    posts = with_row_counter(stores.posts.read(), posts_read)
    with mock.patch.object(stores.posts, "read", return_value=posts):
        result = stores.purge(
            data.read("tracked_accounts"), with_row_counter(data.candles, candles_read)
        )
    assert_same_rows(result.outcomes, EXPECTED_OUTCOMES)
    # Two scans precede the rewrite: one computes pick dates and one finds the posts to delete.
    assert posts_read.value == 2 * len(ERASED_POSTS + REMAINING_POSTS)
    assert candles_read.value == data.candles.count()


def test_purge_does_not_materialize_flagged_posts(data, tmp_path):
    stores = load_stores(data, tmp_path)
    with mock.patch.object(
        purging, "materialize", wraps=purging.materialize
    ) as materialize_spy:
        assert_same_rows(purge(data, stores).outcomes, EXPECTED_OUTCOMES)
    assert not any(
        "symbols" in call.args[0].columns for call in materialize_spy.call_args_list
    )


def test_purge_handles_duplicate_and_partially_null_keys(spark, tmp_path):
    # These posts are synthetic test data.
    posts = [
        make_dated_post(1, 4, "A", text="RT @gone: one of two texts"),
        make_dated_post(1, 5, "A", text="the other text"),
        {**make_dated_post(2, 4, "B", text="RT @gone: no id"), "id": None},
        make_dated_post(3, 6, "B", text="RT @ours: a tracked source"),
        make_dated_post(4, 4, "B", None, "RT @ours: no account"),
    ]
    candles = [make_candle(ticker, at("2021-01-07"), 1.0) for ticker in "AB"]
    inputs = {"candles": candles, "tracked_accounts": [{"screen_name": "ours"}]}
    dataset = Dataset(spark, write_dataset(tmp_path / "data", posts=posts, **inputs))
    stores = load_stores(dataset, tmp_path / "output")
    expected = [
        ("ours", "A", date(2021, 1, 5), *[0.0] * 4, "redated"),
        ("ours", "B", date(2021, 1, 6), *[0.0] * 4, "redated"),
        (None, "B", *[None] * 5, "erased"),
    ]
    assert_same_rows(purge(dataset, stores).outcomes, expected)
    assert_same_rows(stores.posts.read().select("id"), [(None,), (3,), (4,)])


def test_purge_handles_missing_symbols_timestamp_text_or_account(spark, tmp_path):
    noon = at("2021-01-04 12:00")
    # These posts are synthetic test data.
    posts = [
        *[post(1, noon, [], "ours", "RT @gone: no symbols")] * 2,
        {**post(2, noon, [], "ours", "RT @gone: no entities"), "entities": None},
        post(3, None, ["A"], "ours", "RT @gone: no time"),
        post(4, None, [], "gone", None),
        *[post(5, noon, [], "ours", None)] * 2,
        post(6, noon, ["A", None], "ours", None),
        post(7, noon, ["A"], None),
    ]
    inputs = {
        "candles": [make_candle("A", noon, 1.0)],
        "tracked_accounts": [{"screen_name": "ours"}],
    }
    dataset = Dataset(spark, write_dataset(tmp_path / "data", posts=posts, **inputs))
    stores = load_stores(dataset, tmp_path / "output")
    retained_row = ("ours", "A", noon.date(), *[0.0] * 4, "kept")
    assert_same_rows(
        purge(dataset, stores).outcomes,
        [retained_row, (None, "A", *[None] * 5, "erased")],
    )
    # A null key matches no stored row.
    assert to_sorted_rows(stores.posts.read().select("id")) == [(5,), (5,), (6,), (7,)]


@pytest.mark.parametrize("n_writes", [1, 2])
def test_rerun_completes_interrupted_purge(data, tmp_path, n_writes):
    stores = load_stores(data, tmp_path)
    with fail_after_writes(n_writes):
        purge(data, stores)
    assert purge(data, stores).folders_to_delete == []
    assert_purged_from_disk(tmp_path)


def test_directories_from_another_run_are_reported_but_not_deleted(
    data, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "UTC"})
    load_stores(data, tmp_path / "first")
    output_dir = shutil.copytree(tmp_path / "first", tmp_path / "inherited")
    existing_files = set(output_dir.rglob("*.parquet"))
    command = ["purge", "--data", data.data_dir, "--output", str(output_dir)]
    with pytest.raises(SystemExit, match="delete these folders") as exc_info:
        main(command)
    assert existing_files < set(output_dir.rglob("*.parquet"))

    for reported_dir in str(exc_info.value).splitlines()[1:]:
        assert reported_dir.startswith(f"{output_dir}/")
        shutil.rmtree(reported_dir)
    main(command)
    assert_purged_from_disk(output_dir)


def test_purge_leaves_remaining_posts_unchanged(spark, small_data, tmp_path):
    dataset = Dataset(spark, small_data)
    stores = load_stores(dataset, tmp_path)
    purge(dataset, stores)
    assert_same_rows(stores.posts.read(), run_sql(REMAINING_POSTS_SQL, small_data))
