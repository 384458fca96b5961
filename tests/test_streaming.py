"""Tests that streaming output is independent of arrival order, batching and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    at,
    append_input_file,
    post,
    to_sorted_rows,
    fail_after_writes,
)
from tickertrail.dataset import Dataset
from tickertrail.plans.posts import parse_posts
from tickertrail.sources.responses import decode_responses
from tickertrail.streaming import posts

NOON = at("2021-01-04 12:00")


def open_input_stream(spark, folder, name):
    stream_df = Dataset(spark, str(folder)).stream(name, files_per_batch=1)
    return parse_posts(stream_df) if name == "posts" else stream_df


def run_with_crash_and_restart(spark, folder, job, inputs, stop_after, extra_args=()):
    """Run ``job`` on shuffled edge-case rows, three files per input, with a crash and a restart."""
    chunks = {}
    for name, rows in awkward.generate_tables().items():
        random.Random(name).shuffle(rows)
        chunks[name] = [rows[start::3] for start in range(3)]

    def write_chunk(chunk_index):
        for name in inputs:
            append_input_file(folder, name, chunks[name][chunk_index])

    def run_job():
        return job(
            *[open_input_stream(spark, folder, name) for name in inputs],
            *extra_args,
            f"{folder}/output",
        )

    write_chunk(0)
    write_chunk(1)
    with fail_after_writes(stop_after):
        run_job()
    write_chunk(2)
    return run_job()


def test_late_post_moves_first_mention_to_earlier_month(spark, tmp_path):
    def ingest_post(day):
        append_input_file(
            tmp_path, "posts", [post(day, NOON + timedelta(days=day), ["A"])]
        )
        stream_df = open_input_stream(spark, tmp_path, "posts")
        return [
            row[-1]
            for row in to_sorted_rows(
                posts.track_first_mentions(stream_df, f"{tmp_path}/out")
            )
        ]

    assert [ingest_post(day) for day in (40, 70, 0)] == [[40], [40], [0]]
    assert not list(tmp_path.glob("out/first_mentions/version=1/month=*"))


def test_late_mention_merges_two_campaigns(spark, tmp_path):
    def ingest_posts(*days):
        append_input_file(
            tmp_path,
            "posts",
            [post(day, NOON + timedelta(days=day), ["A"]) for day in days],
        )
        return to_sorted_rows(
            posts.track_campaigns(
                open_input_stream(spark, tmp_path, "posts"), f"{tmp_path}/out"
            )
        )

    assert len(ingest_posts(0, 2)) == 2
    assert ingest_posts(1, 2) == [("author_a", "A", NOON, NOON + timedelta(days=2), 3)]
