"""Tests that a row duplicated thousands of times, including its ID, is processed only once."""

from collections import Counter

import pytest

from tests.llm.support import random_sentence
from tests.support import assert_same_rows, to_sorted_rows, table
from tickertrail.llm import jaccard_join, repeated_passages
from tickertrail.llm.census import map_with_census
from tickertrail.llm.frames import DistinctRows, select_texts_with_id

TEXT = random_sentence(0, 60)
OTHER = random_sentence(1, 60)
N_REPEATS = 5_000
# The heavily duplicated row has a near-duplicate, and its ID also appears with a different text.
ROWS = [(1, f"{TEXT} more"), (2, OTHER), (3, None), (3, None), (None, TEXT)]
ROWS += [(2, TEXT)] * N_REPEATS


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, "doc_id BIGINT, text STRING", ROWS)


@pytest.fixture
def census_rows(monkeypatch) -> list[int]:
    """Record the input row count of each `map_with_census` call made during the test."""
    counts = []

    def map_with_census_spy(df, *args):
        counts.append(df.count())
        return map_with_census(df, *args)

    for module in (jaccard_join, repeated_passages):
        monkeypatch.setattr(module, "map_with_census", map_with_census_spy)
    return counts


def test_distinct_rows_deduplicates_and_restores_all_rows(docs):
    distinct = DistinctRows(docs)
    assert_same_rows(distinct.texts, select_texts_with_id(docs).distinct())
    assert_same_rows(distinct.for_every_row(distinct.texts), select_texts_with_id(docs))


def test_near_duplicate_detection_processes_duplicate_rows_once(docs, census_rows):
    row_counts = Counter(to_sorted_rows(jaccard_join.near_duplicate_components(docs)))
    assert row_counts == {(1, 57, 1): 1, (2, 56, 1): N_REPEATS + 1, (3, 0, 3): 2}
    assert census_rows == [4]


def test_repeated_passage_removal_processes_duplicate_rows_once(docs, census_rows):
    result = repeated_passages.remove_repeated_passages(docs).select("doc_id", "text")
    expected = [
        (doc_id, "" if (doc_id, text) == (2, TEXT) else text or "")
        for doc_id, text in ROWS
    ]
    assert_same_rows(result, expected)
    assert census_rows == [4]
