"""Metamorphic tests: query results are invariant under certain input transformations."""

import random

import pytest

from tests import awkward
from tests.support import assert_same_rows, append_input_file
from tickertrail.functions.prices import PRICE_COLUMNS
from tickertrail.queries import get_all_queries


@pytest.fixture(scope="module")
def altered_data(spark, tmp_path_factory):
    """Write edge-case data with doubled prices, padded symbols and shuffled, duplicated rows."""
    tables = awkward.generate_tables()
    tables["candles"] = [
        {**row, **{column: row[column] and 2 * row[column] for column in PRICE_COLUMNS}}
        for row in tables["candles"]
    ]
    for row in tables["posts"]:
        for symbol in filter(None, (row["entities"] or {}).get("symbols") or []):
            symbol["text"] = symbol["text"] and f" {symbol['text'].swapcase()}\n"

    data_dir = tmp_path_factory.mktemp("altered")
    for name in ("posts", "candles"):
        rows = tables[name] + tables[name][::3] + tables[name][:1] * 1_000
        random.Random(name).shuffle(rows)
        for offset in range(5):
            append_input_file(data_dir, name, rows[offset::5])
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "returns_since_mention",
        "legacy_returns_report",
        "mention_sequence",
        "excess_returns",
        "account_return_confidence",
        "co_mentioned_return_correlation",
    ],
)
def test_result_is_invariant_to_scale_case_padding_duplicates_and_order(
    spark, awkward_data, altered_data, name
):
    query = get_all_queries()[name]
    assert_same_rows(query(spark, altered_data), query(spark, awkward_data))
