"""Test that jobs that write, iterate or resample return the same rows after stage recomputation."""

import pytest

from tests.losses import assert_recovers_from_shuffle_loss
from tickertrail.queries import get_all_queries


@pytest.mark.parametrize(
    "name",
    ["daily_returns_report", "ticker_theme_components", "account_return_confidence"],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_data, name):
    assert_recovers_from_shuffle_loss(spark, get_all_queries()[name], small_data)
