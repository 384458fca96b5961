"""Test matching mentions to the next candle, including column pruning on the candle scan."""

import re
from datetime import timedelta

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    get_executed_plan,
    append_input_file,
    table,
)
from tickertrail.dataset import Dataset
from tickertrail.plans.posts import parse_posts
from tickertrail.plans.returns import get_price_after_mention
from tickertrail.schemas import MENTIONS_SCHEMA

NOON = at("2021-01-04 12:00")
SOON = NOON + timedelta(minutes=5)
LATER = NOON + timedelta(minutes=60)


def test_price_after_mention_scans_only_the_open_price(spark, tmp_path):
    versions = [(1.0, 9.0), (2.0, 1.0), (2.0, None), (None, 9.0)]
    rows = [
        {**make_candle("A", SOON, 1.0), "open": open_, "close": close}
        for open_, close in versions
    ]
    append_input_file(tmp_path, "candles", rows)
    mentions = table(
        spark, MENTIONS_SCHEMA, [("a", "A", NOON), (None, "A", NOON), ("a", None, NOON)]
    )
    matched_df = get_price_after_mention(
        mentions, Dataset(spark, str(tmp_path)).candles, 3_600
    )
    expected = [("a", "A", SOON, 2.0), (None, "A", SOON, 2.0), ("a", None, None, None)]
    assert_same_rows(matched_df.drop("posted_at"), expected)
    [scanned_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(matched_df)
    )
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "ticker",
        "ts",
        "open",
        "fetched_at",
    ]
