"""Table-driven tests for the timestamp, ticker and text column functions. All text is synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.support import at, to_sorted_rows, table
from tickertrail.functions.exits import exit_positions
from tickertrail.functions.symbols import extract_cashtags, flatten_symbols, to_ticker
from tickertrail.functions.times import parse_post_time, utc_day
from tickertrail.functions.wording import extract_reposted_account, words


def assert_function_cases(spark, data_type, column_fn, cases):
    input_df = table(
        spark, f"nth INT, value {data_type}", enumerate(value for value, _ in cases)
    )
    results = dict(to_sorted_rows(input_df.select("nth", column_fn(col("value")))))
    assert [(value, results[i]) for i, (value, _) in enumerate(cases)] == cases


def test_parse_post_time(spark):
    cases = [
        ("Mon Jan 04 15:00:00 +0000 2021", at("2021-01-04 15:00")),
        ("Fri Jan 04 15:00:00 +0000 2021", at("2021-01-04 15:00")),
        ("Thu Dec 31 23:30:00 -0500 2020", at("2021-01-01 04:30")),
        ("Fri Jan 01 00:00:00 +0530 2021", at("2020-12-31 18:30")),
        ("Sat Feb 29 00:00:00 +0000 2020", at("2020-02-29")),
        ("Mon Feb 29 00:00:00 +0000 2021", None),
        ("Mon Jan 04 24:00:00 +0000 2021", None),
        ("Mon Jan 04 15:00:60 +0000 2021", None),
        ("Mon Foo 04 15:00:00 +0000 2021", None),
        ("Mon Jan 04 15:00:00 +9900 2021", None),
        ("Mon Jan 4 15:00:00 +0000 2021", None),
        ("Mon Jan 04 15:00:00 +0000 2021\n", None),
        ("Mon Jan 04 15:00:00 +0000 20210", None),
        ("Mon Jan 04 15:00:00", None),
        ("2021-01-04 15:00:00", None),
        ("", None),
        (None, None),
    ]
    assert_function_cases(spark, "STRING", parse_post_time, cases)


def test_utc_day_rolls_over_at_utc_midnight(spark):
    timestamps = ["2021-01-04", "2021-01-04 23:59:59.999999", "1969-12-31 23:59:59.5"]
    assert_function_cases(
        spark,
        "TIMESTAMP",
        utc_day,
        [(at(text), at(text).date()) for text in timestamps],
    )


def test_to_ticker_trims_and_uppercases(spark):
    cases = [
        (" \t\n brk.b　 ", "BRK.B"),
        ("q z", "Q Z"),
        ("a,b", "A,B"),
        ("éжｚ", "ÉЖＺ"),
        ("​x", "​X"),
        ("　", ""),
        (None, ""),
    ]
    assert_function_cases(spark, "STRING", to_ticker, cases)


def test_extract_cashtags(spark):
    cases = [
        ("$abc.b. and $ABC.B", ("ABC.B",)),
        ("$12.50 US$x 5$y", ()),
        ("$a$b $$c ($d_e) $f..g é$h", ("A", "C", "D_E", "F", "H")),
        ("x" * 50_000 + " $end", ("END",)),
        ("$a" + ".a" * 20_000, ("A" + ".A" * 20_000,)),
        (None, None),
    ]
    assert_function_cases(spark, "STRING", extract_cashtags, cases)


def test_flatten_symbols(spark):
    cases = [(["a", None, "[b']", ""], "a, None, b, "), ([], ""), (None, None)]
    assert_function_cases(spark, "ARRAY<STRING>", flatten_symbols, cases)


def test_extract_reposted_account(spark):
    cases = [
        ("RT @A_1: hi", "A_1"),
        ("RT @a hi", None),
        ("RT @: hi", None),
        ("x\nRT @a:", None),
    ]
    assert_function_cases(spark, "STRING", extract_reposted_account, cases)


def test_words_drops_tags_and_keeps_negations(spark):
    text = "RT @a: $ABC.B NOT buying, café &amp; 🚀 https://charts.invalid/x"
    assert_function_cases(
        spark, "STRING", words, [(text, ("not buying", "café", "🚀")), (None, ())]
    )


@pytest.mark.parametrize("step", [0, 1, 10])
def test_exit_positions_match_linear_scan(spark, step):
    rng = random.Random(step)

    def find_exit_index(closes, base):
        later_indices = range(base + 1, len(closes))
        breaches = [
            i
            for i in later_indices
            if abs((closes[i] - closes[base]) / closes[base]) >= 0.1
        ]
        return min(breaches, default=len(closes) - 1)

    cases = []
    for length in [*range(1, 20), 64, 65, 300]:
        closes = [100.0]
        while len(closes) < length:
            closes.append(max(1.0, closes[-1] + rng.choice([-step, 0, step])))
        cases.append(
            (closes, tuple(find_exit_index(closes, base) for base in range(length)))
        )
    assert_function_cases(
        spark, "ARRAY<DOUBLE>", lambda closes: exit_positions(closes, 0.1, -0.1), cases
    )
