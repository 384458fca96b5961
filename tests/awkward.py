"""Generate a small edge-case dataset with many nulls, ties, duplicates and boundary values.

All data, including the malformed response bodies, is synthetic and generated from a fixed seed.
"""

import random
from datetime import timedelta, timezone

from tests.support import at, make_candle, make_page, post, make_response
from tickertrail.queries.reports import CLIENT_ACCOUNT

START_TIME = at("2020-12-01")
N_DAYS = 110
ACCOUNTS = ["busy"] * 4 + [
    "Busy",
    "all",
    "",
    " padded ",
    'a,"b"',
    "éclair",
    "twin_1",
    "NULL",
]
TICKERS_WITH_QUOTES = [
    "HOT",
    "AA",
    "AAB",
    "AB",
    "BA",
    "FLAT",
    "SPLIT",
    "ENDS",
    "A,B",
    "ЖУФ",
    "😀😀😀😀😀😀",
]
TICKERS_WITHOUT_QUOTES = [
    "A",
    "AAA",
    "ABB",
    "NULL",
    "ELEVENCHARS",
    "[X]'",
    'Q"\nR',
    "😀😀😀😀😀",
]
_BAD_TIMES = [
    None,
    "",
    "2021-01-04 15:00:00",
    "Tue Feb 30 10:00:00 +0000 2021",
    "Mon Jan 04 15:00",
]
_BAD_PRICES = [None, float("nan"), float("inf"), 0.0, -1.0]
_BAD_PAGES = [
    None,
    "",
    "[",
    "<html>",
    '{"errors": []}',
    "[null]",
    '[{"id": "7"}]',
    '[{"text": 7}]',
]
_BAD_RESPONSES = [
    None,
    b"",
    b"\xff",
    b"[]",
    b"{}",
    b'{"candles": []}',
    b'{"candles": "none"}',
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    posts = _generate_posts(rng)
    candles = _generate_candles(rng)
    return {
        "posts": posts,
        "candles": candles,
        "timeline_pages": _generate_pages(rng, posts),
        "quote_responses": _generate_responses(rng, candles),
        "ticker_queue": _generate_ticker_queue(rng),
        "tracked_accounts": [
            {"screen_name": n} for n in ["busy", "busy", "ALL", "", "x", None]
        ],
    }


def _random_fetch_time(rng, event_time):
    return event_time + timedelta(hours=rng.choice([0, 1, 24, 24, 25, 2000]))


def _random_symbol(rng):
    ticker = rng.choice(["HOT"] * 8 + TICKERS_WITH_QUOTES + TICKERS_WITHOUT_QUOTES)
    return rng.choice([ticker] * 8 + [ticker.lower(), f"　{ticker}\t", None, "", " "])


def _generate_posts(rng):
    rows = []
    for i in range(450):
        day = 60 if i % 8 == 0 else rng.randrange(-5, N_DAYS + 5)
        posted_at = START_TIME + timedelta(
            days=day, hours=rng.choice([0, 6, 15, 15, 23])
        )
        posted_at += timedelta(seconds=rng.choice([0, 0, 0, 1, 1800, 3599]))
        local_time = posted_at.astimezone(
            timezone(timedelta(minutes=rng.choice([0, 0, -300, 330])))
        )
        account = rng.choice(ACCOUNTS)
        symbols = [_random_symbol(rng) for _ in range(rng.choice([0, 1, 1, 2, 3, 12]))]
        for fetched_at in sorted(
            {_random_fetch_time(rng, posted_at) for _ in range(rng.choice([1, 1, 3]))}
        ):
            row = post(
                2**60 + i,
                rng.choice([local_time] * 40 + _BAD_TIMES),
                rng.choice([symbols] * 5 + [symbols[1:]]),
                account,
                rng.choice(
                    [None, "", "$hot $ab.c. x$no $1", f"RT @{rng.choice(ACCOUNTS)}:"]
                ),
                rng.choice([None, -1, 0, 1, 9, 10, 99, 100]),
                fetched_at,
            )
            null_entities = [None, {"symbols": None}, {"symbols": [None]}]
            row["entities"] = rng.choice([row["entities"]] * 40 + null_entities)
            rows += [row] * rng.choice([1, 1, 1, 3])
    return rows + [
        {**r, "screen_name": "twin_2"} for r in rows if r["screen_name"] == "twin_1"
    ]


def _generate_candles(rng):
    rows = []
    for ticker in TICKERS_WITH_QUOTES:
        price = 100.0
        for day in range(rng.randrange(10), 40 if ticker == "ENDS" else N_DAYS):
            if day % 7 > 4 or rng.random() < 0.1:
                continue
            if ticker == "SPLIT" and day % 25 == 0:
                price *= rng.choice([0.5, 2])
            elif ticker != "FLAT":
                price = max(10.0, price + rng.choice([-10, -5, 0, 5, 10]))
            for minutes in [0, 900, 930, 960, 1439] if ticker == "HOT" else [0]:
                ts = START_TIME + timedelta(days=day, minutes=minutes)
                for _ in range(rng.choice([1, 1, 2, 4])):
                    prices = [
                        price + rng.choice([0, 1, 9]),
                        price,
                        price + 5,
                        price - 2,
                    ]
                    prices = [
                        rng.choice([value] * 150 + _BAD_PRICES) for value in prices
                    ]
                    nullable_ts = rng.choice([ts] * 60 + [None])
                    rows.append(
                        make_candle(
                            ticker,
                            nullable_ts,
                            *prices,
                            fetched_at=_random_fetch_time(rng, ts),
                        )
                    )
    return [*rows, make_candle("AAAA", None, 1.0)]


def _generate_pages(rng, posts):
    rows = []
    for page_id in range(90):
        account = rng.choice(ACCOUNTS)
        account_posts = [row for row in posts if row["screen_name"] == account]
        entries = [*rng.choices(account_posts, k=15), {"text": "no id"}]
        rows.append(
            make_page(
                page_id,
                rng.choice([entries] * 14 + [[]] * 6 + _BAD_PAGES),
                account,
                crawl_id=rng.randrange(2),
                page_no=rng.randrange(1, 4),
                max_id=rng.choice([None, entries[0]["id"]]),
                fetched_at=rng.choice([at("2021-02-01"), entries[0]["fetched_at"]]),
            )
        )
    busy_pages = [row for row in rows if row["screen_name"] == "busy"]
    return rows + [
        {**row, "screen_name": CLIENT_ACCOUNT, "page_id": -1 - row["page_id"]}
        for row in busy_pages
    ]


def _generate_responses(rng, candles):
    def is_json_serializable(row):
        values = [row[column] or 0 for column in ("open", "close", "high", "low")]
        return row["ts"] and all(abs(value) < float("inf") for value in values)

    rows = []
    for response_id in range(60):
        ticker = rng.choice(TICKERS_WITH_QUOTES[:-1] + TICKERS_WITHOUT_QUOTES[:3])
        ticker_candles = [
            row
            for row in candles
            if row["ticker"] == ticker and is_json_serializable(row)
        ]
        body = rng.choice(
            [rng.sample(ticker_candles, len(ticker_candles) // 3)] * 14 + _BAD_RESPONSES
        )
        fetched_at = rng.choice([at("2021-01-15"), at("2021-02-02")])
        rows.append(make_response(response_id, ticker, body, fetched_at))
    return [
        *rows,
        make_response(
            60, "NULL", [make_candle("NULL", START_TIME + timedelta(days=60), 5.0)]
        ),
    ]


def _generate_ticker_queue(rng):
    rows = []
    for _ in range(150):
        day = START_TIME.date() + timedelta(days=rng.randrange(-5, N_DAYS + 10))
        row = {
            "screen_name": rng.choice([*ACCOUNTS, None]),
            "ticker": rng.choice(
                [*TICKERS_WITH_QUOTES, *TICKERS_WITHOUT_QUOTES, "", "hot", None]
            ),
            "mention_date": rng.choice([day] * 8 + [None]),
            "status": rng.choice(
                ["ready"] * 9 + ["busy"] * 3 + ["READY", "ready ", "", None]
            ),
        }
        rows += [row] * rng.choice([1, 1, 3])
    return rows
