"""Schemas for the raw inputs and the tables shared across jobs."""

READY = "ready"
BUSY = "busy"

# A pick is an (account, ticker) pair where the account has mentioned the ticker.
PICK_KEY = ["screen_name", "ticker"]
MENTION_KEY = ["screen_name", "ticker", "posted_at"]
POST_KEY = ["screen_name", "id"]
CANDLE_KEY = ["ticker", "ts"]

# Widths, in code points, of the text columns in database tables.
RESULTS_TICKER_WIDTH = 5
QUEUE_TICKER_WIDTH = 10
ACCOUNT_WIDTH = 10_000

INPUT_SCHEMAS = {
    "posts": """
        id BIGINT, screen_name STRING, created_at STRING, text STRING,
        retweet_count BIGINT, favorite_count BIGINT,
        entities STRUCT<symbols: ARRAY<STRUCT<text: STRING>>>, fetched_at TIMESTAMP
    """,
    "timeline_pages": """
        page_id BIGINT, crawl_id BIGINT, screen_name STRING, page_no INT, max_id BIGINT,
        fetched_at TIMESTAMP, body STRING
    """,
    "candles": """
        ticker STRING, ts TIMESTAMP, open DOUBLE, close DOUBLE, high DOUBLE, low DOUBLE,
        fetched_at TIMESTAMP
    """,
    "quote_responses": """
        response_id BIGINT, ticker STRING, start_date DATE, fetched_at TIMESTAMP, body BINARY
    """,
    "ticker_queue": "screen_name STRING, ticker STRING, mention_date DATE, status STRING",
    "tracked_accounts": "screen_name STRING, added_at TIMESTAMP",
    "stance_labels": """
        label_id BIGINT, screen_name STRING, id BIGINT, ticker STRING, text STRING, stance STRING,
        labelled_at TIMESTAMP
    """,
}

CANDLES_SCHEMA = INPUT_SCHEMAS["candles"]
MENTIONS_SCHEMA = "screen_name STRING, ticker STRING, posted_at TIMESTAMP"
PICK_SCHEMA = "screen_name STRING, ticker STRING, first_mention_date DATE"
DELTAS_SCHEMA = (
    "high_delta DOUBLE, low_delta DOUBLE, close_delta DOUBLE, open_delta DOUBLE"
)
FIRST_MENTIONS_SCHEMA = f"{PICK_SCHEMA}, status STRING"
RESULTS_SCHEMA = f"{PICK_SCHEMA}, {DELTAS_SCHEMA}"
REJECTS_SCHEMA = f"{PICK_SCHEMA}, reason STRING"
BAD_RESPONSES_SCHEMA = """
    response_id BIGINT, ticker STRING, fetched_at TIMESTAMP, reason STRING, odd_times ARRAY<BIGINT>
"""
