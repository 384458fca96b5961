"""Queries for post ingestion and ticker mentions."""

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.jobs import loads
from tickertrail.plans import mentions, posts
from tickertrail.sources.post_files import write_landing_posts, read_landing_posts
from tickertrail.sources.scratch import make_scratch_folder

# SQL expressions that parse ``created_at`` to a UTC timestamp and normalize ``symbol`` to a ticker.
POSTED_AT_EXPR = r"""
    CASE WHEN regexp_full_match(
        created_at, '[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}'
    ) THEN timezone('UTC', try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y')) END
"""
TICKER_EXPR = (
    r"upper(regexp_replace(symbol, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))"
)

TYPED_POSTS_SQL = f"""
    SELECT screen_name, id, created_at, {POSTED_AT_EXPR} AS posted_at, text,
           retweet_count AS rt_count, favorite_count AS fav_count,
           coalesce([s.text FOR s IN entities.symbols IF s.text IS NOT NULL], []) AS symbols,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM posts
"""
CURRENT_POSTS_SQL = f"""
    SELECT * FROM ({TYPED_POSTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY screen_name, id ORDER BY fetched_at DESC) = 1
"""


def build_tickers_sql(posts_sql: str) -> str:
    """Build SQL that explodes ``posts_sql`` to one row per ticker, keeping null timestamps."""
    return f"""
        SELECT *, {TICKER_EXPR} AS ticker
        FROM (SELECT *, unnest(symbols) AS symbol FROM ({posts_sql})) WHERE ticker <> ''
    """


def build_text_order_picks_sql(posts_sql: str) -> str:
    """Build SQL for the picks in ``posts_sql``, dated by the smallest ``created_at`` string."""
    return f"""
        SELECT screen_name, ticker, arg_min(posted_at, created_at)::DATE AS first_mention_date
        FROM ({build_tickers_sql(posts_sql)}) WHERE posted_at IS NOT NULL GROUP BY screen_name, ticker
    """


NAMED_TICKERS_SQL = (
    f"SELECT * FROM ({build_tickers_sql(TYPED_POSTS_SQL)}) WHERE posted_at IS NOT NULL"
)


def timeline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts to a landing directory as JSON and read back the tracked accounts' timelines."""
    data = Dataset(spark, data_dir)
    landing_dir = make_scratch_folder(spark, "landing")
    write_landing_posts(data.read("posts"), landing_dir)
    tracked_posts = posts.filter_by_accounts(
        read_landing_posts(spark, landing_dir), data.read("tracked_accounts")
    )
    columns = [
        "id",
        "screen_name",
        "created_at",
        "text",
        "rt_count",
        "fav_count",
        "symbols",
    ]
    return posts.drop_null_symbols(posts.parse_posts(tracked_posts)).select(*columns)


TIMELINE_SCAN_SQL = f"""
    SELECT id, screen_name, created_at, text, rt_count, fav_count, symbols
    FROM ({TYPED_POSTS_SQL}) WHERE screen_name IN (SELECT screen_name FROM tracked_accounts)
"""


def timeline_page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw pages into one timeline per account, quarantining malformed pages."""
    pages = Dataset(spark, data_dir).read("timeline_pages")
    return loads.load_timelines(pages, make_scratch_folder(spark, "timelines")).drop(
        "created_at"
    )


DECODED_PAGES_SQL = """
    WITH documents AS (SELECT *, if(json_valid(body), body, NULL) AS doc FROM timeline_pages)
    SELECT * EXCLUDE (body, doc), CASE
        WHEN json_type(doc) = 'ARRAY'
         AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
         AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$[*].id')
             || json_type(doc, '$[*].retweet_count') || json_type(doc, '$[*].favorite_count'))
         AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$[*].created_at')
             || json_type(doc, '$[*].text') || json_type(doc, '$[*].entities.symbols[*].text'))
         AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$[*].entities')
             || json_type(doc, '$[*].entities.symbols[*]'))
         AND list_has_all(['ARRAY', 'NULL'], json_type(doc, '$[*].entities.symbols'))
        THEN json_extract(doc, '$[*]') END AS entries
    FROM documents
"""
CRAWLED_POSTS_SQL = f"""
    WITH listed AS (
        SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS nth
        FROM ({DECODED_PAGES_SQL})
    ), fields AS (
        SELECT *, (entry ->> 'id')::BIGINT AS id, entry ->> 'created_at' AS created_at,
               json_extract_string(entry, '$.entities.symbols[*].text') AS texts
        FROM listed
    )
    SELECT screen_name, id, created_at, {POSTED_AT_EXPR} AS posted_at, entry ->> 'text' AS text,
           (entry ->> 'retweet_count')::BIGINT AS rt_count,
           (entry ->> 'favorite_count')::BIGINT AS fav_count,
           coalesce([t FOR t IN texts IF t IS NOT NULL], []) AS symbols,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM fields WHERE id <= coalesce(max_id, id)
    QUALIFY row_number() OVER (
        PARTITION BY screen_name, id ORDER BY fields.fetched_at DESC, page_id DESC, nth DESC
    ) = 1
"""
TIMELINE_PAGE_ASSEMBLY_SQL = f"SELECT * EXCLUDE (created_at) FROM ({CRAWLED_POSTS_SQL})"


def posts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each post with symbols, with typed columns and status ready."""
    return loads.load_posts(
        Dataset(spark, data_dir).posts, make_scratch_folder(spark, "posts")
    )


POSTS_NORMALIZE_SQL = f"""
    SELECT screen_name, id, created_at, posted_at, text, rt_count, fav_count,
           'ready' AS status, symbols
    FROM ({CURRENT_POSTS_SQL}) WHERE len(symbols) > 0
"""


def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distinct ticker mentions, with timestamp and UTC date."""
    return Dataset(spark, data_dir).mentions


TICKER_MENTIONS_SQL = f"""
    SELECT DISTINCT screen_name, ticker, posted_at, posted_at::DATE AS mention_date
    FROM ({NAMED_TICKERS_SQL})
"""


def first_mention_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table of first mention dates per account and ticker."""
    output_dir = make_scratch_folder(spark, "first-mentions")
    return loads.load_first_mentions(Dataset(spark, data_dir).posts, output_dir)


PICKS_SQL = f"""
    SELECT screen_name, ticker, min(posted_at)::DATE AS first_mention_date
    FROM ({NAMED_TICKERS_SQL}) GROUP BY screen_name, ticker
"""
FIRST_MENTION_LOAD_SQL = f"SELECT *, 'ready' AS status FROM ({PICKS_SQL})"


def mention_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number mentions chronologically per account and ticker, with seconds since the previous."""
    return mentions.mention_sequence(Dataset(spark, data_dir).mentions)


MENTION_SEQUENCE_SQL = f"""
    SELECT screen_name, ticker, posted_at, row_number() OVER pick - 1 AS idx_cnt,
           date_diff('second', lag(posted_at) OVER pick, posted_at) AS seconds_since_previous
    FROM ({TICKER_MENTIONS_SQL})
    WINDOW pick AS (PARTITION BY screen_name, ticker ORDER BY posted_at)
"""


def ticker_first_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by first mention time per ticker, with their lag behind the first mover."""
    return mentions.rank_first_movers(
        mentions.first_post_times(Dataset(spark, data_dir).posts)
    )


FIRST_POST_TIMES_SQL = f"""
    SELECT screen_name, ticker, min(posted_at) AS first_posted_at
    FROM ({NAMED_TICKERS_SQL}) GROUP BY screen_name, ticker
"""
TICKER_FIRST_MOVERS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY ticker) AS n_accounts,
           rank() OVER (PARTITION BY ticker ORDER BY first_posted_at) AS place,
           first_value(screen_name) OVER race AS first_mover,
           date_diff('second', min(first_posted_at) OVER race, first_posted_at) AS seconds_behind
    FROM ({FIRST_POST_TIMES_SQL})
    WINDOW race AS (PARTITION BY ticker ORDER BY first_posted_at, screen_name)
"""
