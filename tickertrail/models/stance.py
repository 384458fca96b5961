"""Classify the stance of a ticker mention as buy, sell or comment.

The model starts from a few seed words. Posts with seeds from only one class become training
examples for that class, and every word significantly associated with a class is added to a lexicon
with its log odds. Negation flips a word's polarity in both training and scoring.

A mention's score is a weighted sum of the lexicon words in its post. The word nearest the cashtag
gets full weight and the others decay with distance, where a clause boundary counts as many tokens.
A mention is therefore scored mainly on its own clause, and falls back to the rest of the post if
that clause has no lexicon words.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    min_by,
    nullifzero,
    posexplode,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tickertrail.functions.symbols import distinct_tickers, to_ticker
from tickertrail.functions.wording import is_negated, is_word, tokens, strip_negation
from tickertrail.operators.joins import salted_join
from tickertrail.plans.posts import posts_with_symbols
from tickertrail.schemas import PICK_KEY, POST_KEY
from tickertrail.sources.scratch import materialize
from tickertrail.sources.tables import VersionedTable

# Seed words that strongly indicate the author's stance.
BUY_SEEDS = ("buy", "buying", "bought", "bullish", "long", "undervalued")
SELL_SEEDS = ("sell", "selling", "sold", "bearish", "short", "overpriced", "overvalued")

STANCES = ["sell", "comment", "buy"]
LEXICON_SCHEMA = "word STRING, weight DOUBLE"
# A word needs odds of at least 4:1 to be included in the lexicon.
_MIN_LOG_ODDS = math.log(4)
# A word's log odds must also be at least this many standard errors from neutral.
_MIN_Z_SCORE = 2.5
# Seed weight. Also caps learned weights so that one strong word does not dominate a nearer one.
_SEED_LOG_ODDS = math.log(9)
# Decay factor applied to a word's weight for each additional token of distance.
_DISTANCE_DECAY = 0.6


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """Extract distinct ``tickers`` and ``tokens`` from current, timestamped posts with symbols."""
    timestamped = posts_with_symbols(posts).filter(col("posted_at").isNotNull())
    tickers = distinct_tickers("symbols").alias("tickers")
    return timestamped.select(
        *POST_KEY, "posted_at", tickers, tokens("text").alias("tokens")
    )


def learn_lexicon(
    tokenized: DataFrame,
    buy_seeds: Sequence[str] = BUY_SEEDS,
    sell_seeds: Sequence[str] = SELL_SEEDS,
) -> DataFrame:
    """Learn a ``weight`` for each predictive ``word``: positive for buy, negative for sell."""

    def has_seed(seeds: Sequence[str], opposite_seeds: Sequence[str]) -> Column:
        return exists(
            "uses",
            lambda term: when(
                term["negated"], term["word"].isin(*opposite_seeds)
            ).otherwise(term["word"].isin(*seeds)),
        )

    terms = transform(array_distinct(F.filter("tokens", is_word)), _parse_token)
    is_buy = has_seed(buy_seeds, sell_seeds)
    is_sell = has_seed(sell_seeds, buy_seeds)
    # Deduplicate so that a widely copied post does not add its incidental words to the lexicon.
    deduplicated = tokenized.select(terms.alias("uses")).distinct()
    examples = materialize(
        deduplicated.filter(is_buy != is_sell).withColumn("buy", is_buy)
    )

    n_buy = count_if("buy") + 0.5
    n_sell = count_if(~col("buy")) + 0.5
    prior_log_odds = examples.agg(log(n_buy / n_sell)).scalar()
    word_stats = (
        examples.select("buy", inline("uses"))
        .withColumn("buy", col("buy") != col("negated"))
        .groupBy("word")
        .agg(
            log(n_buy / n_sell).alias("log_odds"),
            sqrt(1 / n_buy + 1 / n_sell).alias("error"),
        )
        .withColumn("lean", col("log_odds") - prior_log_odds)
    )
    is_significant = F.abs("lean") >= greatest(
        lit(_MIN_LOG_ODDS), _MIN_Z_SCORE * col("error")
    )
    weight = signum("lean") * least(F.abs("lean"), lit(_SEED_LOG_ODDS))
    learned = word_stats.filter(
        is_significant & ~col("word").isin(*buy_seeds, *sell_seeds)
    )

    weights = dict.fromkeys(buy_seeds, _SEED_LOG_ODDS) | dict.fromkeys(
        sell_seeds, -_SEED_LOG_ODDS
    )
    seed_entries = arrays_zip(lit(list(weights)), lit(list(weights.values())))
    seed_lexicon = tokenized.sparkSession.range(1, numPartitions=1).select(
        inline(seed_entries)
    )
    return learned.select("word", weight.alias("weight")).union(seed_lexicon)


def classify(
    tokenized: DataFrame, lexicon: DataFrame, key: Sequence[str] = POST_KEY
) -> DataFrame:
    """Return the ``score``, ``stance`` and ``direction`` (1, -1 or 0) for each text and ticker.

    ``key`` uniquely identifies a row of ``tokenized``. A ticker without a cashtag is scored on the
    whole text.
    """
    exploded = tokenized.select(*key, posexplode("tokens").alias("place", "token"))
    token = col("token")
    words = exploded.filter(is_word(token)).withColumn("word", strip_negation(token))
    weight = when(is_negated(token), -1).otherwise(1) * col("weight")
    cues = (
        salted_join(words, lexicon, ["word"], spread_by=key)
        .groupBy(*key)
        .agg(
            sort_array(collect_list(struct("place", weight.alias("weight")))).alias(
                "cues"
            )
        )
    )

    def distance_to_cashtag(cue: Column) -> Column:
        distances = transform("tags", lambda pos: F.abs(pos - cue["place"]))
        return zeroifnull(array_min(distances))

    def apply_decay(cue: Column, distance: Column) -> Column:
        return cue["weight"] * _DISTANCE_DECAY ** (distance - col("least"))

    tag_positions = transform("tokens", lambda x, pos: when(x == col("cashtag"), pos))
    decayed_weights = zip_with("cues", "distances", apply_decay)
    score = zeroifnull(aggregate(decayed_weights, lit(0.0), lambda acc, x: acc + x))
    direction = signum(F.round("score", 9)).cast("int")
    return (
        tokenized.join(cues, list(key), "left")
        .withColumn("ticker", explode("tickers"))
        .withColumn("cashtag", concat(lit("$"), lower("ticker")))
        # Wrap in generators so these are evaluated once per mention instead of once per word.
        .withColumn("tags", explode(array(array_compact(tag_positions))))
        .withColumn("distances", transform("cues", distance_to_cashtag))
        .withColumn("least", explode(array(array_min("distances"))))
        .withColumn("score", score)
        .select(
            *[name for name in tokenized.columns if name not in ("tickers", "tokens")],
            "ticker",
            "score",
            get(lit(STANCES), direction + 1).alias("stance"),
            direction.alias("direction"),
        )
    )


def classify_mention_stances(posts: DataFrame, model_dir: str) -> DataFrame:
    """Learn the lexicon from the posts, save it, and use it to classify all their mentions."""
    tokenized = materialize(tokenize_posts(posts))
    lexicon_table = VersionedTable(
        posts.sparkSession, f"{model_dir}/lexicon", LEXICON_SCHEMA
    )
    return classify(tokenized, lexicon_table.replace(learn_lexicon(tokenized)))


def compute_confusion_matrix(lexicon: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labels by annotated ``reader_stance`` and predicted ``model_stance``.

    The model scores the same text that the annotator saw. Undecided labels are excluded.
    """
    labeled = labels.filter(col("stance").isin(STANCES)).select(
        "label_id",
        col("stance").alias("reader_stance"),
        array(to_ticker("ticker")).alias("tickers"),
        tokens("text").alias("tokens"),
    )
    predictions = classify(labeled, lexicon, key=["label_id"])
    grouped = predictions.groupBy("reader_stance", col("stance").alias("model_stance"))
    return grouped.agg(count("*").alias("n_labels"))


def compute_directional_returns(results: DataFrame, stances: DataFrame) -> DataFrame:
    """Return each result with its first post's stance and the ``call_return`` of trading on it.

    The return is the price change for a buy call, its negative for a sell, and null for a comment.
    """
    first_call = min_by(struct("stance", "direction"), struct("posted_at", "id")).alias(
        "call"
    )
    calls = stances.groupBy(*PICK_KEY).agg(first_call)
    direction = nullifzero("call.direction")
    return results.join(calls, PICK_KEY, "left").select(
        *PICK_KEY,
        "first_mention_date",
        coalesce("call.stance", lit("comment")).alias("stance"),
        "close_delta",
        (direction * col("close_delta")).alias("call_return"),
    )


def _parse_token(token: Column) -> Column:
    return struct(
        strip_negation(token).alias("word"), is_negated(token).alias("negated")
    )
