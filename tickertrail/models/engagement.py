"""Predict the number of likes for a post that mentions a ticker.

The model is a linear regression on log likes. Its features are the account's engagement on training
posts of the same type (original or repost) and the post's length, symbol count, link presence and
time of day.
"""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    greatest,
    length,
    lit,
    log,
    log1p,
    sin,
    size,
    unix_seconds,
    when,
    zeroifnull,
)

from tickertrail.functions.times import SECONDS_PER_DAY
from tickertrail.functions.wording import is_repost
from tickertrail.models.track_record import track_records, with_track_record
from tickertrail.plans.posts import posts_with_symbols
from tickertrail.schemas import POST_KEY
from tickertrail.sources.scratch import materialize
from tickertrail.sources.tables import VersionedTable

_SHRINKAGE = 1.0
_TRACK_RECORD_KEY = ["screen_name", "is_repost"]
_TRACK_RECORD_SCHEMA = (
    "screen_name STRING, is_repost BOOLEAN, n_past BIGINT, total DOUBLE"
)


def build_post_examples(posts: DataFrame) -> DataFrame:
    """Build features for timestamped posts with symbols. ``label`` is null if likes are unknown."""
    text = coalesce("text", lit(""))
    return (
        posts_with_symbols(posts)
        .filter(col("posted_at").isNotNull())
        .select(
            *POST_KEY,
            "posted_at",
            is_repost(text).alias("is_repost"),
            text.rlike("https?://").alias("has_link"),
            length(text).alias("text_length"),
            size("symbols").alias("n_symbols"),
            when(col("fav_count") >= 0, log1p("fav_count")).alias("label"),
        )
    )


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit the model on labeled examples and save it to the new directory ``model_dir``."""
    records = _track_records_table(examples, model_dir).replace(
        track_records(examples, _TRACK_RECORD_KEY)
    )
    train_df = with_track_record(
        examples, records, ["id"], _SHRINKAGE, in_training=True
    )
    # Add one featureless post with zero likes as a prior, so an empty training set predicts zero.
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        lit(0.0).alias("label")
    )
    train_df = train_df.unionByName(prior, allowMissingColumns=True)
    estimator = LinearRegression(regParam=0.001, solver="normal")
    estimator.fit(_with_features(train_df)).save(f"{model_dir}/regression")


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted``, the saved model's estimate of ``log(1 + likes)``."""
    records = _track_records_table(examples, model_dir).read()
    input_df = with_track_record(
        examples, records, ["id"], _SHRINKAGE, in_training=False
    )
    scored = LinearRegressionModel.load(f"{model_dir}/regression").transform(
        _with_features(input_df)
    )
    return scored.select(
        *examples.columns, greatest("prediction", lit(0.0)).alias("predicted")
    )


def backtest(posts: DataFrame, cutoff: datetime, model_dir: str) -> DataFrame:
    """Train on posts before ``cutoff`` and return actual and predicted log likes for the rest."""
    examples = materialize(build_post_examples(posts).filter(col("label").isNotNull()))
    is_before_cutoff = col("posted_at") < lit(cutoff)
    train(examples.filter(is_before_cutoff), model_dir)
    scored = score(examples.filter(~is_before_cutoff), model_dir)
    return scored.select(*POST_KEY, col("label").alias("log_likes"), "predicted")


def _track_records_table(examples: DataFrame, model_dir: str) -> VersionedTable:
    return VersionedTable(
        examples.sparkSession, f"{model_dir}/track_records", _TRACK_RECORD_SCHEMA
    )


def _with_features(df: DataFrame) -> DataFrame:
    repost_flag = col("is_repost").cast("double")
    time_of_day = (
        unix_seconds("posted_at") % SECONDS_PER_DAY * (2 * math.pi / SECONDS_PER_DAY)
    )
    features = [
        col("record"),
        col("novelty"),
        col("novelty") * repost_flag,
        repost_flag,
        col("has_link").cast("double"),
        log1p("text_length"),
        log("n_symbols"),
        sin(time_of_day),
        cos(time_of_day),
    ]
    return df.withColumn("features", array_to_vector(array(*map(zeroifnull, features))))
