"""Predict the probability that a new pick has a positive return after 20 trading days.

The model is a logistic regression on the text of the first post, the account's track record on
earlier picks and the ticker's trend before the mention date. All features are available at the time
of the pick, which avoids look-ahead bias.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, least, lit, signum

from tickertrail.functions.times import utc_day
from tickertrail.functions.wording import words
from tickertrail.models.track_record import track_records, with_track_record
from tickertrail.plans.candles import ticker_day_window
from tickertrail.plans.mentions import first_posts
from tickertrail.plans.picks import join_base_bar, return_after
from tickertrail.schemas import PICK_KEY
from tickertrail.sources.scratch import materialize
from tickertrail.sources.tables import VersionedTable

HORIZON = 20
# Each trend feature is the mean daily return over this many bars before the base bar.
_TREND_WINDOWS = {"trend_week": 5, "trend_month": 20, "trend_quarter": 60}
# Clip daily returns to this magnitude so that a stock split does not dominate a trend.
_MAX_ABS_RETURN = 0.1
_NUMERIC_FEATURES = [*_TREND_WINDOWS, "record", "novelty"]
_NUM_WORD_FEATURES = 2**14
_SHRINKAGE = 10.0
_TRACK_RECORD_SCHEMA = "screen_name STRING, n_past BIGINT, total DOUBLE"


def build_pick_examples(posts: DataFrame, bars: DataFrame) -> DataFrame:
    """Build features for picks with a base bar, plus ``label`` and its ``known_on`` date if known."""
    bar_features = bars.select(
        "ticker",
        "day",
        (return_after(HORIZON) > 0).cast("double").alias("label"),
        lead("day", HORIZON).over(ticker_day_window()).alias("known_on"),
        *[
            _trailing_mean_return(n_bars).alias(name)
            for name, n_bars in _TREND_WINDOWS.items()
        ],
    )
    picks = first_posts(posts, "text").withColumn(
        "first_mention_date", utc_day("posted_at")
    )
    return join_base_bar(
        picks.select(*PICK_KEY, "first_mention_date", "text"), bar_features
    )


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit the model on labeled examples and save it to the new directory ``model_dir``."""
    spark = examples.sparkSession
    records = _track_records_table(examples, model_dir).replace(
        track_records(examples, ["screen_name"])
    )
    train_df = with_track_record(
        examples, records, ["ticker"], _SHRINKAGE, in_training=True
    )
    # Laplace smoothing: add one featureless gain and one loss, so an empty training set predicts 0.5.
    prior = spark.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    train_df = train_df.unionByName(prior, allowMissingColumns=True)
    estimator = LogisticRegression(regParam=0.05, maxIter=20)
    estimator.fit(_with_features(train_df)).save(f"{model_dir}/regression")


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``probability`` of a gain predicted by the saved model."""
    records = _track_records_table(examples, model_dir).read()
    input_df = with_track_record(
        examples, records, ["ticker"], _SHRINKAGE, in_training=False
    )
    scored = LogisticRegressionModel.load(f"{model_dir}/regression").transform(
        _with_features(input_df)
    )
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def backtest(
    posts: DataFrame, bars: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on outcomes known before ``cutoff`` and score the labeled picks made on or after it."""
    examples = materialize(
        build_pick_examples(posts, bars).filter(col("label").isNotNull())
    )
    train(examples.filter(col("known_on") < lit(cutoff)), model_dir)
    scored = score(examples.filter(col("first_mention_date") >= lit(cutoff)), model_dir)
    return scored.select(*PICK_KEY, (col("label") > 0).alias("gained"), "probability")


def _trailing_mean_return(n_bars: int) -> Column:
    clipped_return = signum("day_return") * least(
        F.abs("day_return"), lit(_MAX_ABS_RETURN)
    )
    return (
        F.sum(clipped_return).over(ticker_day_window().rowsBetween(-n_bars, -1))
        / n_bars
    )


def _track_records_table(examples: DataFrame, model_dir: str) -> VersionedTable:
    return VersionedTable(
        examples.sparkSession, f"{model_dir}/track_records", _TRACK_RECORD_SCHEMA
    )


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="terms", numFeatures=_NUM_WORD_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "terms"], outputCol="features"
    )
    tokenized = df.fillna(0.0, _NUMERIC_FEATURES).withColumn("words", words("text"))
    return assembler.transform(hashing_tf.transform(tokenized))
