"""Queries that train and apply models on the input data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.models import (
    clusters,
    engagement,
    gain,
    recommend,
    rings,
    skill,
    stance,
)
from tickertrail.plans.picks import horizon_returns
from tickertrail.sources.scratch import materialize, make_scratch_folder

# Default training cutoffs. The pick cutoff is earlier because pick labels take a month to observe.
PICK_CUTOFF = date(2021, 2, 1)
POST_CUTOFF = datetime(2021, 3, 1, tzinfo=UTC)


def pick_gain_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = PICK_CUTOFF
) -> DataFrame:
    """Return the 20-trading-day gain probability and actual outcome for picks since ``cutoff``."""
    data = Dataset(spark, data_dir)
    return gain.backtest(
        data.posts, data.bars, cutoff, make_scratch_folder(spark, "gain-model")
    )


def post_engagement_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = POST_CUTOFF
) -> DataFrame:
    """Return predicted and actual log like counts for posts with symbols since ``cutoff``."""
    model_dir = make_scratch_folder(spark, "engagement-model")
    return engagement.backtest(Dataset(spark, data_dir).posts, cutoff, model_dir)


def account_skill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate account skill, controlling for timing and shrinking small samples toward zero."""
    data = Dataset(spark, data_dir)
    return skill.estimate_account_skill(
        horizon_returns(data.picks, data.bars, horizons=[20])
    )


def ticker_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into eight peer groups by trend, volatility and price range."""
    return clusters.cluster_tickers(Dataset(spark, data_dir).bars)


def ticker_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = POST_CUTOFF
) -> DataFrame:
    """Recommend and rank five tickers that each account had not mentioned by ``cutoff``."""
    return recommend.recommend(Dataset(spark, data_dir).posts, cutoff)


def pick_stance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mention's stance as buy, sell or neutral using a model trained on post text."""
    model_dir = make_scratch_folder(spark, "stance-model")
    return stance.classify_mention_stances(Dataset(spark, data_dir).posts, model_dir)


def stance_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stance model's confusion matrix against held-out human labels."""
    data = Dataset(spark, data_dir)
    lexicon = stance.learn_lexicon(materialize(stance.tokenize_posts(data.posts)))
    return stance.compute_confusion_matrix(
        materialize(lexicon), data.read("stance_labels")
    )


def stance_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pick returns signed by stance, so a correct short call counts as a gain."""
    results = Dataset(spark, data_dir).results
    return stance.compute_directional_returns(
        results, pick_stance_model(spark, data_dir)
    )


def promotion_ring_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard excluding coordinated ticker promoters, which are listed by ring."""
    data = Dataset(spark, data_dir)
    promotion_rings = rings.find_promotion_rings(data.mentions, data.bars)
    return rings.leaderboard_without_rings(data.scored_picks, promotion_rings)
