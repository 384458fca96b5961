"""Test the models on held-out data, against exact solutions and on synthetic cases."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, lit, unix_date, unix_seconds, when

from tests.support import (
    assert_same_rows,
    at,
    make_candle,
    post,
    to_sorted_rows,
    run_sql,
    table,
    write_dataset,
)
from tickertrail.dataset import Dataset
from tickertrail.models import clusters, engagement, gain, rings
from tickertrail.queries import predictions
from tickertrail.queries.picks import HORIZON_RETURNS_SQL
from tickertrail.queries.posts import PICKS_SQL, POSTS_NORMALIZE_SQL
from tickertrail.queries.predictions import PICK_CUTOFF, POST_CUTOFF
from tickertrail.queries.prices import DAILY_BARS_SQL

START_TIME = at("2021-01-01")


def test_gain_model_meets_minimum_auc_on_holdout(spark, medium_data):
    scored_df = predictions.pick_gain_classifier(spark, medium_data)
    labels_sql = f"""
        SELECT screen_name, ticker, return_20 > 0 FROM ({HORIZON_RETURNS_SQL})
        WHERE return_20 IS NOT NULL AND first_mention_date >= '{PICK_CUTOFF}'
    """
    assert_same_rows(scored_df.drop("probability"), run_sql(labels_sql, medium_data))
    picks = scored_df.toPandas()
    gain_probs = picks.probability[picks.gained]
    loss_probs = picks.probability[~picks.gained]
    assert picks.probability.between(0, 1).all()
    assert np.greater.outer(gain_probs.to_numpy(), loss_probs.to_numpy()).mean() >= 0.6


def test_gain_model_does_not_leak_future_prices(spark, awkward_data, tmp_path):
    dataset = Dataset(spark, awkward_data)
    shock_day = lit(PICK_CUTOFF + timedelta(days=14))
    multiplier = when(col("day") >= shock_day, dayofmonth("day")).otherwise(1)
    shocked_bars = dataset.bars.withColumns(
        {name: col(name) * multiplier for name in ("close", "day_return")}
    )
    # Give each post its own account so that there are picks on every day.
    posts = dataset.posts.withColumn("screen_name", col("id").cast("string"))
    posts = posts.where(unix_seconds("posted_at") < (unix_date(shock_day) + 1) * 86_400)
    baseline_df, perturbed_df = [
        gain.backtest(posts, bars, PICK_CUTOFF, f"{tmp_path}/{n}")
        for n, bars in enumerate([dataset.bars, shocked_bars])
    ]
    assert to_sorted_rows(baseline_df.drop("probability")) != to_sorted_rows(
        perturbed_df.drop("probability")
    )
    assert_same_rows(baseline_df.drop("gained"), perturbed_df.drop("gained"))


def test_engagement_model_beats_training_mean_baseline(spark, medium_data):
    labels_sql_prefix = f"""
        SELECT screen_name, id, ln(1 + fav_count) AS log_likes FROM ({POSTS_NORMALIZE_SQL})
        WHERE fav_count >= 0 AND posted_at
    """
    scored_df = predictions.post_engagement_model(spark, medium_data)
    holdout = run_sql(f"{labels_sql_prefix} >= '{POST_CUTOFF.date()}'", medium_data)
    assert_same_rows(scored_df.drop("predicted"), holdout)
    train_mean = (
        run_sql(f"{labels_sql_prefix} < '{POST_CUTOFF.date()}'", medium_data)
        .to_pandas()
        .log_likes.mean()
    )
    posts = scored_df.toPandas()
    error = np.linalg.norm(posts.predicted - posts.log_likes)
    assert error <= 0.85 * np.linalg.norm(train_mean - posts.log_likes)


def test_engagement_model_does_not_leak_future_likes(spark, awkward_data, tmp_path):
    posts = Dataset(spark, awkward_data).posts
    multiplier = when(col("posted_at") >= lit(POST_CUTOFF), 50).otherwise(1)
    boosted_posts = posts.withColumn("fav_count", col("fav_count") * multiplier)
    baseline_rows = to_sorted_rows(
        engagement.backtest(posts, POST_CUTOFF, f"{tmp_path}/a").drop("log_likes")
    )
    assert baseline_rows and all(
        np.isfinite(predicted) for _, _, predicted in baseline_rows
    )
    perturbed_df = engagement.backtest(boosted_posts, POST_CUTOFF, f"{tmp_path}/b")
    assert_same_rows(perturbed_df.drop("log_likes"), baseline_rows)


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_skill_model_matches_closed_form_ridge_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    picks = (
        run_sql(HORIZON_RETURNS_SQL, data_dir).to_pandas().dropna(subset="return_20")
    )
    account_dummies = pd.get_dummies(picks.screen_name, dtype=int)
    design = np.hstack([account_dummies, pd.get_dummies(picks.base_day)]).astype(float)
    log_returns = np.log1p(picks.return_20)
    regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
    coefficients = np.linalg.solve(
        regularized_gram, design.T @ (log_returns - log_returns.mean())
    )

    fitted = (
        predictions.account_skill_model(spark, data_dir)
        .toPandas()
        .set_index("screen_name")
    )
    assert fitted.n_picks.to_dict() == account_dummies.sum().to_dict()
    skills = fitted.skill[account_dummies.columns].to_numpy()
    assert skills == pytest.approx(coefficients[: len(skills)], abs=1e-6)


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_clusters_converge_with_low_inertia(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clustered_df = predictions.ticker_behaviour_clusters(spark, data_dir)
    features_sql = f"""
        SELECT ticker, avg(ln(1 + day_return)), stddev(ln(1 + day_return)),
               avg(abs(high - low) / close)
        FROM ({DAILY_BARS_SQL}) WHERE day_return IS NOT NULL GROUP BY ticker HAVING count(*) >= 20
    """
    assert_same_rows(clustered_df.drop("cluster"), run_sql(features_sql, data_dir))
    tickers = clustered_df.toPandas()
    points = tickers[clusters.FEATURE_COLUMNS].apply(
        lambda x: (x - x.mean()) / x.std(ddof=0)
    )
    centroids = points.groupby(tickers.cluster).mean()
    distances = centroids.apply(
        lambda centroid: ((points - centroid) ** 2).sum(axis=1), axis=1
    )
    assert set(tickers.cluster) <= set(range(8))
    assert (distances.idxmin() == tickers.cluster).mean() >= 0.98
    assert distances.min().sum() <= 0.35 * (points**2).sum().sum()


def test_recommendations_beat_popularity_baseline(spark, medium_data):
    picks = run_sql(PICKS_SQL, medium_data).to_pandas()
    is_train = picks.first_mention_date < POST_CUTOFF.date()
    seen = picks[is_train].groupby("screen_name").ticker.agg(set)
    holdout = set(zip(picks[~is_train].screen_name, picks[~is_train].ticker))
    counts = picks[is_train].ticker.value_counts()
    popular = sorted(counts.index, key=lambda ticker: (-counts[ticker], ticker))
    baseline = {
        (a, t) for a in seen.index for t in [p for p in popular if p not in seen[a]][:5]
    }

    recommended = predictions.ticker_recommendations(spark, medium_data).toPandas()
    assert set(recommended.screen_name) == set(seen.index)
    for account, rows in recommended.sort_values("place").groupby("screen_name"):
        assert (
            list(rows.place) == [1, 2, 3, 4, 5] and rows.score.is_monotonic_decreasing
        )
        assert (
            rows.ticker.is_unique and set(rows.ticker) <= set(popular) - seen[account]
        )
    assert len(holdout & set(zip(recommended.screen_name, recommended.ticker))) > len(
        holdout & baseline
    )


def test_recommends_remaining_tickers_when_few_are_unseen(spark, tmp_path):
    seen = {"all": range(200), "most": range(198), "many": range(190), "one": range(1)}
    posts = [
        post(n, START_TIME, [f"T{n}"], account)
        for account in seen
        for n in seen[account]
    ]
    posts.append(post(999, POST_CUTOFF, ["FUTURE"], "newcomer"))
    rows = to_sorted_rows(
        predictions.ticker_recommendations(spark, write_dataset(tmp_path, posts=posts))
    )
    recommended = {
        a: {ticker for account, _, ticker, _ in rows if account == a} for a in seen
    }
    assert recommended["all"] == set() and recommended["most"] == {"T198", "T199"}
    assert recommended["many"] < {f"T{n}" for n in range(190, 198)}
    assert len(rows) == 2 + 5 + 5


def test_stance_generalizes_from_seed_words_and_negates_short_returns(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = {
        "buy": ["buying", "breakout", "rally", "🚀"],
        "sell": ["short", "slump", "weak", "not buying"],
        "comment": ["watching", "chart"],
    }
    filler = [a + b for a in "bcdfg" for b in "aeiou"] + vocabulary["comment"]
    stances = [rng.choice(list(vocabulary)) for _ in range(900)]
    texts = [
        " ".join(rng.sample(vocabulary[s], 2) + rng.sample(filler, 5)) for s in stances
    ]
    posts = [
        post(n, START_TIME, ["A"], f"user_{n}", text)
        for n, text in enumerate([*texts, None])
    ]
    falling_candles = [
        make_candle("A", START_TIME, 10.0),
        make_candle("A", START_TIME + timedelta(days=1), 8.0),
    ]
    data_dir = write_dataset(tmp_path, posts=posts, candles=falling_candles)

    return_by_stance = {"buy": -0.2, "sell": 0.2, "comment": None}
    expected = [
        (f"user_{n}", stance, return_by_stance[stance])
        for n, stance in enumerate([*stances, "comment"])
    ]
    returns_df = predictions.stance_adjusted_returns(spark, data_dir)
    assert_same_rows(
        returns_df.select("screen_name", "stance", "call_return"), expected
    )


def test_stance_is_classified_per_clause(spark, tmp_path):
    cases = {
        "long $AAA and short $BBB": ("buy", "sell"),
        "$AAA looks overvalued to me, $bbb does not look it so I am buying": (
            "sell",
            "buy",
        ),
        "would never buy $AAA but I'm no longer bearish on $BBB": ("sell", "buy"),
        "bought more today. Two of them: $AAA, $BBB": ("buy", "buy"),
        "selling, with the cashtags cut off…": ("sell", "sell"),
        "$AAA and $BBB report on Monday": ("comment", "comment"),
    }
    posts = [
        post(n, START_TIME, ["AAA", "BBB"], text=text) for n, text in enumerate(cases)
    ]
    stances_df = predictions.pick_stance_model(
        spark, write_dataset(tmp_path, posts=posts)
    )
    actual = [
        stance
        for _, _, stance in to_sorted_rows(stances_df.select("id", "ticker", "stance"))
    ]
    assert list(zip(actual[::2], actual[1::2])) == list(cases.values())


def test_stance_model_agrees_with_held_out_human_labels(spark, medium_data):
    confusion_matrix = to_sorted_rows(
        predictions.stance_model_agreement(spark, medium_data)
    )
    n_correct = sum(
        n_labels
        for label, predicted, n_labels in confusion_matrix
        if label == predicted
    )
    assert n_correct >= 0.7 * sum(n_labels for _, _, n_labels in confusion_matrix)


def test_find_rings_tolerates_earlier_post_and_ignores_narrow_ticker_overlap(spark):
    def make_spike_mentions(account, tickers, days):
        return [(account, f"T{n}", date(2021, 1, day)) for n in tickers for day in days]

    rows = make_spike_mentions(
        "early", range(6), [1, 10, 20, 30]
    ) + make_spike_mentions("late", range(6), [10, 20, 30])
    for account in ("fan_1", "fan_2"):
        rows += make_spike_mentions(account, [8, 9], range(1, 9)) + make_spike_mentions(
            account, [account], [1]
        )
    spike_mentions_df = table(
        spark, "screen_name STRING, ticker STRING, spike_day DATE", rows
    )
    rings_df = rings.find_rings(spike_mentions_df).select(
        "screen_name", "ring", "ring_size"
    )
    assert to_sorted_rows(rings_df) == [("early", "early", 2), ("late", "early", 2)]


def test_find_spike_mentions_matches_every_nearby_spike(spark):
    days = [date(2021, 1, day) for day in (4, 5, 11, 20)]
    bars = table(
        spark,
        "ticker STRING, day DATE, day_return DOUBLE",
        [("A", d, 0.1) for d in days],
    )
    mention_rows = [("a", "A", day) for day in days[1:3]]
    mentions = table(
        spark, "screen_name STRING, ticker STRING, mention_date DATE", mention_rows
    )
    assert_same_rows(
        rings.find_spike_mentions(mentions, bars), [("a", "A", day) for day in days[:3]]
    )


def make_price_spike_data(spark, days_by_account):
    """Return mentions of four tickers on the given days, and 96 daily bars spiking on day 50."""
    start_date, tickers = date(2021, 1, 4), "ABCD"
    bar_rows = [
        (t, start_date + timedelta(n), 0.1 * (n == 50))
        for t in tickers
        for n in range(1, 97)
    ]
    mention_rows = [
        (account, ticker, start_date + timedelta(offset))
        for account, offsets in days_by_account.items()
        for offset in offsets
        for ticker in tickers
    ]
    return (
        table(
            spark, "screen_name STRING, ticker STRING, mention_date DATE", mention_rows
        ),
        table(spark, "ticker STRING, day DATE, day_return DOUBLE", bar_rows),
    )


def test_timing_p_values_match_hand_computed_values(spark):
    days = {
        "once": [50],
        "campaign": [49, 50, 51],
        "half": [10, 50],
        "never": [10],
        "late": [200],
    }
    # Five of each ticker's 100 days fall within its spike window.
    expected = {
        "once": 0.05**4,
        "campaign": 0.05**4,
        "half": (4 * 0.05 * 0.95) ** 4,
        "never": 1,
    }
    p_values_df = rings.compute_timing_p_values(*make_price_spike_data(spark, days))
    assert dict(p_values_df.collect()) == pytest.approx(expected)


def test_mirror_accounts_with_coincidental_spike_mentions_are_not_flagged(spark):
    weekly = range(1, 97, 7)
    days = {"mirror_a": weekly, "mirror_b": weekly, "ring_a": [48], "ring_b": [50]}
    rings_df = rings.find_promotion_rings(*make_price_spike_data(spark, days)).select(
        "screen_name", "ring"
    )
    assert to_sorted_rows(rings_df) == [("ring_a", "ring_a"), ("ring_b", "ring_a")]


def test_synthetic_ring_is_detected_and_excluded_from_ranking(spark, tmp_path):
    def day(offset):
        return START_TIME + timedelta(days=offset)

    tickers = [f"T{n}" for n in range(20)]
    candles = [
        make_candle(t, day(d), 12.0 if d >= 10 else 10.0)
        for t in tickers
        for d in range(15)
    ]
    mentions_by_account = {
        "ring_a": (9, tickers[:6]),
        "ring_b": (8, tickers[:6]),
        "ring_c": (9, tickers[1:7]),
        "everywhere": (9, tickers),
        "bystander": (9, tickers[5:10]),
        "early_1": (1, tickers[:6]),
        "early_2": (1, tickers[:6]),
    }
    posts = [
        post(1, day(offset), symbols, account)
        for account, (offset, symbols) in mentions_by_account.items()
    ]
    data_dir = write_dataset(tmp_path, posts=posts, candles=candles)
    leaderboard_df = predictions.promotion_ring_detection(spark, data_dir)
    expected = [(f"ring_{member}", "ring_a", 3, None) for member in "abc"]
    ranks = {"everywhere": 1, "early_1": 2, "early_2": 2, "bystander": 4}
    expected += [(account, None, None, rank) for account, rank in ranks.items()]
    assert_same_rows(
        leaderboard_df.select("screen_name", "ring", "ring_size", "place"), expected
    )
