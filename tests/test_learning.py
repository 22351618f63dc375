"""Tests that evaluate the models on holdout data and check for data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from linehouse.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    snapshot_instant,
)
from linehouse.learning import closing_price, integrity, next_move, shapes, win_chance
from linehouse.learning.linear import (
    HOLDOUT_START,
    METRICS,
    WEIGHTS,
    fit,
    load_model_values,
)
from linehouse.operators.quotes import get_game_start_times
from linehouse.operators.sql import QUOTES_CTE
from linehouse.schemas import SERIES_KEYS
from linehouse.sources.inputs import read_input, read_snapshots
from tests.building import collect_multiset, quotes, utc
from tests.comparing import assert_matches_sql

SERIES_SQL = ", ".join(SERIES_KEYS)


@pytest.fixture(scope="module")
def snapshots(spark, sample_tables):
    return read_snapshots(spark, sample_tables)


def to_indexed_pandas(df, *keys) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(keys)).sort_index()


def perturb_late_prices(snapshots, seconds_before_start: int):
    """Overwrite the odds of holdout games after a cutoff of `seconds_before_start` before the game starts."""
    is_late = seconds_between(snapshot_instant(), "start_time") < seconds_before_start
    odds = when((col("start_time") >= HOLDOUT_START) & is_late, 7.0).otherwise(
        col("odds")
    )
    return (
        snapshots.join(get_game_start_times(snapshots), "game_id", "left")
        .withColumn("odds", odds)
        .drop("start_time")
    )


def test_win_probability_beats_baseline_without_leakage(
    spark, sample_tables, snapshots, store
):
    reports_df = read_input(spark, sample_tables, "game_results")
    predictions = to_indexed_pandas(
        win_chance.train_and_score(snapshots, reports_df, store), "game_id"
    ).home_win_probability
    metrics = load_model_values(store, METRICS)
    assert (
        predictions.between(0, 1, "neither").all()
        and metrics["log_loss"] < 0.97 * metrics["baseline_log_loss"]
    )

    probability_col = win_chance.home_win_probability(load_model_values(store, WEIGHTS))
    rescored = to_indexed_pandas(
        win_chance.build_game_features(snapshots).withColumn("chance", probability_col),
        "game_id",
    ).loc[predictions.index]
    np.testing.assert_allclose(rescored.chance, predictions)
    assert (
        np.corrcoef(1 / (1 + np.exp(-rescored.market_logit)), predictions)[0, 1] > 0.7
    )

    train_reports_df = reports_df.where(~col("game_id").isin(*predictions.index))
    perturbed_result_df = win_chance.train_and_score(
        perturb_late_prices(snapshots, 1), train_reports_df, store
    )
    np.testing.assert_allclose(
        to_indexed_pandas(perturbed_result_df, "game_id").home_win_probability,
        predictions,
    )


def test_closing_forecasts_track_closing_prices_without_leakage(
    sample_tables, snapshots, store
):
    result_df = closing_price.train_and_score(snapshots, store)
    expected_sql = f"""WITH {QUOTES_CTE}
        SELECT {SERIES_SQL},
            arg_max(odds, snapshot_time) FILTER (snapshot_time <= start_time - INTERVAL 6 HOUR) AS known_odds,
            arg_max(odds, snapshot_time) AS closing_odds
        FROM quotes JOIN starts USING (game_id) WHERE start_time >= '2026-03-01' AND snapshot_time < start_time
        GROUP BY ALL HAVING known_odds IS NOT NULL"""
    assert_matches_sql(result_df.drop("forecast_odds"), expected_sql, sample_tables)
    predictions = to_indexed_pandas(result_df, *SERIES_KEYS)
    assert (predictions.forecast_odds > 1).all()
    assert (
        np.corrcoef(1 / predictions.forecast_odds, 1 / predictions.closing_odds)[0, 1]
        > 0.95
    )
    mse = ((1 / predictions.forecast_odds - 1 / predictions.closing_odds) ** 2).mean()
    assert load_model_values(store, METRICS)["mean_squared_error"] == pytest.approx(mse)

    perturbed_result_df = closing_price.train_and_score(
        perturb_late_prices(snapshots, 6 * SECONDS_PER_HOUR), store
    )
    np.testing.assert_allclose(
        to_indexed_pandas(perturbed_result_df, *SERIES_KEYS).forecast_odds,
        predictions.forecast_odds,
    )


def test_closing_forecasts_learn_that_pricing_errors_revert(spark, store):
    rows = [
        {
            "game_id": f"{month}-{game}",
            "bookmaker_key": bookmaker,
            "commence_time": f"2026-{month}-10T19:00:00Z",
            "snapshot_time": f"2026{month}10T{hour}0000Z",
            "odds": 20.0 if (bookmaker, hour) == ("a", 12) else 2.0,
        }
        for month in ("02", "03")
        for game in range(10)
        for bookmaker in "abc"
        for hour in (10, 12, 18)
    ]
    closing_price.train_and_score(quotes(spark, *rows), store)
    metrics = load_model_values(store, METRICS)
    assert metrics["mean_squared_error"] < 0.05 * metrics["baseline_mean_squared_error"]


def test_move_probability_ranks_price_moves_higher_without_leakage(
    sample_tables, snapshots, store
):
    result_df = next_move.train_and_score(snapshots, store)
    expected_sql = f"""WITH {QUOTES_CTE}
        SELECT * EXCLUDE (odds), lead(odds) OVER (PARTITION BY {SERIES_SQL} ORDER BY snapshot_time) <> odds AS moved
        FROM quotes WHERE snapshot_time >= '2026-03-01'"""
    assert_matches_sql(result_df.drop("move_probability"), expected_sql, sample_tables)
    predictions = to_indexed_pandas(result_df, *SERIES_KEYS, "snapshot_time")
    labelled = predictions.dropna().astype({"moved": bool})
    n_moved = labelled.moved.sum()
    roc_auc = (
        labelled.move_probability.rank()[labelled.moved].mean() - (n_moved + 1) / 2
    ) / (len(labelled) - n_moved)
    assert roc_auc > 0.6 and load_model_values(store, METRICS)[
        "area_under_curve"
    ] == pytest.approx(roc_auc, abs=1e-3)

    truncated_result_df = next_move.train_and_score(
        snapshots.where(snapshot_instant() < utc("2026-03-10")), store
    )
    truncated_predictions = to_indexed_pandas(
        truncated_result_df, *SERIES_KEYS, "snapshot_time"
    ).move_probability
    np.testing.assert_allclose(
        truncated_predictions,
        predictions.move_probability.loc[truncated_predictions.index],
    )


def test_shape_clusters_are_compact_and_deterministic(
    sample_tables, snapshots, store, settings
):
    result_df = shapes.cluster_lines(snapshots, store)
    expected_sql = f"""WITH {QUOTES_CTE}
        SELECT {SERIES_SQL}, 1 / arg_max(odds, snapshot_time) - 1 / arg_min(odds, snapshot_time) AS drift,
            1 / min(odds) - 1 / max(odds) AS swing, max(abs(1 / odds - 1 / previous_odds)) AS largest_step
        FROM steps GROUP BY ALL HAVING count(*) >= 3"""
    assert_matches_sql(result_df.drop("cluster_id"), expected_sql, sample_tables)
    lines = to_indexed_pandas(result_df, *SERIES_KEYS)
    features = lines[list(shapes.FEATURES)]
    inertia = (
        ((features - features.groupby(lines.cluster_id).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert inertia < 0.35 * ((features - features.mean()) ** 2).sum().sum()
    cluster_sizes = dict(
        list(collect_multiset(store.read(shapes.CLUSTERS), "cluster_id", "n_series"))
    )
    assert cluster_sizes == lines.cluster_id.value_counts().to_dict() and set(
        cluster_sizes
    ) == set(range(5))

    settings({"spark.sql.shuffle.partitions": "5"})
    assert to_indexed_pandas(
        shapes.cluster_lines(snapshots.repartition(7), store), *SERIES_KEYS
    ).cluster_id.equals(lines.cluster_id)


def test_single_series_forms_one_cluster(spark, store):
    series_df = quotes(
        spark,
        *(
            {"snapshot_time": f"2026010{day}T000000Z", "odds": 1.5 + day}
            for day in (1, 2, 3)
        ),
    )
    assert collect_multiset(shapes.cluster_lines(series_df, store), "cluster_id") == {
        0: 1
    }


def test_outlier_does_not_collapse_nearby_clusters(spark, store):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.uniform(0, 0.002, (5, 3)), 400, axis=0) + rng.normal(
        0, 2e-5, (2000, 3)
    )
    features_df = spark.createDataFrame(
        pd.DataFrame([*points, [0.9, 0.9, 0.9]], columns=list(shapes.FEATURES))
    )
    inliers = (
        shapes.cluster_shapes(features_df, store)
        .where("swing < 0.5")
        .toArrow()
        .to_pandas()
        .set_index("cluster_id")
    )
    inertia = (
        ((inliers - inliers.groupby("cluster_id").transform("mean")) ** 2).sum().sum()
    )
    assert (
        inliers.index.nunique() == 4
        and inertia < 0.35 * ((inliers - inliers.mean()) ** 2).sum().sum()
    )


def test_flags_market_wide_price_drop_but_not_single_bookmaker_error(spark, store):
    closing_odds = {
        (str(game), bookmaker): 2 + (game - 15) / 100
        for game in range(30)
        for bookmaker in "abc"
    }
    closing_odds.update({("plunge", bookmaker): 1.2 for bookmaker in "abc"})
    closing_odds.update({("slip", "a"): 20.0, ("slip", "b"): 2.0, ("slip", "c"): 2.02})
    rows = [
        {
            "game_id": game,
            "bookmaker_key": bookmaker,
            "odds": odds,
            "snapshot_time": time,
        }
        for (game, bookmaker), last_odds in closing_odds.items()
        for time, odds in (("20260110T120000Z", 2.0), ("20260111T120000Z", last_odds))
    ]
    rows += [{"game_id": "quoted once"}, {"game_id": "undated", "commence_time": "TBD"}]
    scores_df = integrity.score_games(quotes(spark, *rows), store)
    unscored = collect_multiset(
        scores_df.where("score IS NULL"), "game_id", "unscored_reason"
    )
    assert unscored == {
        ("quoted once", "no_repeated_quote"): 1,
        ("undated", "no_start_time"): 1,
    }
    assert scores_df.count() == 34 and collect_multiset(
        scores_df.where("needs_review"), "game_id"
    ) == {"plunge": 1}


@pytest.mark.parametrize("n_rows", [0, 5])
def test_fit_returns_no_weights_for_constant_label(spark, n_rows):
    assert fit(spark.range(n_rows), ["id"], lit(1), "binomial", penalty=1.0) == {}
