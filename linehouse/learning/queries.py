"""Train and apply each model on the tables in a data directory, saving it to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linehouse.learning import closing_price, integrity, next_move, shapes, win_chance
from linehouse.sources.inputs import read_input, read_snapshots
from linehouse.sources.tables import create_scratch_store


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for every holdout game."""
    reports = read_input(spark, data_dir, "game_results")
    return win_chance.train_and_score(
        read_snapshots(spark, data_dir),
        reports,
        create_scratch_store(spark, "win-chance"),
    )


def closing_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the closing price of every holdout line."""
    return closing_price.train_and_score(
        read_snapshots(spark, data_dir), create_scratch_store(spark, "closing-price")
    )


def price_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout quote is repriced at its next snapshot."""
    return next_move.train_and_score(
        read_snapshots(spark, data_dir), create_scratch_store(spark, "next-move")
    )


def line_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the lines into five movement patterns."""
    return shapes.cluster_lines(
        read_snapshots(spark, data_dir), create_scratch_store(spark, "shapes")
    )


def suspicious_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every game's line movement against the baseline for its sport and market."""
    return integrity.score_games(
        read_snapshots(spark, data_dir), create_scratch_store(spark, "integrity")
    )
