"""Quote coverage metrics: exact counts for dashboards and cheaper approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from linehouse.functions.prices import (
    blank_to_null,
    all_non_empty,
    finite_or_null,
    is_valid_price,
)
from linehouse.functions.times import snapshot_instant, utc_date, utc_month
from linehouse.operators.quotes import parse_valid_snapshot_times
from linehouse.plans.dimensions import calendar
from linehouse.schemas import QUOTE_SCHEMA, SERIES_KEYS
from linehouse.sources.tables import Table

DAILY_SKETCHES = Table(
    "daily_sketches",
    {
        "sport_key": "string",
        "snapshot_date": "date",
        "n_rows": "bigint",
        "games": "binary",
        "lines": "binary",
    },
)

# 2**14 registers use at most 16 KB and give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

_COLUMN_GROUPS = [
    [
        "game_id",
        "sport_key",
        "sport_title",
        "commence_time",
        "home_team",
        "away_team",
        "team",
    ],
    ["bookmaker_key", "bookmaker_title", "market_key", "odds"],
    ["snapshot_time"],
]

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_trend(snapshots: DataFrame) -> DataFrame:
    """Compute quote counts, game counts and the price range per calendar day, including days with no quotes."""
    odds = finite_or_null(col("odds"))
    daily_stats = (
        parse_valid_snapshot_times(snapshots)
        .groupBy(utc_date("snapshot_time").alias("date_day"))
        .agg(
            count("*").alias("n_quotes"),
            count_distinct("game_id").alias("n_games"),
            F.min(odds).alias("min_odds"),
            F.max(odds).alias("max_odds"),
        )
    )
    date_spine = calendar(snapshots.sparkSession).select("date_day")
    return date_spine.join(daily_stats, "date_day", "left").fillna(
        0, ["n_quotes", "n_games"]
    )


def build_coverage_cube(snapshots: DataFrame) -> DataFrame:
    """Count rows, priced rows and distinct games by sport, bookmaker and month, with all subtotals.

    Rows are pre-aggregated per game, so the cube's eightfold expansion applies to those counts, not the full table.
    """
    dimensions = ("sport_key", "bookmaker_key", "snapshot_month")
    return (
        snapshots.withColumns(
            {
                "snapshot_month": utc_month(snapshot_instant()),
                "game_id": blank_to_null("game_id"),
            }
        )
        .groupBy(*dimensions, "game_id")
        .agg(count("*").alias("n_rows"), count_if(is_valid_price()).alias("n_priced"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_priced").alias("n_priced"),
            count_distinct("game_id").alias("n_games"),
        )
        .select("total_level", *dimensions, "n_rows", "n_priced", "n_games")
    )


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Compute null, empty-string and approximate distinct counts and max length per quote column in one scan.

    Correlated columns are pre-aggregated in grouping sets, so each value's length and hash are
    computed roughly once instead of once per row.
    """
    value_counts = snapshots.groupingSets(_COLUMN_GROUPS, *QUOTE_SCHEMA).count()

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    n_rows = (count_rows_where(lit(True)) / len(_COLUMN_GROUPS)).cast("bigint")

    def profile_column(col_name: str) -> Column:
        is_string = QUOTE_SCHEMA[col_name] == "string"
        length = char_length(col_name) if is_string else lit(None).cast("int")
        return struct(
            lit(col_name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - count_rows_where(isnotnull(col_name))).alias("n_null"),
            when(lit(is_string), count_rows_where(length == 0)).alias("n_empty"),
            F.max(length).cast("bigint").alias("max_length"),
            hll_sketch_estimate(_build_hll_sketch(col_name)).alias("approx_distinct"),
        )

    return value_counts.agg(
        array(*map(profile_column, QUOTE_SCHEMA)).alias("profiles")
    ).select(inline("profiles"))


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of quoted games and lines per sport and day.

    Sketches are mergeable, so separate batches can be appended, even for the same day.
    """
    return (
        parse_valid_snapshot_times(
            snapshots.filter(all_non_empty("sport_key", *SERIES_KEYS))
        )
        .groupBy("sport_key", utc_date("snapshot_time").alias("snapshot_date"))
        .agg(
            count("*").alias("n_rows"),
            _build_hll_sketch("game_id").alias("games"),
            _build_hll_sketch(*SERIES_KEYS).alias("lines"),
        )
    )


def estimate_coverage_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct games and lines per sport and month. A null month marks the sport's all-time total."""
    sketches_with_month = sketches.withColumn(
        "snapshot_month", trunc("snapshot_date", "month")
    )
    return sketches_with_month.groupingSets(
        [["sport_key", "snapshot_month"], ["sport_key"]], "sport_key", "snapshot_month"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("games")).alias("approx_games"),
        hll_sketch_estimate(hll_union_agg("lines")).alias("approx_lines"),
    )


def estimate_price_quantiles(snapshots: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate price quantiles per bookmaker and market.

    Each quantile is an observed price with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = (
        snapshots.filter(is_valid_price())
        .groupBy("bookmaker_key", "market_key")
        .agg(
            count("*").alias("n_prices"),
            percentile_approx("odds", list(_QUANTILES.values()), accuracy).alias(
                "prices"
            ),
        )
    )
    return quantiles.withColumns(
        {name: col("prices")[i] for i, name in enumerate(_QUANTILES)}
    ).drop("prices")


def _build_hll_sketch(*col_names: str) -> Column:
    # Hash values first because the sketch does not support doubles or tuples and ignores empty strings.
    return hll_sketch_agg(
        when(isnotnull(col_names[0]), xxhash64(*col_names)), _HLL_LG_CONFIG_K
    )
