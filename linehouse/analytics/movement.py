"""Line movement analytics: changes in each bookmaker's price for an outcome over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from linehouse.functions.prices import implied_probability, price_ratio
from linehouse.functions.times import (
    SECONDS_PER_HOUR,
    epoch_period_index,
    seconds_between,
    utc_date,
)
from linehouse.operators.joins import measured
from linehouse.operators.quotes import (
    clean_quotes,
    get_game_start_times,
    filter_priced_rows,
)
from linehouse.operators.ranking import top_n_per_key
from linehouse.operators.sequences import collapse_runs, with_neighbours
from linehouse.schemas import OUTCOME_KEYS, SERIES_KEYS


def with_previous_odds(snapshots: DataFrame) -> DataFrame:
    """Return cleaned quotes with ``previous_odds`` from the preceding quote in each series."""
    quotes = clean_quotes(snapshots, sliced=True)
    return with_neighbours(
        quotes, SERIES_KEYS, "snapshot_time", previous={"previous_odds": "odds"}
    )


def line_movement(snapshots: DataFrame) -> DataFrame:
    """Return cleaned quotes with the odds change since the previous quote and since the series opened."""
    quotes = with_neighbours(
        clean_quotes(snapshots, sliced=True),
        SERIES_KEYS,
        "snapshot_time",
        previous={"previous_odds": "odds", "previous_time": "snapshot_time"},
        first={"opening_odds": "odds"},
    )
    return quotes.select(
        *SERIES_KEYS,
        "snapshot_time",
        "odds",
        "previous_odds",
        (col("odds") - col("previous_odds")).alias("odds_change"),
        seconds_between("previous_time", "snapshot_time").alias(
            "seconds_since_previous"
        ),
        "opening_odds",
        (col("odds") - col("opening_odds")).alias("change_since_open"),
    )


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Return the quotes ``added``, ``removed`` or ``changed`` since their game's previous snapshot.

    Each row is emitted as the new price at its own snapshot time and as the old price at the game's next one,
    so a single aggregation both deduplicates and aligns consecutive snapshots. Rows are repartitioned by game
    and snapshot time, which compresses shuffle data far better than partitioning by series.
    """
    priced_rows = filter_priced_rows(snapshots)
    snapshot_times = priced_rows.select("game_id", "snapshot_time").distinct()
    timeline = with_neighbours(
        snapshot_times,
        ["game_id"],
        "snapshot_time",
        following={"next_time": "snapshot_time"},
    )
    is_old = col("role") == 1
    old_odds = col("old_odds")
    new_odds = col("new_odds")
    aligned_quotes = (
        priced_rows.join(timeline.hint("merge"), ["game_id", "snapshot_time"])
        .select(
            *SERIES_KEYS,
            "odds",
            posexplode(array("snapshot_time", "next_time")).alias(
                "role", "snapshot_time"
            ),
        )
        .filter(isnotnull("snapshot_time"))
        .repartition("game_id", "snapshot_time")
        .groupBy(*SERIES_KEYS, "snapshot_time")
        .agg(
            F.max(when(is_old, col("odds"))).alias("old_odds"),
            F.max(when(~is_old, col("odds"))).alias("new_odds"),
        )
    )
    change_type = (
        when(old_odds.isNull(), "added")
        .when(new_odds.isNull(), "removed")
        .otherwise("changed")
    )
    return aligned_quotes.filter(~old_odds.eqNullSafe(new_odds)).select(
        *SERIES_KEYS,
        "snapshot_time",
        change_type.alias("change_type"),
        old_odds,
        new_odds,
    )


def get_opening_and_closing_prices(snapshots: DataFrame) -> DataFrame:
    """Return each series' opening price, its prices 24 and 6 hours before the game, and its last pre-game price."""
    snapshot_time = col("snapshot_time")

    def get_odds_before_start(hours: int) -> Column:
        return max_by(
            "odds",
            when(
                seconds_between(snapshot_time, "start_time")
                >= hours * SECONDS_PER_HOUR,
                snapshot_time,
            ),
        )

    return (
        with_previous_odds(snapshots)
        .join(measured(get_game_start_times(snapshots)), "game_id")
        .filter(snapshot_time < col("start_time"))
        .groupBy(*SERIES_KEYS, "start_time")
        .agg(
            F.min(snapshot_time).alias("opening_time"),
            min_by("odds", snapshot_time).alias("opening_odds"),
            get_odds_before_start(24).alias("odds_24h"),
            get_odds_before_start(6).alias("odds_6h"),
            F.max(snapshot_time).alias("closing_time"),
            max_by("odds", snapshot_time).alias("closing_odds"),
            count("*").alias("n_quotes"),
            count_if(col("odds") != col("previous_odds")).alias("n_moves"),
        )
    )


def price_spells(snapshots: DataFrame) -> DataFrame:
    """Collapse each series into validity intervals of constant price."""
    quotes = clean_quotes(snapshots, sliced=True)
    intervals = collapse_runs(
        quotes, SERIES_KEYS, "snapshot_time", ["odds"], counts={"n_quotes": lit(True)}
    )
    return intervals.select(
        *SERIES_KEYS, "valid_from", "valid_to", "last_seen", "odds", "n_quotes"
    )


def build_daily_candles(snapshots: DataFrame) -> DataFrame:
    """Compute open, high, low, close (OHLC) and time-weighted prices per series and UTC day."""
    group_keys = [*SERIES_KEYS, "snapshot_date"]
    next_time = lead("snapshot_time").over(
        Window.partitionBy(*group_keys).orderBy("snapshot_time")
    )
    duration_seconds = seconds_between("snapshot_time", next_time)
    return (
        clean_quotes(snapshots)
        .withColumn("snapshot_date", utc_date("snapshot_time"))
        .withColumn("held", duration_seconds)
        .groupBy(*group_keys)
        .agg(
            min_by("odds", "snapshot_time").alias("open_odds"),
            F.max("odds").alias("high_odds"),
            F.min("odds").alias("low_odds"),
            max_by("odds", "snapshot_time").alias("close_odds"),
            coalesce(
                F.sum(col("odds") * col("held")) / F.sum("held"), F.max("odds")
            ).alias("time_weighted_odds"),
            count("*").alias("n_quotes"),
        )
    )


def resample_hourly(snapshots: DataFrame, max_age_hours: int = 6) -> DataFrame:
    """Forward-fill prices onto an hourly grid between each series' first and last quote.

    A price expires once it is ``max_age_hours`` old. Only the latest quote as of each hour is needed, so
    each series is reduced to one row per hour before windowing, and each row explodes into only the hours it covers.
    """
    hourly_quotes = (
        filter_priced_rows(snapshots)
        .withColumn("second", unix_seconds("snapshot_time"))
        .groupBy(*SERIES_KEYS, ceil(col("second") / SECONDS_PER_HOUR).alias("hour"))
        .agg(F.max(struct("second", "odds")).alias("quote"))
    )
    hour = col("hour")
    quote_seconds = col("quote.second")
    next_hour = lead(hour).over(Window.partitionBy(*SERIES_KEYS).orderBy(hour))
    last_hour = least(
        coalesce(next_hour - 1, floor(quote_seconds / SECONDS_PER_HOUR)),
        hour + max_age_hours - 1,
    )
    grid_seconds = col("grid_hour") * SECONDS_PER_HOUR
    return (
        hourly_quotes.withColumn("last_hour", last_hour)
        .filter(col("last_hour") >= hour)
        .withColumn("grid_hour", explode(sequence(hour, "last_hour")))
        .withColumns(
            {
                "grid_time": timestamp_seconds(grid_seconds),
                "age_seconds": grid_seconds - quote_seconds,
            }
        )
        .select(*SERIES_KEYS, "grid_time", "quote.odds", "age_seconds")
    )


def top_movers(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` series per sport and day by absolute open-to-close change in implied probability.

    Finding the first and last price requires a sort, so rows are repartitioned first to avoid buffering them
    in the scan stage.
    """
    partition_keys = ["sport_key", "snapshot_date"]
    changes = (
        filter_priced_rows(snapshots, ["sport_key", *SERIES_KEYS])
        .withColumn("snapshot_date", utc_date("snapshot_time"))
        .repartition("snapshot_date", "game_id", "bookmaker_key")
        .groupBy(*partition_keys, *SERIES_KEYS)
        .agg(
            min_by("odds", struct("snapshot_time", -col("odds"))).alias("first_odds"),
            max_by("odds", struct("snapshot_time", "odds")).alias("last_odds"),
        )
        .withColumn(
            "probability_change",
            F.round(
                implied_probability("last_odds") - implied_probability("first_odds"), 9
            ),
        )
        .filter(col("probability_change") != 0)
    )
    ranked = top_n_per_key(
        changes,
        partition_keys,
        [F.abs("probability_change").desc(), *SERIES_KEYS],
        n,
        "mover_rank",
    )
    return ranked.select(
        *partition_keys,
        "mover_rank",
        *SERIES_KEYS,
        "first_odds",
        "last_odds",
        "probability_change",
    )


def steam_moves(
    snapshots: DataFrame,
    max_ratio: float = 0.95,
    hours: int = 3,
    min_bookmakers: int = 3,
) -> DataFrame:
    """Detect steam moves: times when at least ``min_bookmakers`` have cut an outcome's price in the last ``hours``.

    A sliding window frame would be re-aggregated for every row. Instead, time is split into buckets of the
    window length. Each window is then a prefix of one bucket plus a suffix of the previous bucket, and both
    are running aggregates.
    """
    window_seconds = hours * SECONDS_PER_HOUR
    price_cuts = (
        with_previous_odds(snapshots)
        .withColumn("ratio", price_ratio(col("odds"), col("previous_odds")))
        .filter(col("ratio") <= max_ratio)
        .withColumn("carried", explode(array(lit(False), lit(True))))
        .withColumns(
            {
                "block": epoch_period_index("snapshot_time", window_seconds)
                + col("carried").cast("int"),
                "offset": pmod(unix_seconds("snapshot_time"), lit(window_seconds)),
            }
        )
    )
    bucket_window = Window.partitionBy(*OUTCOME_KEYS, "block")

    def build_partial_aggs(agg_func, col_name: str) -> tuple[Column, Column]:
        prefix_agg = agg_func(when(~col("carried"), col(col_name))).over(
            bucket_window.orderBy("offset")
        )
        suffix_agg = agg_func(when(col("carried"), col(col_name))).over(
            bucket_window.orderBy(desc("offset"))
        )
        return prefix_agg, suffix_agg

    measures = {
        "n_bookmakers": array_size(
            array_union(*build_partial_aggs(collect_set, "bookmaker_key"))
        ).cast("bigint"),
        "n_cuts": sum(build_partial_aggs(count, "ratio")),
        "first_cut_time": least(*build_partial_aggs(F.min, "snapshot_time")),
        "deepest_ratio": least(*build_partial_aggs(F.min, "ratio")),
    }
    steam_events = price_cuts.withColumns(measures).filter(
        ~col("carried") & (col("n_bookmakers") >= min_bookmakers)
    )
    return steam_events.select(*OUTCOME_KEYS, "snapshot_time", *measures).distinct()
