"""Reference SQL for the expected output of each streaming job after all rows have arrived."""

from linehouse.operators.sql import (
    APPEARANCES_CTE,
    FACT_COLUMNS,
    IS_BRONZE_KEY,
    NODES_CTE,
    QUOTE_COLUMNS,
    QUOTE_ID,
    QUOTES_CTE,
    SERIES_KEYS,
    SOURCE_CTE,
    snapshot_timestamp,
)

FLATTENED_DOCUMENTS = f"""WITH documents AS (SELECT * FROM bronze_objects WHERE {IS_BRONZE_KEY}), {NODES_CTE}
SELECT object_key, {QUOTE_COLUMNS} FROM flat"""

FACT_FROM_LAKE = f"""WITH documents AS (SELECT * FROM bronze_objects WHERE {IS_BRONZE_KEY}), {NODES_CTE},
landed AS (
    SELECT *, {QUOTE_ID} AS snapshot_id, {snapshot_timestamp("snapshot_time")} AS instant,
        date_trunc('month', last_modified) AS batch
    FROM flat JOIN (SELECT object_key, last_modified FROM documents) USING (object_key)),
batches AS (
    SELECT batch, greatest(TIMESTAMP '1970-01-01',
        max(max(instant)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM landed GROUP BY batch)
SELECT {FACT_COLUMNS} FROM landed JOIN batches USING (batch) WHERE instant > mark"""

STREAMED_FACT = f"""WITH {SOURCE_CTE},
batches AS (
    SELECT date_trunc('month', loaded_at) AS batch, greatest(TIMESTAMP '1970-01-01',
        max(max(instant)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM source GROUP BY batch)
SELECT {FACT_COLUMNS} FROM source JOIN batches ON batch = date_trunc('month', loaded_at) WHERE instant > mark"""

DISTINCT_QUOTES = f"SELECT DISTINCT {QUOTE_COLUMNS} FROM odds_snapshots"

LIVE_TEAMS = f"""WITH {SOURCE_CTE}, {APPEARANCES_CTE}
SELECT md5(team_name || '|' || sport_key) AS team_key, sport_key, team_name, min(instant) AS first_seen,
    max(instant) AS last_seen, count(*) AS n_appearances
FROM appearances WHERE instant IS NOT NULL AND sport_key <> '' AND team_name <> '' GROUP BY ALL"""

ODDS_BOARD = f"""WITH {QUOTES_CTE}
SELECT *, lag(snapshot_time) OVER w AS previous_time, lag(odds) OVER w AS previous_odds
FROM quotes WINDOW w AS (PARTITION BY {SERIES_KEYS} ORDER BY snapshot_time) QUALIFY lead(odds) OVER w IS NULL"""

MOVE_ALERTS = f"""WITH {SOURCE_CTE},
accepted AS (
    SELECT * FROM source WHERE named AND priced AND instant IS NOT NULL
    QUALIFY coalesce(instant > max(instant) OVER (PARTITION BY {SERIES_KEYS} ORDER BY loaded_at, instant, odds DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT {SERIES_KEYS}, instant AS snapshot_time, odds,
    lag(odds) OVER (PARTITION BY {SERIES_KEYS} ORDER BY instant) AS previous_odds,
    round(odds / previous_odds, 9) AS price_ratio, loaded_at AS alerted_at
FROM accepted QUALIFY price_ratio >= 1.1 OR price_ratio <= 0.9"""

WINDOW_ACTIVITY = f"""WITH {SOURCE_CTE},
counted AS (
    SELECT *, time_bucket(INTERVAL 3 HOUR, instant) - to_hours(unnest([0, 3])) AS window_start
    FROM source WHERE loaded_at <= instant + INTERVAL 24 HOUR)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, bookmaker_key, count(*) AS n_rows,
    count(*) FILTER (priced) AS n_priced, avg(1 / odds) FILTER (priced) AS mean_probability
FROM counted GROUP BY ALL"""

QUOTING_SESSIONS = f"""WITH {SOURCE_CTE},
paused AS (
    SELECT *, instant > lag(instant) OVER (PARTITION BY game_id, bookmaker_key ORDER BY instant) + INTERVAL 8 HOUR
        AS opens
    FROM source WHERE game_id <> '' AND bookmaker_key <> '' AND instant IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY game_id, bookmaker_key ORDER BY instant) AS session
    FROM paused)
SELECT game_id, bookmaker_key, min(instant) AS session_start, max(instant) AS session_end, count(*) AS n_rows
FROM numbered GROUP BY game_id, bookmaker_key, session"""

SETTLEMENTS = f"""WITH {SOURCE_CTE}
SELECT report_id, game_id, bookmaker_key, side, instant AS snapshot_time, odds,
    CASE side WHEN 'home' THEN home_score > away_score WHEN 'away' THEN away_score > home_score
        ELSE home_score = away_score END AS won
FROM source JOIN game_results USING (game_id)
WHERE market_key = 'h2h' AND priced AND side IS NOT NULL AND game_status = 'final'
    AND home_score IS NOT NULL AND away_score IS NOT NULL AND reported_at BETWEEN instant
        AND instant + INTERVAL 48 HOUR"""
