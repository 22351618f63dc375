"""Reference SQL queries that define each batch job's expected output from the input tables."""

from linehouse.operators.sql import (
    APPEARANCES_CTE,
    FACT_COLUMNS,
    IS_BRONZE_KEY,
    IS_SILVER_KEY,
    MODELS_CTE,
    NODES_CTE,
    QUOTE_COLUMNS,
    QUOTE_ID,
    SERIES_KEYS,
    SOURCE_CTE,
    iso_timestamp,
    key_date,
    snapshot_timestamp,
)

_LANDING_KEY = (
    "'bronze/odds/' || sport || strftime(fetched_at, '/%Y-%m-%d/%Y%m%dT%H%M%SZ.json')"
)
SILVER_KEY = "'silver' || object_key[7:-6] || '.parquet'"
_FILE_SNAPSHOT = "string_split(object_key, '/')[-1][:-6]"

_LANDED_CTE = f"""documents AS (
    SELECT *, count(*) OVER (PARTITION BY object_key) - 1 AS n_replaced
    FROM (SELECT *, {_LANDING_KEY} AS object_key FROM feed_responses WHERE http_status < 400 AND json_valid(body))
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, request_id DESC) = 1)"""

# A run's high-water mark is the latest snapshot time across all earlier months, since the latest row is always loaded.
_MONTHLY_RUNS_CTE = f"""{SOURCE_CTE},
runs AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS run_month,
        CASE WHEN row_number() OVER (ORDER BY run_month) > 1 THEN coalesce(
            max(max(instant)) OVER (ORDER BY run_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            TIMESTAMP '1970-01-01') END AS mark_before
    FROM source GROUP BY run_month),
offered AS (
    SELECT *, coalesce(mark_before IS NULL OR instant > mark_before, false) AS loaded
    FROM source JOIN runs ON run_month = date_trunc('month', loaded_at))"""

_FRANCHISE_STATES_CTE = """states AS (
    SELECT * FROM team_records
    QUALIFY row_number() OVER (PARTITION BY franchise_id, observed_at ORDER BY record_id DESC) = 1)"""

LANDED_RESPONSES = f"""WITH {_LANDED_CTE}
SELECT object_key, request_id, sport, coalesce(regions, 'us') AS regions, coalesce(markets, 'h2h') AS markets,
    CAST(CASE json_type(body) WHEN 'ARRAY' THEN json_array_length(body) WHEN 'OBJECT' THEN 1 ELSE 0 END AS BIGINT)
        AS n_games,
    n_replaced
FROM documents"""

FLAT_PAYLOADS = """
SELECT payload_id, game.id AS game_id, game.sport_key AS sport_key, game.sport_title AS sport_title,
    game.commence_time AS commence_time, game.home_team AS home_team, game.away_team AS away_team,
    bookmaker.key AS bookmaker_key, bookmaker.title AS bookmaker_title, market.key AS market_key,
    outcome.name AS team, outcome.price AS odds, strftime(fetched_at, '%Y%m%dT%H%M%SZ') AS snapshot_time
FROM (SELECT *, unnest(market.outcomes) AS outcome
    FROM (SELECT *, unnest(bookmaker.markets) AS market
        FROM (SELECT *, unnest(game.bookmakers) AS bookmaker
            FROM (SELECT payload_id, fetched_at, unnest(games) AS game FROM feed_payloads))))
WHERE outcome IS NOT NULL"""

PENDING_QUOTES = f"""WITH documents AS (
    SELECT * FROM bronze_objects
    WHERE {IS_BRONZE_KEY} AND starts_with(object_key, 'bronze/odds/basketball_nba/')
        AND {SILVER_KEY} NOT IN (SELECT object_key FROM silver_objects)), {NODES_CTE}
SELECT {QUOTE_COLUMNS} FROM flat"""

DOCUMENT_SUMMARY = f"""WITH documents AS (SELECT * FROM bronze_objects WHERE {IS_BRONZE_KEY}), {NODES_CTE}
SELECT object_key AS bronze_key, {SILVER_KEY} AS silver_key, {_FILE_SNAPSHOT} AS snapshot_time,
    CAST(date_trunc('month', last_modified) AS DATE) AS run_month,
    CASE WHEN json_valid(body) THEN 'done' ELSE 'quarantined' END AS state, coalesce(n, 0) AS n_rows
FROM documents LEFT JOIN (SELECT object_key, count(*) AS n FROM flat GROUP BY ALL) USING (object_key)"""

REPLAYED_QUOTES = f"""WITH documents AS (SELECT * FROM bronze_objects WHERE {IS_BRONZE_KEY}), {NODES_CTE}
SELECT {QUOTE_COLUMNS}, split_part(object_key, '/', 3) AS sport, {key_date("object_key")} AS snapshot_date
FROM flat WHERE snapshot_date BETWEEN DATE '2025-12-15' AND DATE '2026-02-15'"""

LINE_POINTS = f"""WITH documents AS (SELECT * FROM bronze_objects WHERE {IS_BRONZE_KEY}), {NODES_CTE}
SELECT object_key, {SERIES_KEYS}, odds, point, {iso_timestamp("update_text")} AS last_update FROM flat"""

CONFORMED_QUOTES = f"""WITH {SOURCE_CTE},
typed AS (
    SELECT game_id, nullif(sport_key, '') AS sport_key, nullif(sport_title, '') AS sport_title,
        start_instant AS commence_time, nullif(home_team, '') AS home_team, nullif(away_team, '') AS away_team,
        bookmaker_key, nullif(bookmaker_title, '') AS bookmaker_title, market_key, team,
        CASE WHEN isfinite(odds) THEN odds END AS odds, instant AS snapshot_time
    FROM source WHERE named AND instant IS NOT NULL)
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS}, snapshot_time
    ORDER BY odds DESC NULLS LAST, sport_key, sport_title, commence_time, home_team, away_team, bookmaker_title) = 1"""

QUOTES_BY_DAY = f"WITH {SOURCE_CTE} SELECT {QUOTE_COLUMNS}, CAST(instant AS DATE) AS snapshot_date FROM source"

SOURCE_COUNTS = f"""WITH {SOURCE_CTE}
SELECT sport_key, CAST(instant AS DATE) AS snapshot_date, count(*) AS n_rows, count(odds) AS n_priced,
    count(DISTINCT game_id) AS n_games, count(DISTINCT snapshot_time) AS n_snapshots
FROM source GROUP BY ALL"""

INVENTORY = f"""WITH objects AS (
    SELECT 'bronze' AS layer, object_key, last_modified, strlen(body) AS size_bytes
    FROM bronze_objects WHERE {IS_BRONZE_KEY}
    UNION ALL SELECT 'silver', object_key, last_modified, size_bytes FROM silver_objects WHERE {IS_SILVER_KEY})
SELECT layer, split_part(object_key, '/', 3) AS sport, {key_date("object_key")} AS snapshot_date,
    count(*) AS n_objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, min(object_key) AS first_key,
    max(object_key) AS last_key, max(last_modified) AS newest_modified
FROM objects GROUP BY ALL"""

BACKLOG = f"""
SELECT object_key AS bronze_key, {SILVER_KEY} AS silver_key, split_part(object_key, '/', 3) AS sport,
    {_FILE_SNAPSHOT} AS snapshot_time, row_number() OVER (ORDER BY object_key) AS backlog_position,
    row_number() OVER (PARTITION BY sport ORDER BY object_key) AS sport_position
FROM bronze_objects WHERE {IS_BRONZE_KEY} AND silver_key NOT IN (SELECT object_key FROM silver_objects)"""

RECONCILIATION = f"""WITH raw AS (
    SELECT {SILVER_KEY} AS silver_key, object_key AS bronze_key, last_modified AS bronze_modified
    FROM bronze_objects WHERE {IS_BRONZE_KEY}),
flattened AS (SELECT object_key AS silver_key, last_modified AS silver_modified
FROM silver_objects WHERE {IS_SILVER_KEY})
SELECT silver_key, bronze_key,
    CASE WHEN silver_modified IS NULL THEN 'pending' WHEN bronze_key IS NULL THEN 'orphan'
        WHEN bronze_modified > silver_modified THEN 'stale' ELSE 'done' END AS state,
    bronze_modified, silver_modified
FROM raw FULL JOIN flattened USING (silver_key)"""

FACT_FROM_FEED = f"""WITH {_LANDED_CTE}, {NODES_CTE}
SELECT {FACT_COLUMNS}
FROM (SELECT *, {QUOTE_ID} AS snapshot_id, {snapshot_timestamp("snapshot_time")} AS instant FROM flat)"""

MODEL_SIZES = f"""WITH {MODELS_CTE}
SELECT 'stg_odds_snapshots' AS model, 'view' AS materialized, count(*) AS n_rows, count(DISTINCT snapshot_id) AS n_keys
FROM source
UNION ALL SELECT 'fct_odds_snapshots', 'incremental', count(*), count(DISTINCT snapshot_id) FROM source
UNION ALL SELECT 'dim_teams', 'table', count(*), count(DISTINCT team_key) FROM dim_teams
UNION ALL SELECT 'dim_bookmakers', 'table', count(*), count(DISTINCT bookmaker_key) FROM dim_bookmakers
UNION ALL SELECT 'dim_date', 'table', count(*), count(DISTINCT date_day) FROM dim_date"""

STAGING = (
    f"SELECT {QUOTE_COLUMNS}, {QUOTE_ID} AS stg_odds_snapshot_id FROM odds_snapshots"
)

TEAMS = f"WITH {MODELS_CTE} SELECT * FROM dim_teams"

BOOKMAKERS = f"WITH {MODELS_CTE} SELECT * FROM dim_bookmakers"

GAMES = f"""WITH {SOURCE_CTE}
SELECT game_id,
    last(sport_key ORDER BY instant, sport_key) FILTER (sport_key <> '') AS sport_key,
    last(home_team ORDER BY instant, home_team) FILTER (home_team <> '') AS home_team,
    last(away_team ORDER BY instant, away_team) FILTER (away_team <> '') AS away_team,
    last(start_instant ORDER BY instant, start_instant) FILTER (start_instant IS NOT NULL) AS commence_time,
    min(instant) AS first_seen, max(instant) AS last_seen, count(DISTINCT instant) AS n_snapshots,
    count(DISTINCT nullif(bookmaker_key, '')) AS n_bookmakers, count(DISTINCT start_instant) AS n_start_times
FROM source WHERE game_id <> '' AND instant IS NOT NULL GROUP BY game_id"""

TEAM_HISTORY = f"""WITH {SOURCE_CTE}, {APPEARANCES_CTE},
titles AS (
    SELECT sport_key, team_name, instant, max(sport_title) AS sport_title
    FROM appearances WHERE sport_key <> '' AND team_name <> '' AND instant IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT * FROM titles WINDOW w AS (PARTITION BY sport_key, team_name ORDER BY instant)
    QUALIFY row_number() OVER w = 1 OR sport_title IS DISTINCT FROM lag(sport_title) OVER w)
SELECT md5(team_name || '|' || sport_key) AS team_key, sport_key, team_name, row_number() OVER v AS version_number,
    sport_title, instant AS valid_from, lead(instant) OVER v AS valid_to, lead(instant) OVER v IS NULL AS is_current
FROM changes WINDOW v AS (PARTITION BY sport_key, team_name ORDER BY instant)"""

FRANCHISE_HISTORY = f"""WITH {_FRANCHISE_STATES_CTE},
changes AS (
    SELECT * FROM states
    QUALIFY [sport_key, team_name, city, venue]
        IS DISTINCT FROM lag([sport_key, team_name, city, venue]) OVER (PARTITION BY franchise_id ORDER BY observed_at))
SELECT franchise_id, row_number() OVER w AS version_number, sport_key, team_name, city, venue,
    observed_at AS valid_from, lead(observed_at) OVER w AS valid_to, lead(observed_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY franchise_id ORDER BY observed_at)"""

BOOKMAKER_STATUS = f"""WITH {SOURCE_CTE}
SELECT bookmaker_key,
    last(bookmaker_title ORDER BY instant, bookmaker_title) FILTER (bookmaker_title <> '') AS bookmaker_title,
    min(instant) AS first_seen, max(instant) AS last_seen,
    max(instant) >= max(max(instant)) OVER () - INTERVAL 336 HOUR AS is_active
FROM source WHERE bookmaker_key <> '' AND instant IS NOT NULL GROUP BY bookmaker_key"""

FULL_FACT = f"WITH {SOURCE_CTE} SELECT {FACT_COLUMNS} FROM source"

INCREMENTAL_FACT = (
    f"WITH {_MONTHLY_RUNS_CTE} SELECT {FACT_COLUMNS} FROM offered WHERE loaded"
)

FACT_WITH_LOOKBACK = f"""WITH {_MONTHLY_RUNS_CTE}
SELECT {FACT_COLUMNS} FROM offered WHERE mark_before IS NULL OR instant > mark_before - INTERVAL 7 DAY
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY snapshot_id, instant)"""

FACT_RUN_LOG = f"""WITH {_MONTHLY_RUNS_CTE}
SELECT run_month, mark_before, count(*) AS n_arrived, count(*) FILTER (loaded) AS n_loaded,
    count(*) FILTER (NOT loaded) AS n_skipped, CAST(sum(n_loaded) OVER (ORDER BY run_month) AS BIGINT) AS n_fact_rows
FROM offered GROUP BY run_month, mark_before"""

RECOVERED_ROWS = f"""WITH {_MONTHLY_RUNS_CTE}
SELECT CAST(instant AS DATE) AS snapshot_date, count(*) FILTER (loaded) AS n_before, count(*) AS n_after,
    count(*) FILTER (NOT loaded) AS n_recovered
FROM offered GROUP BY ALL"""

LATEST_DELIVERIES = f"""WITH {SOURCE_CTE}
SELECT {FACT_COLUMNS} FROM source WHERE instant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_id
    ORDER BY loaded_at DESC, odds DESC NULLS LAST, game_id, home_team, away_team, bookmaker_key, team,
        commence_time) = 1"""

CORRECTED_FACT = f"""WITH {SOURCE_CTE},
winners AS (
    SELECT *, {QUOTE_ID} AS snapshot_id, {snapshot_timestamp("snapshot_time")} AS instant FROM quote_corrections
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT {FACT_COLUMNS}, correction_id FROM winners
UNION ALL SELECT {FACT_COLUMNS}, NULL FROM source ANTI JOIN winners USING (snapshot_id)"""

FACT_WITH_TITLES = f"""WITH {MODELS_CTE}
SELECT {FACT_COLUMNS}, dim_bookmakers.bookmaker_title FROM source LEFT JOIN dim_bookmakers USING (bookmaker_key)"""

QUOTES_WITH_FRANCHISES = f"""WITH {SOURCE_CTE}, {APPEARANCES_CTE}, {_FRANCHISE_STATES_CTE},
spans AS (SELECT *, lead(observed_at) OVER (PARTITION BY franchise_id ORDER BY observed_at) AS ended_at FROM states),
holders AS (
    SELECT sport_key, team_name, instant, franchise_id, city, venue
    FROM (SELECT DISTINCT sport_key, team_name, instant FROM appearances) JOIN spans USING (sport_key, team_name)
    WHERE observed_at <= instant AND (ended_at IS NULL OR instant < ended_at)
    QUALIFY row_number() OVER (PARTITION BY sport_key, team_name, instant ORDER BY franchise_id) = 1)
SELECT s.sport_key, {SERIES_KEYS}, odds, s.instant AS snapshot_time, home_team, away_team,
    h.franchise_id AS home_franchise_id, h.city AS home_city, h.venue AS home_venue,
    a.franchise_id AS away_franchise_id, a.city AS away_city, a.venue AS away_venue
FROM source s
LEFT JOIN holders h ON h.sport_key = s.sport_key AND h.team_name = s.home_team AND h.instant = s.instant
LEFT JOIN holders a ON a.sport_key = s.sport_key AND a.team_name = s.away_team AND a.instant = s.instant"""
