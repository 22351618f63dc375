"""Reference SQL over the input tables that defines the expected result of each check and audit."""

from linehouse.operators.sql import (
    APPEARANCES_CTE,
    MODELS_CTE,
    NODES_CTE,
    QUOTE_ID,
    SOURCE_CTE,
    elements,
    json_number,
    only_text,
)

CHECK_REPORT = f"""WITH {MODELS_CTE},
cells AS (
    SELECT 'stg_odds_snapshots' AS model, unnest(['stg_odds_snapshot_id', 'game_id', 'snapshot_time']) AS column_name,
        unnest([snapshot_id, game_id, snapshot_time]) AS value, unnest([true]) AS is_key FROM source
    UNION ALL SELECT 'fct_odds_snapshots', unnest(['snapshot_id', 'game_id', 'snapshot_time']),
        unnest([snapshot_id, game_id, CAST(instant AS VARCHAR)]), unnest([true]) FROM source
    UNION ALL SELECT 'dim_teams', unnest(['team_key', 'team_name', 'sport_key']),
        unnest([team_key, team_name, sport_key]), unnest([true]) FROM dim_teams
    UNION ALL SELECT 'dim_bookmakers', unnest(['bookmaker_key', 'bookmaker_title', 'is_active']),
        unnest([bookmaker_key, bookmaker_title, CAST(is_active AS VARCHAR)]), unnest([true]) FROM dim_bookmakers
    UNION ALL SELECT 'dim_date', unnest(['date_day', 'day_of_week', 'month', 'quarter', 'year']),
        CAST(date_day AS VARCHAR), unnest([true]) FROM dim_date),
counts AS (SELECT model, column_name, is_key, value, count(*) AS n FROM cells GROUP BY ALL),
results AS (
    SELECT model, column_name, 'not_null' AS check_name, count(*) FILTER (value IS NULL) AS failures
    FROM cells GROUP BY ALL
    UNION ALL SELECT model, column_name, 'unique', count(value) FILTER (n > 1) FROM counts WHERE is_key GROUP BY ALL)
SELECT *, failures = 0 AS passed FROM results"""

ROWS_WITH_NULLS = f"""WITH {SOURCE_CTE},
failing AS (
    SELECT 'stg_odds_snapshots' AS model, 'game_id' AS column_name, * FROM source WHERE game_id IS NULL
    UNION ALL SELECT 'fct_odds_snapshots', 'game_id', * FROM source WHERE game_id IS NULL
    UNION ALL SELECT 'stg_odds_snapshots', 'snapshot_time', * FROM source WHERE snapshot_time IS NULL
    UNION ALL SELECT 'fct_odds_snapshots', 'snapshot_time', * FROM source WHERE instant IS NULL)
SELECT model, column_name, snapshot_id AS row_id, game_id, bookmaker_key, team, snapshot_time AS snapshot_text
FROM failing"""

DUPLICATE_KEYS = f"""WITH {MODELS_CTE},
model_keys AS (
    SELECT 'stg_odds_snapshots' AS model, 'stg_odds_snapshot_id' AS column_name, snapshot_id AS key_value FROM source
    UNION ALL SELECT 'fct_odds_snapshots', 'snapshot_id', snapshot_id FROM source
    UNION ALL SELECT 'dim_teams', 'team_key', team_key FROM dim_teams)
SELECT *, count(*) AS n_rows FROM model_keys GROUP BY ALL HAVING n_rows > 1"""

DUPLICATE_QUOTES = f"""WITH {SOURCE_CTE},
repeated AS (
    SELECT snapshot_id, count(*) AS n_rows,
        count(DISTINCT [game_id, bookmaker_key, team, snapshot_time, market_key]) AS n_grains,
        count(DISTINCT [odds]) AS n_prices, count(DISTINCT loaded_at) AS n_loads,
        min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM source GROUP BY ALL HAVING n_rows > 1)
SELECT snapshot_id, CASE WHEN n_grains > 1 THEN 'key_collision' WHEN n_prices > 1 THEN 'price_conflict'
    WHEN n_loads > 1 THEN 'reloaded' ELSE 'repeated' END AS cause, * EXCLUDE (snapshot_id)
FROM repeated"""

CORRECTION_IMPACT = f"""WITH {SOURCE_CTE},
originals AS (SELECT snapshot_id, max(odds) AS old_odds, true AS known FROM source GROUP BY ALL),
winners AS (
    SELECT *, {QUOTE_ID} AS snapshot_id FROM quote_corrections
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT bookmaker_key,
    CASE WHEN known IS NULL THEN 'added' WHEN odds IS NOT DISTINCT FROM old_odds THEN 'unchanged'
        WHEN odds IS NULL THEN 'voided' ELSE 'repriced' END AS effect,
    count(*) AS n_quotes,
    avg(CASE WHEN isfinite(odds + old_odds) AND least(odds, old_odds) > 1 THEN abs(1 / odds - 1 / old_odds) END)
        AS mean_shift
FROM winners LEFT JOIN originals USING (snapshot_id) GROUP BY ALL"""

REFERENTIAL_VIOLATIONS = f"""WITH {SOURCE_CTE},
names AS (SELECT DISTINCT sport_key AS sport, team_name FROM team_records),
verdicts AS (
    SELECT sport_key,
        unnest(['in_calendar', 'known_sport', 'possible_price', 'known_teams', 'outcome_is_side']) AS rule_name,
        unnest([true, true, true, market_key = 'h2h', market_key = 'h2h']) AS applies,
        unnest([year(instant) BETWEEN 2025 AND 2027, s.sport IS NOT NULL, priced,
            h.sport IS NOT NULL AND a.sport IS NOT NULL, side IS NOT NULL]) AS holds
    FROM source LEFT JOIN feed_schedule s ON s.sport = sport_key
    LEFT JOIN names h ON h.sport = sport_key AND h.team_name = home_team
    LEFT JOIN names a ON a.sport = sport_key AND a.team_name = away_team)
SELECT sport_key, rule_name, count(*) FILTER (applies) AS n_checked,
    count(*) FILTER (applies AND holds IS NOT TRUE) AS n_failed
FROM verdicts GROUP BY ALL"""

NAME_VARIANTS = f"""WITH {SOURCE_CTE}, {APPEARANCES_CTE},
spellings AS (
    SELECT sport_key, team_name, count(*) AS n_appearances FROM appearances
    WHERE sport_key <> '' AND trim(team_name, ' ') <> '' GROUP BY ALL)
SELECT sport_key, team_name, first_value(team_name) OVER (w ORDER BY n_appearances DESC, team_name) AS usual_name,
    n_appearances, count(*) OVER w AS n_variants
FROM spellings WINDOW w AS (PARTITION BY sport_key, nfc_normalize(lower(trim(team_name, ' '))))
QUALIFY n_variants > 1"""

SNAPSHOT_GAPS = f"""WITH {SOURCE_CTE},
steps AS (
    SELECT sport_key, lag(instant) OVER (PARTITION BY sport_key ORDER BY instant) AS gap_start, instant AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT sport_key, instant FROM source WHERE instant IS NOT NULL))
SELECT steps.*, (gap_seconds + poll_minutes * 30) // (poll_minutes * 60) - 1 AS n_missed
FROM steps JOIN feed_schedule ON sport = sport_key WHERE poll_minutes > 0 AND gap_seconds > poll_minutes * 120"""

LOAD_LATENCY = f"""WITH {SOURCE_CTE},
used AS (
    SELECT *, CAST(floor((epoch_us(loaded_at) - epoch_us(instant)) / 1e6) AS BIGINT) AS delay,
        max(instant) OVER (ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS mark
    FROM source WHERE instant IS NOT NULL)
SELECT sport_key, CAST(loaded_at AS DATE) AS load_date, count(*) AS n_rows,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
    max(delay) AS max_delay, count(*) FILTER (instant <= mark) AS n_behind_mark
FROM used GROUP BY ALL"""

SOURCE_FRESHNESS = f"""WITH {SOURCE_CTE},
loads AS (
    SELECT sport_key, CAST(loaded_at AS DATE) AS day, max(instant) FILTER (instant <= loaded_at) AS newest
    FROM source GROUP BY ALL),
nights AS (
    SELECT sport, poll_minutes,
        CAST(unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM loads)) AS DATE) AS load_date
    FROM feed_schedule WHERE poll_minutes > 0),
seen AS (
    SELECT *, (SELECT max(newest) FROM loads WHERE sport_key = sport AND day <= load_date) AS newest_snapshot
    FROM nights)
SELECT sport AS sport_key, load_date, newest_snapshot,
    date_diff('second', newest_snapshot, load_date + INTERVAL 1 DAY) // (poll_minutes * 60) AS polls_behind,
    CASE WHEN polls_behind >= 12 THEN 'error' WHEN polls_behind >= 2 THEN 'warn'
        WHEN polls_behind IS NULL THEN 'never_seen' ELSE 'pass' END AS status
FROM seen"""

FEED_HEALTH = """WITH replies AS (
    SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS document FROM feed_responses)
SELECT sport, CAST(fetched_at AS DATE) AS fetch_date, count(*) AS n_requests,
    count(*) FILTER (http_status IS NULL) AS n_timeouts, count(*) FILTER (http_status >= 400) AS n_refused,
    count(*) FILTER (http_status < 400 AND document IS NULL) AS n_bad_bodies,
    count(*) FILTER (json_type(document) <> 'OBJECT' AND json_array_length(document) = 0) AS n_empty,
    list(elapsed_ms ORDER BY elapsed_ms)[(count(*) * 50 + 99) // 100] AS median_ms,
    list(elapsed_ms ORDER BY elapsed_ms)[(count(*) * 95 + 99) // 100] AS p95_ms
FROM replies GROUP BY ALL"""

FEED_OUTAGES = """WITH requests AS (
    SELECT *, coalesce(http_status < 400 AND json_valid(body), false) AS succeeded,
        count(*) FILTER (succeeded) OVER w AS n_successes, lead(fetched_at) OVER w AS next_at
    FROM feed_responses WINDOW w AS (PARTITION BY sport ORDER BY fetched_at, request_id))
SELECT sport, first(request_id ORDER BY fetched_at, request_id) AS first_request_id, min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at, last(next_at ORDER BY fetched_at, request_id) AS recovered_at,
    count(*) AS n_failed, count(*) FILTER (http_status IS NULL) AS n_timeouts,
    count(*) FILTER (http_status < 400) AS n_bad_bodies
FROM requests WHERE NOT succeeded GROUP BY sport, n_successes"""

PAYLOAD_OVERVIEW = f"""WITH parsed AS (
    SELECT object_key, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS document FROM bronze_objects),
shaped AS (
    SELECT *, CASE WHEN document IS NULL THEN 'invalid' WHEN json_type(document) = 'ARRAY' THEN 'list'
            WHEN json_type(document) = 'OBJECT' THEN 'object' ELSE 'scalar' END AS shape,
        CASE shape WHEN 'list' THEN json_extract(document, '$[0]') ELSE document END AS game
    FROM parsed)
SELECT object_key, shape,
    CAST(CASE shape WHEN 'list' THEN json_array_length(document) WHEN 'object' THEN 1 WHEN 'scalar' THEN 0 END
        AS BIGINT)
        AS n_games,
    {only_text("game", "id")} AS first_game_id, {only_text("game", "home_team")} AS first_home_team,
    {only_text("game", "away_team")} AS first_away_team
FROM shaped"""

PAYLOAD_VALIDATION = f"""WITH documents AS (SELECT * FROM bronze_objects), {NODES_CTE},
nodes AS (
    SELECT object_key, json_type(game) = 'OBJECT' AS is_object, false AS is_outcome, {only_text("game", "id")} AS name,
        len({elements("game", "bookmakers")}) AS n_children, NULL AS price FROM games
    UNION ALL SELECT object_key, json_type(bookmaker) = 'OBJECT', false, {only_text("bookmaker", "key")},
        len({elements("bookmaker", "markets")}), NULL FROM bookmakers
    UNION ALL SELECT object_key, json_type(market) = 'OBJECT', false, {only_text("market", "key")},
        len({elements("market", "outcomes")}), NULL FROM markets
    UNION ALL SELECT object_key, json_type(outcome) = 'OBJECT', true, {only_text("outcome", "name")},
        NULL, {json_number("outcome", "price")} FROM outcomes),
counts AS (
    SELECT object_key, count(*) FILTER (is_object AND is_outcome) AS n_outcomes,
        count(*) FILTER (NOT is_object) AS n_strays,
        count(*) FILTER (is_object AND NOT is_outcome AND coalesce(n_children, 0) = 0) AS n_childless,
        count(*) FILTER (is_object AND coalesce(name, '') = '') AS n_unnamed,
        count(*) FILTER (is_object AND is_outcome AND price IS NULL) AS n_unpriced
    FROM (SELECT object_key FROM documents WHERE json_valid(body)) LEFT JOIN nodes USING (object_key) GROUP BY ALL)
SELECT object_key, json_valid(body) AS is_readable, counts.* EXCLUDE (object_key)
FROM documents LEFT JOIN counts USING (object_key)"""

SCHEMA_DRIFT = f"""WITH documents AS (SELECT * FROM bronze_objects), {NODES_CTE},
nodes AS (
    SELECT object_key, 'game' AS node_level, game AS node FROM games
    UNION ALL SELECT object_key, 'bookmaker', bookmaker FROM bookmakers
    UNION ALL SELECT object_key, 'market', market FROM markets
    UNION ALL SELECT object_key, 'outcome', outcome FROM outcomes),
fields AS (
    SELECT object_key, node_level, list_reverse(json_keys(node)) AS names,
        list_reverse(json_type(node, '$.*')) AS kinds, unnest(list_distinct(json_keys(node))) AS field_name
    FROM nodes)
SELECT node_level, field_name,
    CASE kinds[list_position(names, field_name)] WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS n_values, count(DISTINCT object_key) AS n_documents,
    min(modified) AS first_modified, max(modified) AS last_modified
FROM fields JOIN (SELECT object_key, last_modified AS modified FROM documents) USING (object_key) GROUP BY ALL"""

GATED_DELIVERIES = f"""WITH {SOURCE_CTE},
delivered AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date,
        count(*) OVER (PARTITION BY load_date, game_id, bookmaker_key, market_key, team, snapshot_time) AS n_alike
    FROM source),
results AS (
    SELECT load_date, count(*) AS n_rows,
        unnest(['game_present', 'time_readable', 'day_in_calendar', 'market_accepted', 'quote_unique']) AS check_name,
        unnest(['error', 'error', 'error', 'error', 'warn']) AS severity, unnest([5, 5, 1, 1, 1]) AS tolerated,
        unnest([count(*) FILTER (game_id IS NULL), count(*) FILTER (instant IS NULL),
            count(*) FILTER (year(instant) NOT BETWEEN 2025 AND 2027),
            count(*) FILTER (market_key NOT IN ('h2h', 'spreads', 'totals', 'outrights')),
            count(*) FILTER (n_alike > 1)]) AS failures
    FROM delivered GROUP BY load_date)
SELECT load_date, check_name, severity, n_rows, failures, failures * 100 <= n_rows * tolerated AS passed,
    CASE WHEN bool_and(passed OR severity = 'warn') OVER (PARTITION BY load_date) THEN n_rows ELSE 0 END AS n_published
FROM results"""
