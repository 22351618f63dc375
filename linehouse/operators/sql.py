"""Common table expressions for each job's reference SQL, in DuckDB's dialect.

The reference SQL is written for clarity rather than scale. The tests compare the Spark jobs against it.
"""

from collections.abc import Callable


def snapshot_timestamp(expr: str) -> str:
    """Return SQL that parses a snapshot time string, yielding null if it is invalid."""
    return _parse_timestamp(expr, "%Y%m%dT%H%M%SZ")


def iso_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 start or update time, yielding null if it is invalid."""
    return _parse_timestamp(expr, "%Y-%m-%dT%H:%M:%SZ")


def key_date(object_key: str) -> str:
    """Return SQL that parses the date folder following the sport in an object key."""
    folder = f"string_split({object_key}, '/')[:-2][4]"
    return f"CAST({_parse_timestamp(folder, '%Y-%m-%d')} AS DATE)"


def json_field(node: str, name: str) -> str:
    """Return SQL that extracts a JSON field, taking the last value if the key is duplicated."""
    return f"list_reverse(json_extract({node}, '$.*'))[list_position(list_reverse(json_keys({node})), '{name}')]"


def text(node: str, name: str) -> str:
    """Return SQL that extracts a field as text, or an empty string if it is missing."""
    return f"CASE WHEN {json_field(node, name)} IS NULL THEN '' ELSE {json_field(node, name)} ->> '$' END"


def only_text(node: str, name: str) -> str:
    """Return SQL that extracts a field only if it is a JSON string."""
    return f"CASE WHEN json_type({json_field(node, name)}) = 'VARCHAR' THEN {json_field(node, name)} ->> '$' END"


def json_number(node: str, name: str) -> str:
    """Return SQL that casts a field to DOUBLE if it is a number or a decimal string."""
    value = json_field(node, name)
    return rf"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match({value} ->> '$', '[+-]?\d+(\.\d+)?') THEN CAST({value} ->> '$' AS DOUBLE) END"""


def elements(node: str, name: str) -> str:
    """Return SQL that extracts a field's elements if it is a JSON array."""
    return f"json_extract({json_field(node, name)}, '$[*]')"


def _parse_timestamp(expr: str, pattern: str) -> str:
    parsed = f"try_strptime({expr}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


SERIES_KEYS = "game_id, bookmaker_key, market_key, team"
QUOTE_COLUMNS = """game_id, sport_key, sport_title, commence_time, home_team, away_team,
    bookmaker_key, bookmaker_title, market_key, team, odds, snapshot_time"""
FACT_COLUMNS = """snapshot_id, game_id, home_team, away_team, bookmaker_key, team, odds,
    instant AS snapshot_time, commence_time"""
QUOTE_ID = (
    "md5(concat_ws('|', game_id, bookmaker_key, team, snapshot_time, market_key))"
)
IS_BRONZE_KEY = r"regexp_full_match(object_key, '(?s)bronze/odds/[^/]+/.*\.json')"
IS_SILVER_KEY = r"regexp_full_match(object_key, '(?s)silver/odds/[^/]+/.*\.parquet')"

SOURCE_CTE = f"""source AS (
    SELECT *, {snapshot_timestamp("snapshot_time")} AS instant, {iso_timestamp("commence_time")} AS start_instant,
        {QUOTE_ID} AS snapshot_id,
        coalesce(isfinite(odds) AND odds > 1, false) AS priced,
        game_id <> '' AND bookmaker_key <> '' AND market_key <> '' AND team <> '' AS named,
        CASE team WHEN home_team THEN 'home' WHEN away_team THEN 'away' WHEN 'Draw' THEN 'draw' END AS side
    FROM odds_snapshots)"""

QUOTES_CTE = f"""{SOURCE_CTE},
quotes AS (
    SELECT {SERIES_KEYS}, instant AS snapshot_time, max(odds) AS odds
    FROM source WHERE named AND priced AND instant IS NOT NULL GROUP BY ALL),
sport_quotes AS (
    SELECT sport_key, {SERIES_KEYS}, instant AS snapshot_time, max(odds) AS odds
    FROM source WHERE sport_key <> '' AND named AND priced AND instant IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT *, lag(odds) OVER (PARTITION BY {SERIES_KEYS} ORDER BY snapshot_time) AS previous_odds FROM quotes),
starts AS (SELECT game_id, max(start_instant) AS start_time FROM source GROUP BY ALL)"""

APPEARANCES_CTE = (
    "appearances AS (SELECT *, unnest([home_team, away_team]) AS team_name FROM source)"
)

MODELS_CTE = f"""{SOURCE_CTE}, {APPEARANCES_CTE},
dim_teams AS (
    SELECT md5(concat(team_name, '|', sport_key)) AS team_key, team_name, sport_key,
        min(snapshot_time) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current
    FROM appearances GROUP BY team_name, sport_key),
dim_bookmakers AS (
    SELECT bookmaker_key, bookmaker_title, true AS is_active FROM source
    QUALIFY row_number() OVER (
        PARTITION BY bookmaker_key ORDER BY snapshot_time DESC NULLS LAST, bookmaker_title DESC NULLS LAST) = 1),
dim_date AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2027-12-31', INTERVAL 1 DAY)) AS DATE) AS date_day)"""


def build_nodes_cte(text: Callable[[str, str], str]) -> str:
    """Build CTEs that unnest a preceding ``documents(object_key, body)`` CTE. Each level includes non-object elements."""
    return f"""games AS (
    SELECT object_key, unnest(CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]')
        WHEN 'OBJECT' THEN [CAST(body AS JSON)] END) AS game
    FROM (SELECT object_key, CASE WHEN json_valid(body) THEN body END AS body FROM documents)),
bookmakers AS (
    SELECT object_key, {text("game", "id")} AS game_id, {text("game", "sport_key")} AS sport_key,
        {text("game", "sport_title")} AS sport_title, {text("game", "commence_time")} AS commence_time,
        {text("game", "home_team")} AS home_team, {text("game", "away_team")} AS away_team,
        unnest({elements("game", "bookmakers")}) AS bookmaker
    FROM games),
markets AS (
    SELECT * EXCLUDE (bookmaker), {text("bookmaker", "key")} AS bookmaker_key,
        {text("bookmaker", "title")} AS bookmaker_title, {only_text("bookmaker", "last_update")} AS update_text,
        unnest({elements("bookmaker", "markets")}) AS market
    FROM bookmakers),
outcomes AS (
    SELECT * EXCLUDE (market), {text("market", "key")} AS market_key,
        unnest({elements("market", "outcomes")}) AS outcome
    FROM markets),
flat AS (
    SELECT * EXCLUDE (outcome), {text("outcome", "name")} AS team, {json_number("outcome", "price")} AS odds,
        {json_number("outcome", "point")} AS point, string_split(object_key, '/')[-1][:-6] AS snapshot_time
    FROM outcomes WHERE json_type(outcome) = 'OBJECT')"""


NODES_CTE = build_nodes_cte(text)
