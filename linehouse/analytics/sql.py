"""Reference SQL that defines the expected result of each analysis over the input tables."""

from linehouse.operators.sql import (
    IS_BRONZE_KEY,
    MODELS_CTE,
    QUOTES_CTE,
    SERIES_KEYS,
    SOURCE_CTE,
    build_nodes_cte,
    only_text,
)

_OFFERS_CTE = f"""{QUOTES_CTE},
markets AS (
    SELECT game_id, market_key, instant AS snapshot_time, count(DISTINCT team) AS n_outcomes
    FROM source WHERE team <> '' GROUP BY ALL),
offers AS (
    SELECT game_id, market_key, snapshot_time, bookmaker_key, sum(1 / odds) AS overround,
        count(*) >= 2 AND count(*) = max(n_outcomes) AS complete
    FROM quotes JOIN markets USING (game_id, market_key, snapshot_time) GROUP BY ALL)"""

_WINNERS_CTE = """winners AS (
    SELECT game_id,
        CASE WHEN home_score > away_score THEN 'home' WHEN home_score < away_score THEN 'away' ELSE 'draw' END AS winner
    FROM game_results
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY reported_at DESC, report_id DESC) = 1
        AND game_status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL)"""

LINE_MOVEMENT = f"""WITH {QUOTES_CTE}
SELECT *, odds - previous_odds AS odds_change,
    date_diff('second', lag(snapshot_time) OVER w, snapshot_time) AS seconds_since_previous,
    first_value(odds) OVER w AS opening_odds, odds - opening_odds AS change_since_open
FROM steps WINDOW w AS (PARTITION BY {SERIES_KEYS} ORDER BY snapshot_time)"""

CHANGE_FEED = f"""WITH {QUOTES_CTE},
timeline AS (
    SELECT *, lead(snapshot_time) OVER (PARTITION BY game_id ORDER BY snapshot_time) AS next_time
    FROM (SELECT DISTINCT game_id, snapshot_time FROM quotes)),
earlier AS (
    SELECT {SERIES_KEYS}, next_time AS snapshot_time, odds AS old_odds
    FROM quotes JOIN timeline USING (game_id, snapshot_time) WHERE next_time IS NOT NULL)
SELECT {SERIES_KEYS}, snapshot_time,
    CASE WHEN old_odds IS NULL THEN 'added' WHEN odds IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old_odds, odds AS new_odds
FROM quotes FULL JOIN earlier USING ({SERIES_KEYS}, snapshot_time) WHERE old_odds IS DISTINCT FROM odds"""

OPENING_AND_CLOSING = f"""WITH {QUOTES_CTE}
SELECT {SERIES_KEYS}, start_time, min(snapshot_time) AS opening_time, arg_min(odds, snapshot_time) AS opening_odds,
    arg_max(odds, snapshot_time) FILTER (snapshot_time <= start_time - INTERVAL 24 HOUR) AS odds_24h,
    arg_max(odds, snapshot_time) FILTER (snapshot_time <= start_time - INTERVAL 6 HOUR) AS odds_6h,
    max(snapshot_time) AS closing_time, arg_max(odds, snapshot_time) AS closing_odds,
    count(*) AS n_quotes, count(*) FILTER (odds <> previous_odds) AS n_moves
FROM steps JOIN starts USING (game_id) WHERE snapshot_time < start_time GROUP BY ALL"""

PRICE_SPELLS = f"""WITH {QUOTES_CTE},
numbered AS (
    SELECT *, count(*) FILTER (odds <> previous_odds) OVER (PARTITION BY {SERIES_KEYS} ORDER BY snapshot_time) AS spell
    FROM steps)
SELECT {SERIES_KEYS}, min(snapshot_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY {SERIES_KEYS} ORDER BY spell) AS valid_to,
    max(snapshot_time) AS last_seen, odds, count(*) AS n_quotes
FROM numbered GROUP BY {SERIES_KEYS}, spell, odds"""

DAILY_CANDLES = f"""WITH {QUOTES_CTE},
held AS (
    SELECT *, CAST(snapshot_time AS DATE) AS snapshot_date, date_diff('second', snapshot_time,
        lead(snapshot_time) OVER (PARTITION BY {SERIES_KEYS}, snapshot_date ORDER BY snapshot_time)) AS weight
    FROM quotes)
SELECT {SERIES_KEYS}, snapshot_date, arg_min(odds, snapshot_time) AS open_odds, max(odds) AS high_odds,
    min(odds) AS low_odds, arg_max(odds, snapshot_time) AS close_odds,
    coalesce(sum(odds * weight) / sum(weight), max(odds)) AS time_weighted_odds, count(*) AS n_quotes
FROM held GROUP BY ALL"""

HOURLY_GRID = f"""WITH {QUOTES_CTE},
hours AS (
    SELECT {SERIES_KEYS},
        unnest(generate_series(date_trunc('hour', min(snapshot_time)), max(snapshot_time), INTERVAL 1 HOUR))
            AS grid_time
    FROM quotes GROUP BY {SERIES_KEYS})
SELECT {SERIES_KEYS}, grid_time, odds, date_diff('second', snapshot_time, grid_time) AS age_seconds
FROM hours ASOF JOIN (SELECT *, snapshot_time AS grid_time FROM quotes) USING ({SERIES_KEYS}, grid_time)
WHERE age_seconds < 21600"""

TOP_MOVERS = f"""WITH {QUOTES_CTE},
days AS (
    SELECT sport_key, CAST(snapshot_time AS DATE) AS snapshot_date, {SERIES_KEYS},
        arg_min(odds, snapshot_time) AS first_odds, arg_max(odds, snapshot_time) AS last_odds
    FROM sport_quotes GROUP BY ALL),
changes AS (SELECT *, round(1 / last_odds - 1 / first_odds, 9) AS probability_change FROM days)
SELECT sport_key, snapshot_date, CAST(row_number() OVER (
        PARTITION BY sport_key, snapshot_date ORDER BY abs(probability_change) DESC, {SERIES_KEYS}) AS INTEGER)
            AS mover_rank,
    {SERIES_KEYS}, first_odds, last_odds, probability_change
FROM changes WHERE probability_change <> 0 QUALIFY mover_rank <= 10"""

STEAM_MOVES = f"""WITH {QUOTES_CTE},
cuts AS (
    SELECT {SERIES_KEYS}, snapshot_time AS cut_time, round(odds / previous_odds, 9) AS ratio FROM steps WHERE ratio <= 0.95)
SELECT game_id, market_key, team, snapshot_time, count(DISTINCT bookmaker_key) AS n_bookmakers, count(*) AS n_cuts,
    min(cut_time) AS first_cut_time, min(ratio) AS deepest_ratio
FROM (SELECT DISTINCT game_id, market_key, team, cut_time AS snapshot_time FROM cuts)
JOIN cuts USING (game_id, market_key, team)
WHERE cut_time BETWEEN snapshot_time - INTERVAL 3 HOUR AND snapshot_time GROUP BY ALL HAVING n_bookmakers >= 3"""

BEST_PRICES = f"""WITH {QUOTES_CTE},
ranked AS (SELECT *, max(odds) OVER (PARTITION BY game_id, market_key, team, snapshot_time) AS best_odds FROM quotes)
SELECT game_id, market_key, team, snapshot_time, count(*) AS n_bookmakers, best_odds,
    min(bookmaker_key) FILTER (odds = best_odds) AS best_bookmaker, count(*) FILTER (odds = best_odds) AS n_at_best,
    median(odds) AS median_odds, min(odds) AS worst_odds
FROM ranked GROUP BY ALL"""

PRICE_OUTLIERS = f"""WITH {QUOTES_CTE}
SELECT *, median(odds) OVER w AS median_odds, round(odds / median_odds, 9) AS price_ratio,
    count(*) OVER w AS n_bookmakers
FROM quotes WINDOW w AS (PARTITION BY game_id, market_key, team, snapshot_time)
QUALIFY n_bookmakers >= 4 AND (price_ratio > 1.25 OR price_ratio < 0.8)"""

CONSENSUS = f"""WITH {_OFFERS_CTE}
SELECT game_id, market_key, team, snapshot_time, count(*) AS n_bookmakers, avg(1 / odds / overround) AS probability,
    min(1 / odds / overround) AS min_probability, max(1 / odds / overround) AS max_probability
FROM quotes JOIN offers USING (game_id, market_key, snapshot_time, bookmaker_key) WHERE complete GROUP BY ALL"""

ARBITRAGE = f"""WITH {_OFFERS_CTE},
best AS (
    SELECT game_id, market_key, snapshot_time, team,
        first(bookmaker_key ORDER BY odds DESC, bookmaker_key) AS bookmaker_key,
        max(odds) AS best_odds
    FROM quotes WHERE market_key IN ('h2h', 'outrights') GROUP BY ALL)
SELECT best.*, sum(1 / best_odds) OVER w AS implied_sum, 1 / best_odds / implied_sum AS stake_share
FROM best JOIN markets USING (game_id, market_key, snapshot_time)
WINDOW w AS (PARTITION BY game_id, market_key, snapshot_time)
QUALIFY n_outcomes >= 2 AND count(*) OVER w = n_outcomes AND implied_sum < 0.999999"""

NESTED_GAMES = f"""WITH {QUOTES_CTE},
markets AS (
    SELECT game_id, snapshot_time, bookmaker_key, market_key,
        list(struct_pack(name := team, price := odds) ORDER BY team) AS outcomes
    FROM quotes GROUP BY ALL),
books AS (
    SELECT game_id, snapshot_time, bookmaker_key,
        list(struct_pack(key := market_key, outcomes := outcomes) ORDER BY market_key) AS markets
    FROM markets GROUP BY ALL)
SELECT game_id, snapshot_time,
    list(struct_pack(key := bookmaker_key, markets := markets) ORDER BY bookmaker_key) AS bookmakers
FROM books GROUP BY ALL"""

MARGINS = f"""WITH {_OFFERS_CTE}
SELECT bookmaker_key, market_key, CAST(date_trunc('month', snapshot_time) AS DATE) AS snapshot_month,
    count(*) AS n_offers, count(*) FILTER (complete) AS n_complete, avg(overround) FILTER (complete) AS mean_overround,
    min(overround) FILTER (complete) AS min_overround, max(overround) FILTER (complete) AS max_overround
FROM offers GROUP BY ALL"""

LEAD_LAG = f"""WITH {QUOTES_CTE},
moves AS (SELECT *, odds > previous_odds AS went_up FROM steps WHERE odds <> previous_odds),
followed AS (
    SELECT l.bookmaker_key AS leader_key, f.bookmaker_key AS follower_key, game_id, market_key, team, l.snapshot_time,
        min(date_diff('second', l.snapshot_time, f.snapshot_time)) AS delay
    FROM moves l JOIN moves f USING (game_id, market_key, team, went_up)
    WHERE f.bookmaker_key <> l.bookmaker_key
        AND f.snapshot_time > l.snapshot_time AND f.snapshot_time <= l.snapshot_time + INTERVAL 6 HOUR
    GROUP BY ALL),
totals AS (SELECT bookmaker_key AS leader_key, count(*) AS n_leader_moves FROM moves GROUP BY ALL)
SELECT leader_key, follower_key, n_leader_moves, count(*) AS n_followed, avg(delay) AS mean_delay_seconds
FROM followed JOIN totals USING (leader_key) GROUP BY ALL"""

SIMILARITY = f"""WITH {QUOTES_CTE}
SELECT a.bookmaker_key AS bookmaker_a, b.bookmaker_key AS bookmaker_b, count(*) AS n_shared,
    count(DISTINCT game_id) AS n_games, count(*) FILTER (a.odds = b.odds) AS n_equal,
    count(*) FILTER (a.odds > b.odds) AS n_a_higher, avg(abs(1 / a.odds - 1 / b.odds)) AS mean_gap
FROM quotes a JOIN quotes b USING (game_id, market_key, team, snapshot_time)
WHERE a.bookmaker_key < b.bookmaker_key GROUP BY ALL"""

CLOSING_CALIBRATION = f"""WITH {QUOTES_CTE}, {_WINNERS_CTE},
closing AS (
    SELECT bookmaker_key, odds, side = winner AS won
    FROM source JOIN starts USING (game_id) JOIN winners USING (game_id)
    WHERE market_key = 'h2h' AND bookmaker_key <> '' AND priced AND instant < start_time AND side IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, bookmaker_key, side ORDER BY instant DESC, odds DESC) = 1)
SELECT bookmaker_key, CAST(floor(10 / odds) AS INTEGER) AS band, count(*) AS n_prices, count(*) FILTER (won) AS n_won,
    avg(1 / odds) AS mean_probability, avg(CASE WHEN won THEN odds ELSE 0 END) AS mean_payout
FROM closing GROUP BY ALL"""

CLOSING_LINE_VALUE = f"""WITH {QUOTES_CTE},
closing AS (
    SELECT game_id, market_key, team, max(snapshot_time) AS closed_at, arg_max(probability, snapshot_time) AS fair
    FROM ({CONSENSUS}) JOIN starts USING (game_id) WHERE snapshot_time < start_time GROUP BY ALL)
SELECT bookmaker_key, market_key, count(*) AS n_lines,
    count(*) FILTER (round(odds * fair - 1, 9) > 0) AS n_beating_close, avg(odds * fair - 1) AS mean_value
FROM steps JOIN closing USING (game_id, market_key, team)
WHERE previous_odds IS NULL AND snapshot_time < closed_at GROUP BY ALL"""

PRICE_TREND = f"""WITH {QUOTES_CTE}
SELECT sport_key, team, CAST(snapshot_time AS DATE) AS snapshot_date, count(*) AS n_quotes,
    avg(1 / odds) AS day_probability, CAST(sum(count(*)) OVER w AS BIGINT) AS trailing_quotes,
    sum(sum(1 / odds)) OVER w / trailing_quotes AS trailing_probability
FROM sport_quotes WHERE market_key IN ('h2h', 'outrights') AND team <> 'Draw' GROUP BY sport_key, team, snapshot_date
WINDOW w AS (PARTITION BY sport_key, team ORDER BY snapshot_date RANGE INTERVAL 27 DAY PRECEDING)"""

REBRAND_COMPARISON = f"""WITH {QUOTES_CTE},
names AS (
    SELECT * FROM team_records WHERE team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY franchise_id, observed_at ORDER BY record_id DESC) = 1),
renames AS (
    SELECT franchise_id, observed_at AS changed_at, sport_key, team_name AS new_name,
        lag(team_name) OVER (PARTITION BY franchise_id ORDER BY observed_at) AS old_name
    FROM names QUALIFY old_name <> new_name),
near AS (
    SELECT *, team = old_name AND snapshot_time >= changed_at - INTERVAL 720 HOUR
        AND snapshot_time < changed_at AS earlier,
        team = new_name AND snapshot_time >= changed_at AND snapshot_time < changed_at + INTERVAL 720 HOUR AS later
    FROM (SELECT *, unnest([old_name, new_name]) AS team FROM renames)
    LEFT JOIN (SELECT * FROM sport_quotes WHERE market_key = 'h2h') USING (sport_key, team))
SELECT franchise_id, changed_at, old_name, new_name, count(*) FILTER (earlier) AS n_before,
    count(*) FILTER (later) AS n_after, avg(1 / odds) FILTER (earlier) AS probability_before,
    avg(1 / odds) FILTER (later) AS probability_after
FROM near GROUP BY ALL"""

RELISTED_GAMES = f"""WITH RECURSIVE {SOURCE_CTE},
listed AS (
    SELECT DISTINCT game_id, sport_key, home_team, away_team, start_instant FROM source
    WHERE game_id <> '' AND sport_key <> '' AND home_team <> '' AND away_team <> ''),
links AS (
    SELECT DISTINCT a.game_id AS one, b.game_id AS other
    FROM listed a JOIN listed b USING (sport_key, home_team, away_team, start_instant)),
reached(game_id, one) AS (
    SELECT DISTINCT game_id, game_id FROM source WHERE game_id <> ''
    UNION SELECT game_id, other FROM reached JOIN links USING (one))
SELECT game_id, min(one) AS fixture_id, count(*) AS n_ids FROM reached GROUP BY ALL"""

DAILY_TREND = f"""WITH {MODELS_CTE}
SELECT date_day, count(instant) AS n_quotes, count(DISTINCT game_id) AS n_games,
    min(odds) FILTER (isfinite(odds)) AS min_odds, max(odds) FILTER (isfinite(odds)) AS max_odds
FROM dim_date LEFT JOIN source ON date_day = CAST(instant AS DATE) GROUP BY ALL"""

COVERAGE_CUBE = f"""WITH {SOURCE_CTE}
SELECT CAST(grouping(sport_key, bookmaker_key, snapshot_month) AS INTEGER) AS total_level,
    sport_key, bookmaker_key, snapshot_month, count(*) AS n_rows, count(*) FILTER (priced) AS n_priced,
    count(DISTINCT nullif(game_id, '')) AS n_games
FROM (SELECT *, CAST(date_trunc('month', instant) AS DATE) AS snapshot_month FROM source)
GROUP BY CUBE (sport_key, bookmaker_key, snapshot_month) HAVING n_rows > 0"""

WIDEST_MIDDLES = f"""WITH documents AS (SELECT * FROM bronze_objects WHERE {IS_BRONZE_KEY}), {build_nodes_cte(only_text)},
legs AS (
    SELECT * FROM flat
    WHERE team <> '' AND game_id <> '' AND bookmaker_key <> '' AND isfinite(point) AND isfinite(odds) AND odds > 1)
SELECT object_key, game_id, market_key,
    a.bookmaker_key AS first_bookmaker, a.point AS first_point, a.odds AS first_odds,
    b.bookmaker_key AS second_bookmaker, b.point AS second_point, b.odds AS second_odds,
    CASE market_key WHEN 'totals' THEN b.point - a.point ELSE a.point + b.point END AS width
FROM legs a JOIN legs b USING (object_key, game_id, market_key)
WHERE a.bookmaker_key <> b.bookmaker_key AND width > 0 AND (
    market_key = 'totals' AND a.team = 'Over' AND b.team = 'Under'
    OR market_key = 'spreads' AND a.team = a.home_team AND b.team = b.away_team)
QUALIFY row_number() OVER (PARTITION BY object_key, game_id, market_key
    ORDER BY width DESC, first_odds DESC, second_odds DESC, first_point DESC, first_bookmaker, second_bookmaker) = 1"""

VALUE_BET_RECORD = f"""WITH {QUOTES_CTE},
prices AS (
    SELECT game_id, start_time, instant AS placed_at, side, bookmaker_key, max(odds) AS price
    FROM source JOIN starts USING (game_id)
    WHERE market_key = 'h2h' AND game_id <> '' AND bookmaker_key <> '' AND priced AND instant < start_time
        AND side IS NOT NULL
    GROUP BY ALL),
bets AS (
    SELECT game_id, start_time, placed_at, side, max(price) AS odds, round(max(price) / median(price), 9) AS ratio
    FROM prices GROUP BY game_id, start_time, placed_at, side HAVING count(*) >= 3 AND ratio BETWEEN 1.05 AND 1.25
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY placed_at, ratio DESC, side) = 1),
winners AS (
    SELECT game_id, CASE WHEN game_status = 'final' THEN ['away', 'draw', 'home'][sign(home_score - away_score) + 2] END
        AS winner
    FROM game_results QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY reported_at DESC, report_id DESC) = 1),
settled AS (
    SELECT *, CASE WHEN side = winner THEN odds - 1 WHEN side <> winner THEN -1 ELSE 0 END AS profit,
        sum(profit) OVER (ORDER BY start_time, game_id) AS total
    FROM bets LEFT JOIN winners USING (game_id))
SELECT game_id, start_time, placed_at, side, odds, profit, round(total, 6) AS running_profit,
    round(greatest(0, max(total) OVER (ORDER BY start_time, game_id)) - total, 6) AS drawdown
FROM settled"""
