"""DuckDB reference queries that compute the expected report results for tests."""

from scorebook.operators import expected_sql as sql
from scorebook.operators.expected_sql import (
    BALL_KEY,
    BOWLER_WICKET_TYPES,
    FIRST_DELIVERIES_SQL,
    FIRST_HEADERS_SQL,
    LINEAGE_COLUMNS,
    MATCH_DATE_SQL,
)

FILE_INVENTORY = """
SELECT file_name, load_path, modified_ts, strlen(file_text) AS size_bytes, sha256(file_text) AS content_key,
    count(*) OVER (PARTITION BY file_text) AS copies,
    CASE WHEN sha256(file_text) IN (SELECT stg_file_hashkey FROM match_raw) THEN 'loaded'
        WHEN row_number() OVER (PARTITION BY file_text ORDER BY modified_ts, file_name) = 1 THEN 'new'
        ELSE 'copy' END AS status
FROM match_files"""

STAGE_PREVIEW = f"""
SELECT file_name, row_number, content_key, modified_ts,
    coalesce({sql.json_type_sql("document", ".meta")}, 'missing') AS meta_type,
    coalesce({sql.json_type_sql("document", ".info")}, 'missing') AS info_type,
    coalesce({sql.json_type_sql("document", ".innings")}, 'missing') AS innings_type,
    CASE WHEN innings_type = 'array' THEN json_array_length(document, '$.innings')::INT END AS innings_count
FROM {sql.documents_sql("match_files")}"""

RAW_ATTRIBUTES = f"""
SELECT stg_file_name, stg_file_row_number, {sql.text("meta", ".data_version")} AS data_version,
    {sql.date_sql("meta", ".created")} AS created, {sql.integer_sql("meta", ".revision")} AS revision, match_type_number,
    {sql.text("info", ".match_type")} AS match_type, {sql.text("info", ".season")} AS season,
    {sql.text("info", ".team_type")} AS team_type, {sql.text("info", ".overs")} AS overs,
    {sql.text("info", ".city")} AS city, {sql.text("info", ".venue")} AS venue
FROM {sql.parsed_rows_sql("match_raw")}"""

INFO_KEY_PROFILE = f"""
SELECT key_name, json_type, count(*) AS row_count, count(*) FILTER (json_type = 'string'
    AND is_null) AS null_token_rows,
    min(stg_modified_ts) AS first_seen, max(stg_modified_ts) AS last_seen
FROM (SELECT stg_modified_ts, entry[1] AS key_name, coalesce({sql.json_type_sql("entry[2]", "")}, 'null') AS json_type,
        {sql.text("entry[2]", "")} IS NULL AS is_null
    FROM (SELECT stg_modified_ts, unnest({sql.entries_sql("info", "")}) AS entry FROM {sql.parsed_rows_sql("match_raw")}))
GROUP BY ALL"""

SQUAD_LISTING = f"""
SELECT stg_file_name, stg_file_row_number, match_type_number, country, player_name
FROM {sql.squad_candidates_sql("match_raw")}"""

INNINGS_LISTING = f"""
SELECT stg_file_name, stg_file_row_number, match_type_number, innings_no, team_name, len(overs)::INT AS over_count,
    coalesce(list_sum([len({sql.items("item", ".deliveries")}) FOR item IN overs]), 0)::INT AS ball_count
FROM {sql.innings_sql("match_raw")}"""

OVER_LISTING = f"""
SELECT stg_file_name, stg_file_row_number, match_type_number, innings_no, team_name, over_position, over_no,
    len(balls) AS ball_count,
    coalesce(list_sum([{sql.integer_sql("ball", ".runs.total", "INT")} FOR ball IN balls]), 0)::BIGINT AS total_runs,
    coalesce(list_sum([len({sql.items("ball", ".wickets")}) FOR ball IN balls]), 0)::BIGINT AS wicket_count
FROM {sql.overs("match_raw")}"""

DELIVERY_EXTRAS = f"""
SELECT match_type_number, team_name, over_no, bowler, batter, non_striker, runs, extras, total, extra_type, extra_runs
FROM {sql.balls_with_extras_sql("match_raw")}"""

OFFICIAL_WORKLOAD = f"""
SELECT official_name, role, count(DISTINCT match_type_number) AS matches, min(event_date) AS first_date,
    max(event_date) AS last_date
FROM {sql.officials_sql("match_raw")} WHERE match_type_number IS NOT NULL GROUP BY ALL"""

CLEAN_LINEAGE = f"""
SELECT {LINEAGE_COLUMNS}, min(match_type_number) AS match_type_number, count(*) FILTER (part = 1) AS header_rows,
    count(*) FILTER (part = 2) AS player_rows, count(*) FILTER (part = 3) AS delivery_rows,
    count(DISTINCT part) = 3 AS is_complete
FROM (SELECT {LINEAGE_COLUMNS}, match_type_number, 1 AS part FROM match_details
    UNION ALL SELECT {LINEAGE_COLUMNS}, match_type_number, 2 FROM match_players
    UNION ALL SELECT {LINEAGE_COLUMNS}, match_type_number, 3 FROM deliveries)
GROUP BY {LINEAGE_COLUMNS}"""

LAYER_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT ({LINEAGE_COLUMNS})) AS documents,
        count(DISTINCT stg_file_hashkey) AS contents, min(stg_modified_ts) AS first_arrival,
        max(stg_modified_ts) AS last_arrival, min({date_expr}) AS first_event_date, max({date_expr}) AS last_event_date
            FROM {table}"""
    for table, date_expr in {
        "match_raw": "NULL::DATE",
        "match_details": "event_date",
        "match_players": "NULL::DATE",
        "deliveries": "NULL::DATE",
    }.items()
)

BATTER_RUNS = """
SELECT match_type_number, team_name, batter, sum(runs)::BIGINT AS total_runs
FROM deliveries GROUP BY ALL ORDER BY 1, 2, 3"""

TEAM_TOTALS = """
SELECT match_type_number, team_name, (sum(runs) + sum(extra_runs))::BIGINT AS total_runs
FROM deliveries GROUP BY ALL ORDER BY 1, 2"""

MATCH_INNINGS_TOTALS = f"""
SELECT match_type_number, first_team, second_team, match_result, COLUMNS('_by_team_')
FROM {sql.match_measures_sql("match_details", "deliveries")}"""

_LEGAL = "count(*) FILTER (extra_type IN ('wides', 'noballs')) = 0"


def _extra_runs_sql(kind: str) -> str:
    return f"coalesce(max(extra_runs) FILTER (extra_type = '{kind}'), 0)"


BALL_BY_BALL = f"""
SELECT {BALL_KEY}, (row_number() OVER (PARTITION BY match_type_number,
    innings_no ORDER BY over_no, delivery_no))::INT AS ball_no,
    max(team_name) AS team_name, max(bowler) AS bowler, max(batter) AS batter, max(non_striker) AS non_striker,
    max(runs) AS runs, max(extras) AS extras, max(total) AS total, {_extra_runs_sql("wides")} AS wides,
    {_extra_runs_sql("noballs")} AS noballs, {_extra_runs_sql("byes")} AS byes, {_extra_runs_sql("legbyes")} AS legbyes,
    {_extra_runs_sql("penalty")} AS penalty, count(DISTINCT player_out)::INT AS wickets, {_LEGAL} AS is_legal
FROM {FIRST_DELIVERIES_SQL} GROUP BY {BALL_KEY}"""

MATCH_SCORE_EXACT = f"""
SELECT match_type_number, team_name, count(*) AS balls, count(*) FILTER (legal) AS legal_balls,
    sum(runs)::BIGINT AS batter_runs, sum(extras)::BIGINT AS extra_runs,
    (sum(runs) + sum(extras))::BIGINT AS total_score,
    count(*) FILTER (runs = 4) AS fours, count(*) FILTER (runs = 6) AS sixes, sum(outs)::BIGINT AS wickets
FROM (SELECT {BALL_KEY}, team_name, coalesce(max(runs), 0) AS runs, coalesce(max(extras), 0) AS extras, {_LEGAL} AS legal,
    count(DISTINCT player_out) AS outs FROM {FIRST_DELIVERIES_SQL} GROUP BY ALL)
GROUP BY ALL"""

BATTING_SCORECARD = f"""
WITH rows AS {FIRST_DELIVERIES_SQL},
names AS (SELECT DISTINCT match_type_number, innings_no, unnest([batter, non_striker]) AS player_name FROM rows),
faced AS (
    SELECT {BALL_KEY}, batter AS player_name, coalesce(max(runs), 0) AS scored,
        count(*) FILTER (extra_type = 'wides') = 0 AS counts FROM rows GROUP BY ALL),
outs AS (
    SELECT match_type_number, innings_no, player_out AS player_name,
        last(player_out_kind ORDER BY over_no, delivery_no, player_out_kind) AS kind
    FROM rows WHERE player_out_kind IS NOT NULL GROUP BY ALL)
SELECT match_type_number, innings_no, player_name, coalesce(sum(scored), 0)::BIGINT AS runs,
    count(*) FILTER (counts) AS balls_faced, count(*) FILTER (scored = 4) AS fours,
    count(*) FILTER (scored = 6) AS sixes,
    coalesce(max(kind), 'not out') AS how_out
FROM names LEFT JOIN faced USING (match_type_number, innings_no, player_name)
    LEFT JOIN outs USING (match_type_number, innings_no, player_name)
WHERE player_name IS NOT NULL GROUP BY ALL"""

BOWLING_SCORECARD = f"""
SELECT match_type_number, innings_no, bowler, sum(legal)::BIGINT AS legal_balls,
    count(*) FILTER (legal >= 6 AND conceded = 0) AS maidens, sum(conceded)::BIGINT AS runs_conceded,
    sum(outs)::BIGINT AS wickets
FROM (SELECT match_type_number, innings_no, bowler, over_no,
    count(*) FILTER (legal) AS legal, sum(conceded) AS conceded,
        sum(outs) AS outs
    FROM (SELECT {BALL_KEY}, bowler, {_LEGAL} AS legal,
            coalesce(max(runs), 0)::BIGINT + {_extra_runs_sql("wides")} + {_extra_runs_sql("noballs")} AS conceded,
            count(DISTINCT player_out) FILTER (player_out_kind IN {BOWLER_WICKET_TYPES}) AS outs
        FROM {FIRST_DELIVERIES_SQL} GROUP BY ALL)
    GROUP BY ALL)
GROUP BY ALL"""

INNINGS_PROGRESS = f"""
SELECT *, 6 * score / nullif(legal_balls, 0) AS run_rate FROM (
    SELECT match_type_number, innings_no, over_no, sum(scored)::BIGINT AS over_runs, sum(outs)::BIGINT AS over_wickets,
        (sum(sum(scored)) OVER so_far)::BIGINT AS score, (sum(sum(outs)) OVER so_far)::BIGINT AS wickets,
        (sum(count(*) FILTER (legal)) OVER so_far)::BIGINT AS legal_balls
    FROM (SELECT {BALL_KEY}, coalesce(max(total), 0) AS scored, count(DISTINCT player_out) AS outs, {_LEGAL} AS legal
        FROM {FIRST_DELIVERIES_SQL} GROUP BY ALL)
    GROUP BY match_type_number, innings_no, over_no
    WINDOW so_far AS (PARTITION BY match_type_number, innings_no ORDER BY over_no))"""

PARTNERSHIPS = f"""
SELECT match_type_number, innings_no, stand_no, min(list_min(names)) AS player_a, max(list_max(names)) AS player_b,
    count(*) AS balls, sum(scored)::BIGINT AS runs, last(score ORDER BY over_no, delivery_no)::BIGINT AS end_score,
    NOT bool_or(wicket) AS unbroken
FROM (SELECT *, sum(scored) OVER so_far AS score, (1 + sum(wicket::INT) OVER so_far - wicket::INT)::INT AS stand_no
    FROM (SELECT {BALL_KEY}, coalesce(max(total), 0) AS scored, count(player_out) > 0 AS wicket,
        list(batter) || list(non_striker) AS names FROM {FIRST_DELIVERIES_SQL} GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY match_type_number, innings_no ORDER BY over_no, delivery_no))
GROUP BY ALL"""

FIELDING_RECORD = f"""
SELECT fielder, count(*) FILTER (player_out_kind = 'caught') AS catches,
    count(*) FILTER (player_out_kind = 'stumped') AS stumpings,
    count(*) FILTER (player_out_kind = 'run out') AS run_outs,
    count(*) AS dismissals
FROM (SELECT DISTINCT {BALL_KEY}, player_out, player_out_kind, {sql.text("listed", ".name")} AS fielder
    FROM (SELECT *, unnest({sql.items(sql.valid_json_sql("player_out_fielders"), "")}) AS listed FROM {FIRST_DELIVERIES_SQL}))
WHERE fielder IS NOT NULL GROUP BY ALL"""

_PICKED = "(SELECT DISTINCT match_type_number, country, player_name FROM match_players)"

PLAYER_TEAM_SPELLS = f"""
SELECT player_name, spell_no, country AS team_name, min(event_date) AS first_date, max(event_date) AS last_date,
    count(*) AS appearances
FROM (SELECT *, (sum(moved) OVER (PARTITION BY player_name ORDER BY event_date,
    match_type_number, country))::INT AS spell_no
    FROM (SELECT *, (country IS DISTINCT FROM
            lag(country) OVER (PARTITION BY player_name ORDER BY event_date, match_type_number, country))::INT AS moved
        FROM {_PICKED} JOIN {FIRST_HEADERS_SQL} USING (match_type_number) WHERE event_date IS NOT NULL))
GROUP BY ALL"""

TEAMMATE_PAIRS = f"""
SELECT country AS team_name, a.player_name AS player_a, b.player_name AS player_b, count(*) AS matches,
    count(*) FILTER (winner = country) AS wins
FROM {_PICKED} a JOIN {_PICKED} b USING (match_type_number, country) LEFT JOIN {FIRST_HEADERS_SQL} USING (match_type_number)
WHERE a.player_name < b.player_name GROUP BY ALL"""

_BALLS_IN_MATCHES = "stored_delivery_facts JOIN stored_match_facts USING (match_id)"
_BALLS_IN_FORMATS = f"{_BALLS_IN_MATCHES} JOIN stored_match_types USING (match_type_id)"
_RUNS = "coalesce(sum(runs), 0)::BIGINT"

VENUE_SIXES = f"""
SELECT venue_name, count(*) FILTER (runs = 6) AS total_sixes
FROM {_BALLS_IN_MATCHES} JOIN stored_venues USING (venue_id)
GROUP BY ALL HAVING total_sixes > 0 ORDER BY total_sixes DESC, venue_name"""

OVER_RUN_RATES = f"""
SELECT match_type, over_no, count(DISTINCT (match_id, team_id)) AS overs_bowled,
    ({_RUNS} + sum(extra_runs))::BIGINT AS total_runs, sum(extra_runs)::BIGINT AS extra_runs,
    count(*) FILTER (runs IN (4, 6)) AS boundaries, count(*) FILTER (player_out <> 'None') AS wickets,
    total_runs / overs_bowled AS runs_per_over
FROM {_BALLS_IN_FORMATS} GROUP BY match_type, over_no"""

DISMISSAL_CUBE = f"""
SELECT match_year, match_type, player_out_kind, count(*) AS dismissals, count(DISTINCT match_id) AS matches
FROM (SELECT *, year({MATCH_DATE_SQL})::INT AS match_year FROM {_BALLS_IN_FORMATS} WHERE player_out_kind <> 'None')
GROUP BY CUBE (match_year, match_type, player_out_kind) HAVING count(*) > 0"""


def _team(key: str) -> str:
    return f"(SELECT team_name FROM stored_teams t WHERE t.team_id = {key})"


def _player_name_sql(key: str) -> str:
    return f"(SELECT player_name FROM stored_players p WHERE p.player_id = {key})"


DASHBOARD_EXTRACT = f"""
SELECT match_id, {MATCH_DATE_SQL} AS event_date, match_type, venue_name, city, {_team("winner_team_id")} AS winner,
    {_team("d.team_id")} AS batting_team,
    {_team("CASE d.team_id WHEN team_a_id THEN team_b_id WHEN team_b_id THEN team_a_id END")} AS fielding_team,
    {_player_name_sql("bowler_id")} AS bowler, {_player_name_sql("batter_id")} AS batter, {_player_name_sql("non_striker_id")} AS non_striker,
    over_no, runs, extra_runs, extra_type, player_out_kind
FROM stored_delivery_facts d LEFT JOIN stored_match_facts USING (match_id)
    LEFT JOIN stored_match_types USING (match_type_id) LEFT JOIN stored_venues USING (venue_id)"""

BATTING_CAREER = """
SELECT *, runs / nullif(dismissals, 0) AS batting_average, 100 * runs / nullif(balls_faced, 0) AS strike_rate FROM (
    SELECT player_id, player_name, count(DISTINCT match_id) AS matches,
        coalesce(sum(runs) FILTER (batter_id = player_id), 0)::BIGINT AS runs,
        count(*) FILTER (batter_id = player_id AND extra_type <> 'wides') AS balls_faced,
        count(*) FILTER (batter_id = player_id AND runs = 4) AS fours,
        count(*) FILTER (batter_id = player_id AND runs = 6) AS sixes,
        count(*) FILTER (player_out = player_name AND player_out_kind <> 'retired hurt') AS dismissals
    FROM (SELECT *, batter_id AS player_id FROM stored_delivery_facts
        UNION ALL SELECT *, non_striker_id FROM stored_delivery_facts WHERE non_striker_id <> batter_id)
        JOIN stored_players USING (player_id)
    GROUP BY ALL)"""

BOWLING_CAREER = f"""
SELECT bowler_id, {_player_name_sql("bowler_id")} AS player_name, count(*) AS matches, sum(legal)::BIGINT AS legal_balls,
    sum(conceded)::BIGINT AS runs_conceded, sum(outs)::BIGINT AS wickets,
    6 * sum(conceded) / nullif(sum(legal), 0) AS economy,
    first(match_id ORDER BY outs DESC, conceded, match_id) AS best_match_id, max(outs) AS best_wickets,
    first(conceded ORDER BY outs DESC, conceded)::BIGINT AS best_runs
FROM (SELECT bowler_id, match_id, count(*) FILTER (extra_type NOT IN ('wides', 'noballs')) AS legal,
        {_RUNS} + sum(if(extra_type IN ('wides', 'noballs'), extra_runs, 0)) AS conceded,
        count(*) FILTER (player_out_kind IN {BOWLER_WICKET_TYPES}) AS outs
    FROM stored_delivery_facts GROUP BY ALL)
GROUP BY bowler_id"""

BATTER_BOWLER_MATCHUPS = f"""
SELECT *, 100 * runs / nullif(balls, 0) AS strike_rate FROM (
    SELECT batter_id, bowler_id, count(DISTINCT match_id) AS matches, count(*) FILTER (extra_type <> 'wides') AS balls,
        {_RUNS} AS runs, count(*) FILTER (runs IN (4, 6)) AS boundaries,
        count(*) FILTER (player_out_kind IN {BOWLER_WICKET_TYPES}) AS wickets
    FROM stored_delivery_facts GROUP BY ALL)"""

TOP_SCORERS_BY_YEAR = f"""
SELECT match_year, match_type,
    (row_number() OVER (PARTITION BY match_year, match_type ORDER BY runs DESC, batter_id))::INT
    AS place, batter_id, {_player_name_sql("batter_id")} AS player_name, runs, matches
FROM (SELECT year({MATCH_DATE_SQL})::INT AS match_year, match_type, batter_id, {_RUNS} AS runs,
    count(DISTINCT match_id) AS matches FROM {_BALLS_IN_FORMATS} GROUP BY ALL)
QUALIFY place <= 10"""

BATTER_FORM = f"""
SELECT batter_id, match_id, date_id, (row_number() OVER career)::INT AS match_no, runs,
    (sum(runs) OVER career)::BIGINT AS career_runs, avg(runs) OVER (career ROWS 4 PRECEDING) AS form_average,
    date_id - lag(date_id) OVER career AS days_since_previous
FROM (SELECT batter_id, match_id, date_id, {_RUNS} AS runs FROM {_BALLS_IN_MATCHES} GROUP BY ALL)
WINDOW career AS (PARTITION BY batter_id ORDER BY date_id, match_id)"""

HEAD_TO_HEAD = f"""
SELECT team_1_id, team_2_id, {_team("team_1_id")} AS team_1_name,
    {_team("team_2_id")} AS team_2_name, count(*) AS matches,
    count(*) FILTER (winner_team_id = team_1_id) AS team_1_wins,
    count(*) FILTER (winner_team_id = team_2_id) AS team_2_wins,
    last(match_id ORDER BY date_id, match_id) AS last_match_id,
    last(winner_team_id ORDER BY date_id, match_id) AS last_winner_team_id
FROM (SELECT *, least(team_a_id, team_b_id) AS team_1_id, greatest(team_a_id, team_b_id) AS team_2_id
    FROM stored_match_facts)
WHERE team_1_id <> team_2_id GROUP BY team_1_id, team_2_id"""

TEAM_YEAR_RECORD = f"""
SELECT team_id, year({MATCH_DATE_SQL})::INT AS match_year, count(*) AS matches,
    count(*) FILTER (winner_team_id = team_id) AS wins,
    count(*) FILTER (winner_team_id = opponent_id) AS losses, coalesce(sum(scored), 0)::BIGINT AS runs_for,
    coalesce(sum(conceded), 0)::BIGINT AS runs_against,
    list_max([length(streak) FOR streak IN string_split(
        string_agg(if(winner_team_id = team_id, 'W', ' '), '' ORDER BY date_id, match_id), ' ')]) AS longest_win_streak
FROM (SELECT *, unnest([team_a_id, team_b_id]) AS team_id, unnest([team_b_id, team_a_id]) AS opponent_id,
        unnest([total_score_by_team_a, total_score_by_team_b]) AS scored,
        unnest([total_score_by_team_b, total_score_by_team_a]) AS conceded
    FROM stored_match_facts WHERE team_a_id <> team_b_id)
GROUP BY team_id, match_year"""

TOSS_EFFECT = """
SELECT venue_id, venue_name, city, match_type, toss_decision, count(*) AS matches,
    count(*) FILTER (toss_winner_team_id = winner_team_id) AS toss_winner_wins,
    avg((toss_winner_team_id = winner_team_id)::INT) AS win_share,
    avg(total_score_by_team_a::BIGINT + total_score_by_team_b) AS average_match_runs
FROM stored_match_facts JOIN stored_venues USING (venue_id) JOIN stored_match_types USING (match_type_id)
GROUP BY ALL"""

# Exact baselines for the sketch-based estimates.
EXACT_DISTINCT_PLAYERS = f"""
SELECT coalesce(year, 'all') AS period, count(*) AS delivery_rows, count(DISTINCT batter_id) AS batters,
    count(DISTINCT bowler_id) AS bowlers, count(DISTINCT (batter_id, bowler_id)) AS matchups
FROM (SELECT *, strftime({MATCH_DATE_SQL}, '%Y') AS year FROM {_BALLS_IN_MATCHES})
GROUP BY ROLLUP (year) HAVING count(*) > 0"""

EXACT_SCORES = f"SELECT match_type, {_RUNS} AS score FROM {_BALLS_IN_FORMATS} GROUP BY match_type, match_id, batter_id"

EXACT_BATTER_ROWS = (
    "SELECT batter_id, count(*) AS row_count FROM stored_delivery_facts GROUP BY ALL"
)

LEAGUE_STANDINGS = f"""
WITH matches AS (
    FROM {FIRST_HEADERS_SQL} WHERE event_name IS NOT NULL AND season IS NOT NULL AND first_team != second_team),
scores AS (
    SELECT match_type_number, team_name, sum(runs)::BIGINT AS runs,
        if(sum(outs) >= 10 AND regexp_full_match(overs, '0*[1-9][0-9]*'), 6 * try_cast(overs AS BIGINT),
            count(*) FILTER (legal)) AS balls
    FROM (SELECT {BALL_KEY}, team_name, overs, coalesce(max(runs), 0) + coalesce(max(extras), 0) AS runs,
            {_LEGAL} AS legal, count(DISTINCT player_out) AS outs
        FROM deliveries JOIN matches USING (match_type_number, {LINEAGE_COLUMNS})
        WHERE innings_no IN (1, 2) AND match_result IN ('Result Declared', 'Tie') GROUP BY ALL)
    GROUP BY match_type_number, team_name, overs),
tables AS (
    SELECT event_name, season, side AS team_name, count(*) FILTER (winner = side) AS won,
        count(*) FILTER (winner = opponent) AS lost, count(*) - won - lost AS undecided, 2 * won + undecided AS points,
        coalesce(sum(own.runs), 0)::BIGINT AS runs_for, coalesce(sum(own.balls), 0)::BIGINT AS balls_for,
        coalesce(sum(other.runs), 0)::BIGINT AS runs_against, coalesce(sum(other.balls), 0)::BIGINT AS balls_against
    FROM (SELECT *, unnest([first_team, second_team]) AS side, unnest([second_team, first_team]) AS opponent
        FROM matches) m
        LEFT JOIN scores own ON own.match_type_number = m.match_type_number AND own.team_name = side
        LEFT JOIN scores other ON other.match_type_number = m.match_type_number AND other.team_name = opponent
    GROUP BY event_name, season, side)
SELECT *,
    6 * (runs_for * balls_against - runs_against * balls_for) / nullif(balls_for * balls_against, 0) AS net_run_rate,
    (row_number() OVER (
        PARTITION BY event_name, season ORDER BY points DESC, net_run_rate DESC NULLS LAST, team_name))::INT AS position
FROM tables"""
