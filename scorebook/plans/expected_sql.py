"""DuckDB reference queries that define the expected output of the batch jobs in tests."""

from scorebook.operators import expected_sql as sql
from scorebook.operators.expected_sql import (
    FIRST_DELIVERIES_SQL,
    FIRST_HEADERS_SQL,
    LINEAGE_COLUMNS,
)

UNLOADED = "sha256(file_text) NOT IN (SELECT stg_file_hashkey FROM match_raw)"

RAW_BULK_LOAD = sql.load_audit_sql(sql.raw_rows_sql(UNLOADED))

LOAD_REJECTS = f"""
SELECT file_name, 0 AS row_number, 'malformed' AS reason, sha256(file_text) AS content_key, modified_ts
FROM match_files WHERE NOT json_valid(file_text)
UNION ALL
SELECT file_name, row_number, reason, content_key, modified_ts
FROM {sql.documents_sql("match_files")} WHERE reason IS NOT NULL"""

MATCH_CLEAN = f"SELECT * FROM {sql.headers_sql('match_raw')}"
PLAYER_CLEAN = f"SELECT * FROM {sql.squads_sql('match_raw')}"
DELIVERY_CLEAN = f"SELECT * FROM {sql.deliveries('match_raw')}"

DATE_DIM = """
SELECT row_number() OVER (ORDER BY full_dt) AS date_id, full_dt, day(full_dt)::INT AS day, month(full_dt)::INT AS month,
    year(full_dt)::INT AS year, quarter(full_dt)::INT AS quarter, (isodow(full_dt) % 7 + 1)::INT AS dayofweek,
    day(full_dt)::INT AS dayofmonth, dayofyear(full_dt)::INT AS dayofyear, strftime(full_dt, '%a') AS dayofweekname,
    isodow(full_dt) >= 6 AS isweekend
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS full_dt
    FROM match_details)"""

_TEAMS = sql.team_names_sql("match_details")
_VENUES = """(SELECT DISTINCT venue AS venue_name, coalesce(city, 'NA') AS city
    FROM match_details WHERE venue IS NOT NULL)"""
_FORMATS = (
    "(SELECT DISTINCT match_type FROM match_details WHERE match_type IS NOT NULL)"
)
_OFFICIALS = f"(SELECT DISTINCT official_name AS referee_name FROM {sql.officials_sql('match_raw')})"


def _with_surrogate_keys(members_sql: str, key: str, order_by: str) -> str:
    return (
        f"SELECT row_number() OVER (ORDER BY {order_by}) AS {key}, * FROM {members_sql}"
    )


def _new_members_sql(
    members_sql: str, key: str, natural_key: str, dim_table: str
) -> str:
    return f"""SELECT (SELECT coalesce(max({key}), 0) FROM {dim_table}) + row_number() OVER (ORDER BY {natural_key}) AS {key}, *
        FROM (SELECT {natural_key} FROM {members_sql} EXCEPT SELECT {natural_key} FROM {dim_table})"""


TEAM_DIM = _with_surrogate_keys(_TEAMS, "team_id", "team_name")
PLAYER_DIM = _with_surrogate_keys(
    f"(SELECT DISTINCT team_id, team_name, player_name FROM match_players JOIN ({TEAM_DIM}) ON country = team_name)",
    "player_id",
    "team_id, player_name",
)
VENUE_DIM = _with_surrogate_keys(_VENUES, "venue_id", "venue_name, city")
MATCH_TYPE_DIM = _with_surrogate_keys(_FORMATS, "match_type_id", "match_type")
REFEREE_DIM = _with_surrogate_keys(_OFFICIALS, "referee_id", "referee_name")

TEAM_DIM_INCREMENT = _new_members_sql(_TEAMS, "team_id", "team_name", "stored_teams")
PLAYER_DIM_INCREMENT = _new_members_sql(
    "match_players JOIN stored_teams ON country = team_name",
    "player_id",
    "team_id, player_name",
    "stored_players",
)
VENUE_DIM_INCREMENT = _new_members_sql(
    _VENUES, "venue_id", "venue_name, city", "stored_venues"
)
REFEREE_DIM_INCREMENT = _new_members_sql(
    _OFFICIALS, "referee_id", "referee_name", "stored_referees"
)

MATCH_FACT = f"""
SELECT match_type_number AS match_id, event_date, match_referee AS referee_name, first_team AS team_a,
    second_team AS team_b, match_type, venue AS venue_name, city, 50 AS total_overs, 6 AS balls_per_over,
    COLUMNS('_by_team_'), toss_winner, toss_decision, match_result, winner
FROM {sql.fact_matches_sql("match_details", "deliveries")}"""

_BALL_MEASURES = """over_no, runs, coalesce(extra_runs, 0) AS extra_runs, coalesce(extra_type, 'None') AS extra_type,
    coalesce(player_out, 'None') AS player_out, coalesce(player_out_kind, 'None') AS player_out_kind"""

DELIVERY_FACT = f"""
WITH players AS (SELECT DISTINCT country, player_name FROM match_players WHERE country IN {_TEAMS})
SELECT match_type_number AS match_id, team_name, bowler, w.country AS bowler_team, batter, b.country AS batter_team,
    non_striker, n.country AS non_striker_team, {_BALL_MEASURES}
FROM {FIRST_DELIVERIES_SQL}, players w, players b, players n
WHERE team_name IN {_TEAMS} AND bowler = w.player_name AND batter = b.player_name AND non_striker = n.player_name"""


def _team_key(name: str) -> str:
    return f"(SELECT team_id FROM stored_teams WHERE team_name = m.{name})"


_DATE_KEY = "(event_date - DATE '2014-12-31')::BIGINT"
_REFEREE_KEY = (
    "(SELECT referee_id FROM stored_referees WHERE referee_name = m.match_referee)"
)
_FORMAT_KEY = (
    "(SELECT match_type_id FROM stored_match_types s WHERE s.match_type = m.match_type)"
)


def _venue_key(city: str) -> str:
    return f"(SELECT venue_id FROM stored_venues s WHERE venue_name = m.venue AND s.city = {city})"


MATCH_FACT_INCREMENT = f"""
SELECT * FROM (
    SELECT match_type_number AS match_id, {_DATE_KEY} AS date_id, {_REFEREE_KEY} AS referee_id,
        {_team_key("first_team")} AS team_a_id, {_team_key("second_team")} AS team_b_id, {_FORMAT_KEY} AS match_type_id,
        {_venue_key("m.city")} AS venue_id, 50 AS total_overs, 6 AS balls_per_over, COLUMNS('_by_team_'),
        {_team_key("toss_winner")} AS toss_winner_team_id, toss_decision, match_result,
        {_team_key("winner")} AS winner_team_id
    FROM {sql.match_measures_sql("match_details", "deliveries")} m)
WHERE COLUMNS('_id$|toss_decision|match_result') IS NOT NULL
    AND match_id NOT IN (SELECT match_id FROM stored_match_facts)"""

DELIVERY_FACT_INCREMENT = f"""
SELECT match_type_number AS match_id, t.team_id, w.player_id AS bowler_id, b.player_id AS batter_id,
    n.player_id AS non_striker_id, {_BALL_MEASURES}
FROM {FIRST_DELIVERIES_SQL} d, stored_teams t, stored_players w, stored_players b, stored_players n
WHERE d.team_name = t.team_name AND bowler = w.player_name AND batter = b.player_name AND non_striker = n.player_name
    AND match_type_number NOT IN (SELECT match_id FROM stored_delivery_facts)"""

MATCH_FACT_REFEREE_BACKFILL = f"""
SELECT match_id, coalesce(r.referee_id, f.referee_id) AS referee_id, r.referee_id IS NOT NULL AS updated
FROM stored_match_facts f LEFT JOIN {FIRST_HEADERS_SQL} ON match_id = match_type_number
    LEFT JOIN stored_referees r ON referee_name = match_referee
WHERE f.referee_id NOT IN (SELECT referee_id FROM stored_referees)"""

MATCH_FACT_ALL_MATCHES = f"""
SELECT match_type_number AS match_id, coalesce({_DATE_KEY}, -1) AS date_id, coalesce({_REFEREE_KEY}, -1) AS referee_id,
    coalesce({_team_key("first_team")}, -1) AS team_a_id, coalesce({_team_key("second_team")}, -1) AS team_b_id,
    coalesce({_FORMAT_KEY}, -1) AS match_type_id, coalesce({_venue_key("coalesce(m.city, 'NA')")}, -1) AS venue_id,
    coalesce({_team_key("toss_winner")}, -1) AS toss_winner_team_id,
    coalesce({_team_key("winner")}, -1) AS winner_team_id,
    toss_decision, match_result
FROM {FIRST_HEADERS_SQL} m"""


def _squad_key(team: str, name: str) -> str:
    return f"""coalesce((SELECT player_id FROM stored_players JOIN stored_teams t USING (team_id)
        WHERE t.team_name = m.{team} AND player_name = m.{name}), -1)"""


DELIVERY_FACT_BY_SQUAD = f"""
SELECT match_type_number AS match_id, coalesce({_team_key("team_name")}, -1) AS team_id,
    {_squad_key("fielding", "bowler")} AS bowler_id, {_squad_key("team_name", "batter")} AS batter_id,
    {_squad_key("team_name", "non_striker")} AS non_striker_id, innings_no, delivery_no, {_BALL_MEASURES}
FROM (SELECT d.*, CASE team_name WHEN first_team THEN second_team WHEN second_team THEN first_team END AS fielding
    FROM {FIRST_DELIVERIES_SQL} d
        LEFT JOIN (SELECT DISTINCT * FROM match_details) USING (match_type_number, {LINEAGE_COLUMNS})) m"""

STAR_INCREMENT = f"""
WITH teams AS (SELECT team_name FROM stored_teams UNION SELECT team_name FROM {_TEAMS}),
players AS (
    SELECT player_name, count(*) AS namesakes FROM (
        SELECT coalesce(team_name, 'key ' || team_id), player_name
        FROM stored_players LEFT JOIN stored_teams USING (team_id)
        UNION SELECT country, player_name FROM match_players WHERE country IN (FROM teams))
    GROUP BY ALL),
matches AS (
    SELECT match_type_number AS match_id, * FROM {sql.match_measures_sql("match_details", "deliveries")}
    WHERE COLUMNS('^(event_date|match_referee|match_type|venue|city|toss_decision|match_result)$') IS NOT NULL
        AND first_team IN (FROM teams) AND second_team IN (FROM teams) AND toss_winner IN (FROM teams)
        AND winner IN (FROM teams) AND match_type_number NOT IN (SELECT match_id FROM stored_match_facts)),
balls AS (
    SELECT match_type_number AS match_id, sum(w.namesakes * b.namesakes * n.namesakes)::BIGINT AS delivery_rows
    FROM {FIRST_DELIVERIES_SQL}, players w, players b, players n
    WHERE team_name IN (FROM teams) AND bowler = w.player_name
        AND batter = b.player_name AND non_striker = n.player_name
        AND match_type_number NOT IN (SELECT match_id FROM stored_delivery_facts)
    GROUP BY ALL)
SELECT match_id, venue IS NOT NULL AS in_match_fact, first_team AS team_a, second_team AS team_b, venue AS venue_name,
    total_score_by_team_a AS score_a, total_score_by_team_b AS score_b, coalesce(delivery_rows, 0) AS delivery_rows
FROM matches FULL JOIN balls USING (match_id)"""

# CTEs for the raw and clean tables derived from the landing files, and the matches included in the match fact.
LOADED_LAYERS = f"""
raw AS MATERIALIZED {sql.raw_rows_sql()},
headers AS MATERIALIZED {sql.headers_sql("raw")},
squads AS MATERIALIZED {sql.squads_sql("raw")},
clean_balls AS MATERIALIZED {sql.deliveries("raw")},
matches AS MATERIALIZED {sql.fact_matches_sql("headers", "clean_balls")}"""

OVERVIEW_COLUMNS = """match_type_number AS match_id, event_date, match_type, venue AS venue_name, city,
    match_referee AS referee_name, first_team AS team_a, second_team AS team_b,
    winner, total_score_by_team_a AS score_a,
    total_score_by_team_b AS score_b, wicket_lost_by_team_a AS wickets_a, wicket_lost_by_team_b AS wickets_b,
    coalesce(delivery_rows, 0) AS delivery_rows"""

FULL_REFRESH = f"""
WITH {LOADED_LAYERS},
players AS (
    SELECT player_name, count(DISTINCT country) AS namesakes FROM squads
    WHERE country IN {sql.team_names_sql("headers")} GROUP BY ALL),
balls AS (
    SELECT match_type_number, sum(w.namesakes * b.namesakes * n.namesakes)::BIGINT AS delivery_rows
    FROM {sql.first_document_rows_sql("clean_balls")}, players w, players b, players n
    WHERE team_name IN {sql.team_names_sql("headers")}
        AND bowler = w.player_name AND batter = b.player_name AND non_striker = n.player_name
    GROUP BY ALL)
SELECT {OVERVIEW_COLUMNS} FROM matches LEFT JOIN balls USING (match_type_number)"""


def _file_format_sql(name: str, null_tokens: str, file_filter: str) -> str:
    def row_count_sql(table: str) -> str:
        return f"(SELECT count(*) FROM {table} WHERE ({LINEAGE_COLUMNS}) = raw.lineage)"

    return f"""(WITH raw AS MATERIALIZED (SELECT *, ({LINEAGE_COLUMNS}) AS lineage FROM {sql.raw_rows_sql(file_filter)}),
        squads AS MATERIALIZED {sql.squads_sql("raw")}, balls AS MATERIALIZED {sql.deliveries("raw")}
        SELECT '{name}' AS format_name, stg_file_name, stg_file_row_number,
            {sql.text("meta", ".created")} AS created_text, {sql.text("info", ".dates[0]")} AS date_text,
            match_type_number, match_stage, city, match_result, winner, match_referee,
            {row_count_sql("squads")} AS player_rows, {row_count_sql("balls")} AS delivery_rows
        FROM raw JOIN {sql.headers_sql("raw")} USING ({LINEAGE_COLUMNS}))""".replace(
        sql.NULL_TOKENS, null_tokens
    )


FILE_FORMAT_LOAD = f"""{_file_format_sql("standard", sql.NULL_TOKENS, "true")} UNION ALL
{_file_format_sql("custom", "('N/A', 'n/a', 'TBC', 'unknown')", f"json_type({sql.valid_json_sql('file_text')}) = 'OBJECT'")}"""

STAR_CORRECTION = f"""
WITH loaded AS (
    SELECT match_id, coalesce(revision, 1) AS revision
    FROM (SELECT match_id FROM stored_match_facts UNION SELECT match_id FROM stored_delivery_facts)
        LEFT JOIN stored_revisions USING (match_id)),
latest AS (
    SELECT *, {sql.integer_sql("meta", ".revision")} AS new_revision FROM {sql.parsed_rows_sql("match_corrections")}
    QUALIFY row_number() OVER (
        PARTITION BY match_type_number ORDER BY new_revision DESC NULLS LAST, ({sql.LOAD_ORDER}) DESC) = 1),
applied AS MATERIALIZED (FROM latest JOIN loaded ON match_id = match_type_number AND new_revision > revision),
headers AS MATERIALIZED {sql.headers_sql("applied")},
clean_balls AS MATERIALIZED (SELECT DISTINCT * FROM {sql.deliveries("applied")}),
teams AS (SELECT team_name FROM stored_teams UNION FROM {sql.team_names_sql("headers")}),
players AS (
    SELECT coalesce(team_name, 'key ' || team_id) AS team, player_name
    FROM stored_players LEFT JOIN stored_teams USING (team_id)
    UNION SELECT country, player_name FROM {sql.squads_sql("applied")} WHERE country IN (FROM teams)),
matches AS (
    SELECT match_type_number AS match_id, first_team AS team_a, second_team AS team_b, winner, venue AS venue_name,
        match_referee AS referee_name, total_score_by_team_a AS score_a, total_score_by_team_b AS score_b
    FROM {sql.match_measures_sql("headers", "clean_balls")}
    WHERE COLUMNS('^(event_date|match_referee|match_type|venue|city|toss_decision|match_result)$') IS NOT NULL
        AND COLUMNS('^(first_team|second_team|toss_winner|winner)$') IN (FROM teams)
    UNION ALL
    SELECT match_id, a.team_name, b.team_name, w.team_name, venue_name, referee_name,
        total_score_by_team_a, total_score_by_team_b
    FROM stored_match_facts LEFT JOIN stored_venues USING (venue_id) LEFT JOIN stored_referees USING (referee_id)
        LEFT JOIN stored_teams a ON a.team_id = team_a_id LEFT JOIN stored_teams b ON b.team_id = team_b_id
        LEFT JOIN stored_teams w ON w.team_id = winner_team_id ANTI JOIN applied USING (match_id)),
balls AS (
    SELECT match_id, count(*) AS n, sum(coalesce(runs, 0) + coalesce(extra_runs, 0))::BIGINT AS scored FROM (
        SELECT match_id, runs, extra_runs FROM stored_delivery_facts ANTI JOIN applied USING (match_id)
        UNION ALL
        SELECT match_type_number, runs, extra_runs FROM clean_balls, players w, players b, players n
        WHERE team_name IN (FROM teams)
            AND bowler = w.player_name AND batter = b.player_name AND non_striker = n.player_name)
    GROUP BY ALL)
SELECT match_id, coalesce(new_revision, loaded.revision) AS revision, new_revision IS NOT NULL AS corrected,
    matches.match_id IS NOT NULL AS in_match_fact, matches.* EXCLUDE (match_id),
    coalesce(n, 0) AS delivery_rows, coalesce(scored, 0) AS delivery_runs
FROM loaded LEFT JOIN applied USING (match_id) LEFT JOIN matches USING (match_id) LEFT JOIN balls USING (match_id)"""


def _rekeyed_dimension_sql(
    table: str,
    key: str,
    order: str,
    match_fks: str,
    delivery_fks: str,
    join_clause: str = "",
) -> str:
    def reference_count_sql(fact_table: str, fk_columns: str) -> str:
        return f"(SELECT count(*) FROM (SELECT unnest([{fk_columns}]) AS used FROM {fact_table}) WHERE used = old_id)"

    return f"""SELECT *, {reference_count_sql("stored_match_facts", match_fks)} AS match_references,
            {reference_count_sql("stored_delivery_facts", delivery_fks)} AS delivery_references
        FROM (SELECT '{table}' AS table_name, {key} AS old_id, row_number() OVER (ORDER BY {order}, {key}) AS new_id
            FROM {table} {join_clause})"""


STAR_REKEY = " UNION ALL ".join(
    [
        _rekeyed_dimension_sql(
            "stored_teams",
            "team_id",
            "team_name",
            "team_a_id, team_b_id, toss_winner_team_id, winner_team_id",
            "team_id",
        ),
        _rekeyed_dimension_sql(
            "stored_players",
            "player_id",
            "team_name NULLS LAST, player_name",
            "",
            "bowler_id, batter_id, non_striker_id",
            "LEFT JOIN stored_teams USING (team_id)",
        ),
        _rekeyed_dimension_sql(
            "stored_venues", "venue_id", "venue_name, city", "venue_id", ""
        ),
        _rekeyed_dimension_sql(
            "stored_referees", "referee_id", "referee_name", "referee_id", ""
        ),
        _rekeyed_dimension_sql(
            "stored_match_types", "match_type_id", "match_type", "match_type_id", ""
        ),
    ]
)
