"""DuckDB reference queries that compute the expected results for the data quality tests."""

from scorebook.operators import expected_sql as sql
from scorebook.operators.expected_sql import (
    BALL_KEY,
    FIRST_DELIVERIES_SQL,
    FIRST_HEADERS_SQL,
    LINEAGE_COLUMNS,
    LOAD_ORDER,
)

CHECK_MATCH_KEY = f"""
SELECT match_type_number, count(*) AS row_count, count(DISTINCT ({LINEAGE_COLUMNS})) AS documents,
    count(DISTINCT content) AS versions, min(stg_modified_ts) AS first_arrival, max(stg_modified_ts) AS last_arrival
FROM (SELECT *, row(*COLUMNS(* EXCLUDE ({LINEAGE_COLUMNS}))) AS content FROM match_details)
GROUP BY ALL HAVING count(*) > 1 OR match_type_number IS NULL"""

HEADER_CORRECTIONS = f"""
SELECT match_type_number, last(stg_file_name ORDER BY {LOAD_ORDER}) AS latest_file, column_name,
    first(cell ORDER BY {LOAD_ORDER}) AS first_value, last(cell ORDER BY {LOAD_ORDER}) AS latest_value
FROM (SELECT match_type_number, {LINEAGE_COLUMNS}, COLUMNS(* EXCLUDE (match_type_number, {LINEAGE_COLUMNS}))::VARCHAR
    FROM match_details WHERE match_type_number IS NOT NULL)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (match_type_number, {LINEAGE_COLUMNS}))))
GROUP BY match_type_number, column_name HAVING first_value IS DISTINCT FROM latest_value"""

CHECK_CLEAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, match_type_number, count(*) AS orphan_rows, min(stg_file_name) AS first_file
    FROM {table} ANTI JOIN match_details USING (match_type_number) GROUP BY ALL"""
    for table in ("match_players", "deliveries")
)

_REFERENCES = {
    "stored_players": {"team_id": "team_id FROM stored_teams"},
    "stored_match_facts": {
        "referee_id": "referee_id FROM stored_referees",
        "match_type_id": "match_type_id FROM stored_match_types",
        "venue_id": "venue_id FROM stored_venues",
    }
    | dict.fromkeys(
        ("team_a_id", "team_b_id", "toss_winner_team_id", "winner_team_id"),
        "team_id FROM stored_teams",
    ),
    "stored_delivery_facts": {
        "match_id": "match_id FROM stored_match_facts",
        "team_id": "team_id FROM stored_teams",
    }
    | dict.fromkeys(
        ("bowler_id", "batter_id", "non_striker_id"), "player_id FROM stored_players"
    ),
}

CHECK_STAR_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) AS checked_rows, count(orphan) AS orphan_rows,
        count(DISTINCT orphan) AS orphan_keys
    FROM (SELECT CASE WHEN t.{column} NOT IN (SELECT {parent_keys}) THEN t.{column} END AS orphan FROM {table} t)"""
    for table, columns in _REFERENCES.items()
    for column, parent_keys in columns.items()
)

CHECK_NOT_NULL = f"""
WITH player_clean AS MATERIALIZED {sql.squad_candidates_sql("match_raw")},
delivery_clean AS MATERIALIZED {sql.delivery_candidates_sql("match_raw")}
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked_rows,
        count(*) - count({column}) AS null_rows FROM {table}"""
    for table, columns in {
        "player_clean": ("match_type_number", "country", "player_name"),
        "delivery_clean": (
            "match_type_number",
            "team_name",
            "over_no",
            "bowler",
            "batter",
        ),
    }.items()
    for column in columns
)

CHECK_NUMERIC_WIDTH = f"""
SELECT match_type_number, team_name, measure, measure_value,
    if(measure IN ('overs_played', 'wicket_lost'), 2, 3) AS max_digits
FROM (
    SELECT match_type_number, team_name, max(over_no)::BIGINT AS overs_played, count(player_out) AS wicket_lost,
        count(*) AS bowls_played, coalesce(sum(extras), 0)::BIGINT AS extra_bowls_played,
        coalesce(sum(extra_runs), 0)::BIGINT AS extra_runs_scored,
        (coalesce(sum(runs), 0) + coalesce(sum(extra_runs), 0))::BIGINT AS total_score
    FROM {FIRST_DELIVERIES_SQL} GROUP BY ALL)
UNPIVOT (measure_value FOR measure IN
    (overs_played, wicket_lost, bowls_played, extra_bowls_played, extra_runs_scored, total_score))
WHERE length(abs(measure_value)::VARCHAR) > max_digits"""

MATCH_FACT_EXCLUSIONS = f"""
WITH teams AS {sql.team_names_sql("match_details")}
SELECT match_id, reasons[1] AS reason, len(reasons)::INT AS reason_count FROM (
    SELECT match_type_number AS match_id, [reason FOR reason IN [
        if(bowled IS NULL, 'no_deliveries', NULL), if(event_date IS NULL, 'no_date', NULL),
        if(match_referee IS NULL, 'no_referee', NULL), if(first_team IS NULL OR second_team IS NULL, 'no_teams', NULL),
        if(match_type IS NULL, 'no_match_type', NULL), if(venue IS NULL, 'no_venue', NULL),
        if(city IS NULL, 'no_city', NULL), if(known_toss AND toss_decision IS NOT NULL, NULL, 'no_toss'),
        if(known_winner AND match_result IS NOT NULL, NULL, 'no_winner')] IF reason IS NOT NULL] AS reasons
    FROM (SELECT *, toss_winner IN (FROM teams) AS known_toss, winner IN (FROM teams) AS known_winner
        FROM {FIRST_HEADERS_SQL})
        LEFT JOIN (SELECT DISTINCT match_type_number, {LINEAGE_COLUMNS}, true AS bowled FROM deliveries)
        USING (match_type_number, {LINEAGE_COLUMNS}))
WHERE len(reasons) > 0"""

FACT_RECONCILIATION = """
SELECT match_id, CASE WHEN match_rows IS NULL THEN 'no_match_row' WHEN delivery_rows IS NULL THEN 'no_delivery_rows'
        WHEN match_rows <> delivery_rows THEN 'rows_differ'
        WHEN match_runs <> delivery_runs THEN 'runs_differ' END AS finding,
    match_rows, delivery_rows, match_runs, delivery_runs
FROM (SELECT match_id, coalesce(bowls_played_by_team_a, 0)::BIGINT + coalesce(bowls_played_by_team_b, 0) AS match_rows,
        coalesce(total_score_by_team_a, 0)::BIGINT + coalesce(total_score_by_team_b, 0) AS match_runs
    FROM stored_match_facts)
FULL JOIN (SELECT match_id, count(*) AS delivery_rows,
    (coalesce(sum(runs), 0) + sum(extra_runs))::BIGINT AS delivery_runs
    FROM stored_delivery_facts GROUP BY ALL) USING (match_id)
WHERE finding IS NOT NULL"""

CHECK_BALL_TOTALS = f"""
WITH rows AS {FIRST_DELIVERIES_SQL},
typed AS (
    SELECT {BALL_KEY}, sum(most) AS typed FROM (
        SELECT {BALL_KEY}, extra_type, max(extra_runs) AS most FROM rows WHERE extra_type IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT {BALL_KEY}, CASE WHEN runs::BIGINT + extras + total IS NULL THEN 'missing_runs'
        WHEN runs::BIGINT + extras <> total THEN 'total_differs' WHEN coalesce(typed, 0) <> extras THEN 'extras_differ'
    END AS finding, runs, extras, total, coalesce(typed, 0)::BIGINT AS typed_extras
FROM (SELECT {BALL_KEY}, max(runs) AS runs, max(extras) AS extras, max(total) AS total FROM rows GROUP BY ALL)
    LEFT JOIN typed USING ({BALL_KEY})
WHERE finding IS NOT NULL"""

UNLISTED_PLAYERS = """
SELECT match_type_number, player_name, count(DISTINCT (innings_no, over_no, delivery_no)) AS balls,
    match_type_number IN (SELECT match_type_number FROM match_players) AS has_squads
FROM (SELECT *, unnest([bowler, batter, non_striker]) AS player_name FROM deliveries)
    ANTI JOIN match_players USING (match_type_number, player_name)
WHERE player_name IS NOT NULL GROUP BY match_type_number, player_name"""

VENUE_NAME_VARIANTS = """
SELECT venue, base_name,
    first_value(venue) OVER (PARTITION BY base_name ORDER BY matches DESC, venue) AS preferred_name,
    matches
FROM (SELECT venue, lower(trim(split_part(venue, ',', 1), ' ')) AS base_name,
    count(DISTINCT match_type_number) AS matches
    FROM match_details WHERE venue IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY base_name) > 1"""
