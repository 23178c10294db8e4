"""DuckDB reference queries for testing the models' outputs and training data."""

from scorebook.operators.expected_sql import (
    BALL_KEY,
    FIRST_DELIVERIES_SQL,
    FIRST_HEADERS_SQL,
    MATCH_DATE_SQL,
)

TEAM_NETWORKS = """
WITH RECURSIVE members AS (SELECT DISTINCT country, player_name FROM match_players),
links AS (SELECT DISTINCT a.country AS one, b.country AS another FROM members a JOIN members b USING (player_name)),
reach(one, another) AS (
    SELECT one, another FROM links UNION SELECT r.one, l.another FROM reach r JOIN links l ON r.another = l.one)
SELECT one AS team_name, min(another) AS network_name, count(*) AS network_teams,
    (SELECT count(*) FROM members WHERE country = one
        AND player_name IN (SELECT player_name FROM members GROUP BY ALL HAVING count(*) > 1)) AS shared_names
FROM reach GROUP BY one"""

DECIDED_MATCHES = f"""
SELECT year({MATCH_DATE_SQL}) AS match_year, winner_team_id AS winner, team_a_id + team_b_id - winner_team_id AS loser
FROM stored_match_facts WHERE team_a_id <> team_b_id AND winner_team_id IN (team_a_id, team_b_id)"""

BALLS_FACED = """
SELECT batter_id, bowler_id, runs FROM stored_delivery_facts WHERE runs IS NOT NULL AND extra_type <> 'wides'"""

BATTER_SHARES = f"""
SELECT batter_id, count(*) AS balls, avg((runs = 0)::INT) AS dot_share, avg((runs = 4)::INT) AS four_share,
    avg((runs = 6)::INT) AS six_share
FROM ({BALLS_FACED}) GROUP BY ALL HAVING count(*) >= 60"""

_LIMITED_OVERS = f"""(SELECT match_type_number, event_date, winner, overs::DOUBLE AS overs FROM {FIRST_HEADERS_SQL}
    WHERE event_date IS NOT NULL AND regexp_full_match(overs, '[0-9]+'))"""

CHASE_CASES = f"""
WITH rows AS {FIRST_DELIVERIES_SQL}
SELECT DISTINCT match_type_number, over_no, winner = chaser AS chaser_won, year(event_date) < 2022 AS is_training
FROM rows JOIN {_LIMITED_OVERS} USING (match_type_number)
    JOIN (SELECT match_type_number, max(team_name) FILTER (innings_no = 2) AS chaser FROM rows
        GROUP BY ALL HAVING bool_or(innings_no = 1)) USING (match_type_number)
WHERE innings_no = 2 AND over_no < overs AND winner <> 'NA'"""

HALFWAY_CASES = f"""
SELECT match_type_number, coalesce(sum(scored) FILTER (over_no <= floor(overs / 2)), 0)::BIGINT AS halfway_score,
    sum(scored)::BIGINT AS final_score, overs, year(event_date) < 2022 AS is_training
FROM (SELECT {BALL_KEY}, coalesce(max(total), 0) AS scored FROM {FIRST_DELIVERIES_SQL} WHERE innings_no = 1 GROUP BY ALL)
    JOIN {_LIMITED_OVERS} USING (match_type_number)
GROUP BY match_type_number, overs, event_date HAVING bool_or(over_no = floor(overs / 2))"""
