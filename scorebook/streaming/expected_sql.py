"""DuckDB reference queries that compute the expected output of the streaming jobs for the tests."""

from scorebook.operators import expected_sql as sql
from scorebook.operators.expected_sql import LINEAGE_COLUMNS
from scorebook.plans.expected_sql import UNLOADED

RAW_SCHEDULED_LOAD = sql.load_audit_sql(sql.raw_rows_sql("load_path = 'stage'"))
RAW_AUTO_INGEST = sql.load_audit_sql(
    sql.raw_rows_sql(f"load_path = 'bucket' AND {UNLOADED}")
)

# For duplicate files, the recorded file metadata depends on which loader commits first.
RAW_TWO_PATH_CONTENT = f"SELECT * EXCLUDE (stg_file_name, stg_modified_ts) FROM ({sql.load_audit_sql(sql.raw_rows_sql())})"

MATCH_REVISION_UPSERT = f"""
SELECT match_type_number, {sql.integer_sql("meta", ".revision")} AS revision, {sql.date_sql("info", ".dates[0]")} AS event_date,
    {sql.text("info", ".venue")} AS venue, coalesce({sql.text("info", ".outcome.winner")}, 'NA') AS winner,
    coalesce(list_sum([{sql.integer_sql("runs", "", "INT")}
        FOR runs IN json_extract(innings, '$[*].overs[*].deliveries[*].runs.batter')]), 0)::BIGINT AS batter_runs,
    {LINEAGE_COLUMNS}
FROM {sql.parsed_rows_sql("match_raw")} WHERE match_type_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_type_number ORDER BY revision DESC NULLS LAST,
    stg_modified_ts DESC, stg_file_name DESC, stg_file_row_number DESC, stg_file_hashkey DESC) = 1"""

STREAM_VENUE_SIXES = """
SELECT venue_id, venue_name, city, count(*) AS delivery_rows, count(*) FILTER (runs = 4) AS fours,
    count(*) FILTER (runs = 6) AS sixes
FROM stored_delivery_facts JOIN stored_match_facts USING (match_id) JOIN stored_venues USING (venue_id) GROUP BY ALL"""

STREAM_WEEKLY_ARRIVALS = """
SELECT load_path, date_trunc('week', modified_ts)::DATE AS week_start, count(*) AS files,
    sum(strlen(file_text))::BIGINT AS total_bytes, count(*) FILTER (NOT json_valid(file_text)) AS malformed_files,
    max(modified_ts) AS last_arrival
FROM match_files GROUP BY ALL"""

STREAM_MATCH_SCORES = f"""
SELECT match_type_number, {LINEAGE_COLUMNS}, first_team, second_team,
    coalesce(sum(scored) FILTER (team_name = first_team), 0)::BIGINT AS first_team_runs,
    coalesce(sum(scored) FILTER (team_name = second_team), 0)::BIGINT AS second_team_runs, count(*) AS delivery_rows
FROM (SELECT DISTINCT * FROM match_details)
    JOIN (SELECT DISTINCT *, coalesce(runs, 0)::BIGINT + coalesce(extra_runs, 0) AS scored FROM deliveries)
    USING (match_type_number, {LINEAGE_COLUMNS})
GROUP BY ALL"""
