"""Shared DuckDB SQL fragments for computing expected job output independently of Spark.

Each package defines its reference queries in its own ``expected_sql`` module, and the tests compare job output
against them. The queries read the plain Parquet tables through views named after their files.
"""

LINEAGE_COLUMNS = (
    "stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts"
)
LOAD_ORDER = "stg_modified_ts, stg_file_name, stg_file_row_number, stg_file_hashkey"
BALL_KEY = "match_type_number, innings_no, over_no, delivery_no"
BOWLER_WICKET_TYPES = (
    "('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')"
)
NULL_TOKENS = r"('', 'null', '\n')"
MATCH_DATE_SQL = "(DATE '2015-01-01' + (date_id - 1)::INT)"


def valid_json_sql(column: str) -> str:
    return f"(CASE WHEN json_valid({column}) THEN {column} END)::JSON"


def text(value: str, path: str) -> str:
    extracted = f"json_extract_string({value}, '${path}')"
    return f"(CASE WHEN {extracted} NOT IN {NULL_TOKENS} THEN {extracted} END)"


def integer_sql(value: str, path: str, sql_type: str = "BIGINT") -> str:
    return f"try_cast(nullif(regexp_extract({text(value, path)}, '^\\s*[-+]?[0-9]+\\s*$'), '') AS {sql_type})"


def date_sql(value: str, path: str) -> str:
    return f"try_cast(nullif(regexp_extract({text(value, path)}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'), '') AS DATE)"


def items(value: str, path: str) -> str:
    return f"coalesce(json_extract({value}, '${path}[*]'), [])"


def entries_sql(value: str, path: str) -> str:
    """Return SQL that lists a JSON object's (key, value) pairs. Non-objects yield an empty list."""
    return (
        f"CASE WHEN json_type({value}, '${path}') = 'OBJECT'"
        f" THEN list_zip(json_keys({value}, '${path}'), json_extract({value}, '${path}.*')) ELSE [] END"
    )


def json_type_sql(value: str, path: str) -> str:
    return f"""CASE json_type({value}, '${path}') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' END"""


def first_document_rows_sql(table: str) -> str:
    """Return SQL for the distinct rows of each match's first document, excluding null match keys."""
    return f"""(SELECT DISTINCT * FROM {table} WHERE match_type_number IS NOT NULL
        QUALIFY dense_rank() OVER (PARTITION BY match_type_number ORDER BY {LOAD_ORDER}) = 1)"""


FIRST_HEADERS_SQL = first_document_rows_sql("match_details")
FIRST_DELIVERIES_SQL = first_document_rows_sql("deliveries")


def documents_sql(files: str) -> str:
    """Return SQL for one row per document in the valid JSON files, with its rejection reason, if any."""
    return f"""(SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(document, '$.meta') IS DISTINCT FROM 'OBJECT' THEN 'bad_meta'
            WHEN json_type(document, '$.info') IS DISTINCT FROM 'OBJECT' THEN 'bad_info'
            WHEN json_type(document, '$.innings') IS DISTINCT FROM 'ARRAY' THEN 'bad_innings' END AS reason
        FROM (SELECT file_name, modified_ts, content_key, unnest(listed) AS document,
                generate_subscripts(listed, 1)::INT AS row_number
            FROM (SELECT file_name, modified_ts, sha256(file_text) AS content_key,
                    CASE WHEN json_type({valid_json_sql("file_text")}) = 'ARRAY' THEN {items(valid_json_sql("file_text"), "")}
                        ELSE [{valid_json_sql("file_text")}] END AS listed
                FROM {files} WHERE json_valid(file_text))))"""


def raw_rows_sql(predicate: str = "true") -> str:
    """Return SQL for the raw rows produced by loading the files that match ``predicate``."""
    deduplicated_files = f"""(SELECT * FROM match_files WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY file_text ORDER BY modified_ts, file_name) = 1)"""
    return f"""(SELECT file_name AS stg_file_name, row_number AS stg_file_row_number,
            content_key AS stg_file_hashkey, modified_ts AS stg_modified_ts,
            document -> 'meta' AS meta, document -> 'info' AS info, document -> 'innings' AS innings
        FROM {documents_sql(deduplicated_files)} WHERE reason IS NULL)"""


def parsed_rows_sql(raw: str) -> str:
    return f"""(SELECT {LINEAGE_COLUMNS}, {valid_json_sql("meta")} AS meta, {valid_json_sql("info")} AS info, {valid_json_sql("innings")} AS innings,
        {integer_sql(valid_json_sql("info"), ".match_type_number")} AS match_type_number FROM {raw})"""


def load_audit_sql(raw: str) -> str:
    return f"SELECT {LINEAGE_COLUMNS}, match_type_number, json_array_length(innings)::INT AS innings_count FROM {parsed_rows_sql(raw)}"


def headers_sql(raw: str) -> str:
    text_fields = (
        "match_type",
        "season",
        "team_type",
        "overs",
        "city",
        "venue",
        "gender",
    )
    winner = text("info", ".outcome.winner")
    result = text("info", ".outcome.result")
    return f"""(SELECT match_type_number, {text("info", ".event.name")} AS event_name,
            coalesce({text("info", ".event.match_number")}, {text("info", ".event.stage")}, 'NA') AS match_stage,
            {date_sql("info", ".dates[0]")} AS event_date, year(event_date)::INT AS event_year,
            month(event_date)::INT AS event_month, day(event_date)::INT AS event_day,
            {", ".join(f"{text('info', '.' + name)} AS {name}" for name in text_fields)},
            {text("info", ".teams[0]")} AS first_team, {text("info", ".teams[1]")} AS second_team,
            CASE WHEN {winner} IS NOT NULL THEN 'Result Declared'
                ELSE coalesce(MAP {{'tie': 'Tie', 'no result': 'No Result'}}[{result}], {result}) END AS match_result,
            coalesce({winner}, 'NA') AS winner, {text("info", ".toss.winner")} AS toss_winner,
            array_to_string([upper(word[1]) || lower(word[2:])
                FOR word IN string_split({text("info", ".toss.decision")}, ' ')], ' ') AS toss_decision,
            {text("info", ".officials.match_referees[0]")} AS match_referee, {LINEAGE_COLUMNS}
        FROM {parsed_rows_sql(raw)})"""


def squad_candidates_sql(raw: str) -> str:
    return f"""(SELECT match_type_number, country, {text("name", "")} AS player_name, {LINEAGE_COLUMNS}
        FROM (SELECT *, squad[1] AS country, unnest({items("squad[2]", "")}) AS name
            FROM (SELECT match_type_number, {LINEAGE_COLUMNS}, unnest({entries_sql("info", ".players")}) AS squad
                FROM {parsed_rows_sql(raw)})))"""


def squads_sql(raw: str) -> str:
    return f"(SELECT * FROM {squad_candidates_sql(raw)} WHERE match_type_number IS NOT NULL AND player_name IS NOT NULL)"


def officials_sql(raw: str) -> str:
    roles_by_path = {
        "match_referees[0]": "referee",
        "reserve_umpires[0]": "reserve",
        "tv_umpires[0]": "tv",
    }
    roles_by_path |= {"umpires[0]": "umpire", "umpires[1]": "umpire"}
    union_sql = " UNION ALL ".join(
        f"""SELECT match_type_number, {date_sql("info", ".dates[0]")} AS event_date,
            {text("info", ".officials." + path)} AS official_name, '{role}' AS role FROM {parsed_rows_sql(raw)}"""
        for path, role in roles_by_path.items()
    )
    return f"(SELECT * FROM ({union_sql}) WHERE official_name IS NOT NULL)"


def innings_sql(raw: str) -> str:
    return f"""(SELECT match_type_number, {LINEAGE_COLUMNS}, innings_no, {text("item", ".team")} AS team_name,
            {items("item", ".overs")} AS overs
        FROM (SELECT match_type_number, {LINEAGE_COLUMNS}, unnest({items("innings", "")}) AS item,
            generate_subscripts({items("innings", "")}, 1)::INT AS innings_no FROM {parsed_rows_sql(raw)}))"""


def overs(raw: str) -> str:
    return f"""(SELECT * EXCLUDE (item), try_cast({integer_sql("item", ".over")} + 1 AS INT) AS over_no,
            {items("item", ".deliveries")} AS balls
        FROM (SELECT * EXCLUDE (overs), unnest(overs) AS item, generate_subscripts(overs, 1)::INT AS over_position
            FROM {innings_sql(raw)}))"""


def balls_with_extras_sql(raw: str) -> str:
    return f"""(SELECT * EXCLUDE (ball, extra),
            {text("ball", ".bowler")} AS bowler, {text("ball", ".batter")} AS batter,
            {text("ball", ".non_striker")} AS non_striker, {integer_sql("ball", ".runs.batter", "INT")} AS runs,
            {integer_sql("ball", ".runs.extras", "INT")} AS extras, {integer_sql("ball", ".runs.total", "INT")} AS total,
            extra[1] AS extra_type, {integer_sql("extra[2]", "", "INT")} AS extra_runs,
            {items("ball", ".wickets")} AS wickets
        FROM (SELECT * EXCLUDE (typed), unnest(list_resize(typed, greatest(len(typed), 1))) AS extra
            FROM (SELECT *, {entries_sql("ball", ".extras")} AS typed
                FROM (SELECT * EXCLUDE (balls), unnest(balls) AS ball, generate_subscripts(balls, 1)::INT AS delivery_no
                    FROM {overs(raw)}))))"""


def delivery_candidates_sql(raw: str) -> str:
    normalized_fielders = f"""['{{' || coalesce(array_to_string([
        to_json(entry[1])::VARCHAR || ':' || coalesce(entry[2]::VARCHAR, 'null')
        FOR entry IN list_sort({entries_sql("fielder", "")})], ','), '') || '}}'
        FOR fielder IN {items("wicket", ".fielders")}]"""
    return f"""(SELECT match_type_number, team_name, innings_no, over_no, delivery_no, bowler, batter, non_striker,
            runs, extras, total, extra_type, extra_runs, {text("wicket", ".player_out")} AS player_out,
            {text("wicket", ".kind")} AS player_out_kind,
            CASE WHEN json_type(wicket, '$.fielders') = 'ARRAY'
                THEN '[' || coalesce(array_to_string({normalized_fielders}, ','), '') || ']' END AS player_out_fielders,
                {LINEAGE_COLUMNS}
        FROM (SELECT *, unnest(list_resize(wickets, greatest(len(wickets), 1))) AS wicket
            FROM {balls_with_extras_sql(raw)}))"""


def deliveries(raw: str) -> str:
    return f"""(SELECT * FROM {delivery_candidates_sql(raw)}
        WHERE COLUMNS('^(match_type_number|team_name|over_no|bowler|batter)$') IS NOT NULL)"""


def team_names_sql(headers: str) -> str:
    return f"""(SELECT DISTINCT team_name FROM (SELECT unnest([first_team, second_team]) AS team_name FROM {headers})
        WHERE team_name IS NOT NULL)"""


def _team_measures_sql(side: str, team_column: str) -> str:
    def team_sum_sql(column: str) -> str:
        return f"sum(if(team_name = {team_column}, {column}, 0))::BIGINT"

    measures = {
        "overs_played": f"max(if(team_name = {team_column}, over_no, 0))::BIGINT",
        "bowls_played": f"count(*) FILTER (team_name = {team_column})",
        "extra_bowls_played": team_sum_sql("extras"),
        "extra_runs_scored": team_sum_sql("extra_runs"),
        "fours": "0::BIGINT",
        "sixes": "0::BIGINT",
        "total_score": f"{team_sum_sql('runs')} + {team_sum_sql('extra_runs')}",
        "wicket_lost": f"count(player_out) FILTER (team_name = {team_column})",
    }
    return ", ".join(
        f"{sql} AS {name}_by_team_{side}" for name, sql in measures.items()
    )


def match_measures_sql(headers: str, deliveries: str) -> str:
    """Return SQL for each match's first header with both teams' measures, if that document has deliveries."""
    return f"""(SELECT h.*, {_team_measures_sql("a", "first_team")}, {_team_measures_sql("b", "second_team")}
        FROM {first_document_rows_sql(headers)} h JOIN (SELECT DISTINCT * FROM {deliveries}) USING (match_type_number, {LINEAGE_COLUMNS})
        GROUP BY ALL)"""


def fact_matches_sql(headers: str, deliveries: str) -> str:
    """Return SQL for the match summaries that have every value required by the match fact."""
    roles = ("first_team", "second_team", "toss_winner", "winner")
    all_teams_known = " AND ".join(
        f"{role} IN {team_names_sql(headers)}" for role in roles
    )
    return f"""(SELECT * FROM {match_measures_sql(headers, deliveries)} WHERE {all_teams_known}
        AND COLUMNS('^(event_date|match_referee|match_type|venue|city|toss_decision|match_result)$') IS NOT NULL)"""
