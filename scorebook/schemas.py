"""Warehouse table definitions: columns, keys and constraints."""

from dataclasses import dataclass, field, replace

RAW_LAYER = "raw"
CLEAN_LAYER = "clean"
STAR_LAYER = "star"
MART_LAYER = "marts"

MATCH_KEY = "match_type_number"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema, keys and constraints of a table.

    Rows that violate ``not_null`` are quarantined on write. Other violations are reported by
    :mod:`scorebook.quality.constraints` and never cause rows to be dropped.
    """

    name: str
    layer: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    references: dict[str, "TableSpec"] = field(default_factory=dict)
    max_digits: dict[str, int] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    write_options: dict[str, int] = field(default_factory=dict)
    # Extra columns that record why a row was quarantined.
    remarks: dict[str, str] = field(default_factory=dict)
    # The table's name in a directory of plain Parquet tables.
    plain_name: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the given data type."""
    return dict.fromkeys(names, data_type)


# Source lineage. Rows with the same values in these four columns belong to the same document.
LINEAGE_COLUMNS = {
    "stg_file_name": "string",
    "stg_file_row_number": "int",
    "stg_file_hashkey": "string",
    "stg_modified_ts": "timestamp_ntz",
}
LINEAGE = tuple(LINEAGE_COLUMNS)

LANDED_FILES = TableSpec(
    "match_files",
    RAW_LAYER,
    {
        "file_name": "string",
        "load_path": "string",
        "modified_ts": "timestamp_ntz",
        "file_text": "string",
    },
)

RAW = TableSpec(
    "raw",
    RAW_LAYER,
    LINEAGE_COLUMNS | columns_of_type("string", "meta", "info", "innings"),
    not_null=(*LINEAGE, "meta", "info", "innings"),
    # Readers buffer up to a full row group of documents in memory, at 20x its size on disk.
    write_options={"parquet.block.size": 2 * 1024 * 1024},
    remarks={"reason": "string"},
    plain_name="match_raw",
)

# Correction documents for matches already loaded into the fact tables.
CORRECTIONS = replace(RAW, name="corrections", plain_name="match_corrections")

# Validation results per content key seen by the raw table, so that loads can avoid a full scan. Holds one row
# per rejected document, plus one with a null row number and reason if any document was loaded.
SCREENED_CONTENTS = TableSpec(
    "screened_contents",
    RAW_LAYER,
    {"content_key": "string", "row_number": "int", "reason": "string"},
)

REJECTS = TableSpec(
    "rejects",
    RAW_LAYER,
    {
        "file_name": "string",
        "row_number": "int",
        "reason": "string",
        "content_key": "string",
        "modified_ts": "timestamp_ntz",
    },
)

MATCH_CLEAN = TableSpec(
    "match_clean",
    CLEAN_LAYER,
    {
        MATCH_KEY: "bigint",
        "event_name": "string",
        "match_stage": "string",
        "event_date": "date",
    }
    | columns_of_type("int", "event_year", "event_month", "event_day")
    | columns_of_type(
        "string",
        "match_type",
        "season",
        "team_type",
        "overs",
        "city",
        "venue",
        "gender",
    )
    | columns_of_type("string", "first_team", "second_team", "match_result", "winner")
    | columns_of_type("string", "toss_winner", "toss_decision", "match_referee")
    | LINEAGE_COLUMNS,
    key=(MATCH_KEY,),
    plain_name="match_details",
)

PLAYER_CLEAN = TableSpec(
    "player_clean",
    CLEAN_LAYER,
    {MATCH_KEY: "bigint", "country": "string", "player_name": "string"}
    | LINEAGE_COLUMNS,
    not_null=(MATCH_KEY, "country", "player_name"),
    references={MATCH_KEY: MATCH_CLEAN},
    plain_name="match_players",
)

DELIVERY_CLEAN = TableSpec(
    "delivery_clean",
    CLEAN_LAYER,
    {MATCH_KEY: "bigint", "team_name": "string"}
    | columns_of_type("int", "innings_no", "over_no", "delivery_no")
    | columns_of_type("string", "bowler", "batter", "non_striker")
    | columns_of_type("int", "runs", "extras", "total")
    | {"extra_type": "string", "extra_runs": "int"}
    | columns_of_type("string", "player_out", "player_out_kind", "player_out_fielders")
    | LINEAGE_COLUMNS,
    not_null=(MATCH_KEY, "team_name", "over_no", "bowler", "batter"),
    references={MATCH_KEY: MATCH_CLEAN},
    plain_name="deliveries",
)

# Pre-aggregated totals per document and team, so that building the match fact does not rescan the deliveries.
# A document that spans several batches is re-aggregated each time; the aggregate covering the most rows is used.
DELIVERY_TALLIES = TableSpec(
    "delivery_tallies",
    CLEAN_LAYER,
    {MATCH_KEY: "bigint", "team_name": "string"}
    | columns_of_type(
        "bigint",
        "overs_played",
        "bowls_played",
        "extra_bowls_played",
        "extra_runs_scored",
    )
    | columns_of_type("bigint", "runs_off_bat", "wicket_lost")
    | LINEAGE_COLUMNS,
)

DATE_DIM = TableSpec(
    "date_dim",
    STAR_LAYER,
    {"date_id": "bigint", "full_dt": "date"}
    | columns_of_type(
        "int", "day", "month", "year", "quarter", "dayofweek", "dayofmonth", "dayofyear"
    )
    | {"dayofweekname": "string", "isweekend": "boolean"},
    key=("date_id",),
    natural_key=("full_dt",),
    max_length={"dayofweekname": 3},
)

TEAM_DIM = TableSpec(
    "team_dim",
    STAR_LAYER,
    {"team_id": "bigint", "team_name": "string"},
    key=("team_id",),
    natural_key=("team_name",),
    not_null=("team_name",),
    plain_name="stored_teams",
)

PLAYER_DIM = TableSpec(
    "player_dim",
    STAR_LAYER,
    {"player_id": "bigint", "team_id": "bigint", "player_name": "string"},
    key=("player_id",),
    natural_key=("team_id", "player_name"),
    not_null=("team_id", "player_name"),
    references={"team_id": TEAM_DIM},
    plain_name="stored_players",
)

# Columns after city are maintained manually; loads never populate or update them.
VENUE_DIM = TableSpec(
    "venue_dim",
    STAR_LAYER,
    {"venue_id": "bigint"}
    | columns_of_type(
        "string", "venue_name", "city", "state", "country", "continent", "end_names"
    )
    | {
        "capacity": "bigint",
        "pitch": "string",
        "flood_light": "boolean",
        "established_dt": "date",
    }
    | columns_of_type("string", "playing_area", "other_sports", "curator")
    | columns_of_type("decimal(10,6)", "lattitude", "longitude"),
    key=("venue_id",),
    natural_key=("venue_name", "city"),
    not_null=("venue_name", "city"),
    plain_name="stored_venues",
)

MATCH_TYPE_DIM = TableSpec(
    "match_type_dim",
    STAR_LAYER,
    {"match_type_id": "bigint", "match_type": "string"},
    key=("match_type_id",),
    natural_key=("match_type",),
    not_null=("match_type",),
    plain_name="stored_match_types",
)

REFEREE_DIM = TableSpec(
    "referee_dim",
    STAR_LAYER,
    {"referee_id": "bigint", "referee_name": "string"},
    key=("referee_id",),
    natural_key=("referee_name",),
    not_null=("referee_name",),
    plain_name="stored_referees",
)

# Per-team measures in the match fact, mapped to their declared precision in digits.
SIDE_MEASURE_DIGITS = {
    "overs_played": 2,
    "bowls_played": 3,
    "extra_bowls_played": 3,
    "extra_runs_scored": 3,
    "fours": 3,
    "sixes": 3,
    "total_score": 3,
    "wicket_lost": 2,
}
SIDE_COLUMN_DIGITS = {
    f"{measure}_by_team_{side}": digits
    for side in "ab"
    for measure, digits in SIDE_MEASURE_DIGITS.items()
}

MATCH_REFERENCES = {
    "date_id": DATE_DIM,
    "referee_id": REFEREE_DIM,
    "team_a_id": TEAM_DIM,
    "team_b_id": TEAM_DIM,
    "match_type_id": MATCH_TYPE_DIM,
    "venue_id": VENUE_DIM,
    "toss_winner_team_id": TEAM_DIM,
    "winner_team_id": TEAM_DIM,
}

MATCH_FACT = TableSpec(
    "match_fact",
    STAR_LAYER,
    columns_of_type(
        "bigint", "match_id", "date_id", "referee_id", "team_a_id", "team_b_id"
    )
    | columns_of_type("bigint", "match_type_id", "venue_id")
    | columns_of_type("int", "total_overs", "balls_per_over")
    | columns_of_type("bigint", *SIDE_COLUMN_DIGITS, "toss_winner_team_id")
    | {"toss_decision": "string", "match_result": "string", "winner_team_id": "bigint"},
    key=("match_id",),
    not_null=(*MATCH_REFERENCES, "toss_decision", "match_result"),
    references=MATCH_REFERENCES,
    max_digits={"total_overs": 3, "balls_per_over": 1} | SIDE_COLUMN_DIGITS,
    plain_name="stored_match_facts",
)

DELIVERY_FACT = TableSpec(
    "delivery_fact",
    STAR_LAYER,
    columns_of_type(
        "bigint", "match_id", "team_id", "bowler_id", "batter_id", "non_striker_id"
    )
    | columns_of_type("int", "over_no", "runs", "extra_runs")
    | columns_of_type("string", "extra_type", "player_out", "player_out_kind"),
    references={
        "match_id": MATCH_FACT,
        "team_id": TEAM_DIM,
        "bowler_id": PLAYER_DIM,
        "batter_id": PLAYER_DIM,
        "non_striker_id": PLAYER_DIM,
    },
    max_length=dict.fromkeys(("extra_type", "player_out", "player_out_kind"), 255),
    plain_name="stored_delivery_facts",
)

# Delivery fact row counts per match, so that loads can avoid scanning the fact table.
DELIVERY_COUNTS = TableSpec(
    "delivery_counts",
    STAR_LAYER,
    columns_of_type("bigint", "match_id", "delivery_rows"),
)

# The revision of each match currently in the fact tables, if known.
REVISIONS = TableSpec(
    "revisions",
    STAR_LAYER,
    columns_of_type("bigint", "match_id", "revision"),
    key=("match_id",),
    plain_name="stored_revisions",
)

CLEAN_TABLES = (MATCH_CLEAN, PLAYER_CLEAN, DELIVERY_CLEAN)
DIMENSIONS = (DATE_DIM, TEAM_DIM, PLAYER_DIM, VENUE_DIM, MATCH_TYPE_DIM, REFEREE_DIM)
CORE_TABLES = (RAW, *CLEAN_TABLES, *DIMENSIONS, MATCH_FACT, DELIVERY_FACT)

# Data marts for downstream consumers. Each is fully overwritten by a single job.

BALL_BY_BALL = TableSpec(
    "ball_by_ball",
    MART_LAYER,
    {MATCH_KEY: "bigint"}
    | columns_of_type("int", "innings_no", "over_no", "delivery_no", "ball_no")
    | columns_of_type("string", "team_name", "bowler", "batter", "non_striker")
    | columns_of_type(
        "int",
        "runs",
        "extras",
        "total",
        "wides",
        "noballs",
        "byes",
        "legbyes",
        "penalty",
        "wickets",
    )
    | {"is_legal": "boolean"},
)

DASHBOARD_EXTRACT = TableSpec(
    "dashboard_extract",
    MART_LAYER,
    {"match_id": "bigint", "event_date": "date"}
    | columns_of_type(
        "string",
        "match_type",
        "venue_name",
        "city",
        "winner",
        "batting_team",
        "fielding_team",
    )
    | columns_of_type("string", "bowler", "batter", "non_striker")
    | columns_of_type("int", "over_no", "runs", "extra_runs")
    | columns_of_type("string", "extra_type", "player_out_kind"),
)

ALL_MATCHES = TableSpec(
    "match_fact_all_matches",
    MART_LAYER,
    columns_of_type("bigint", "match_id", *MATCH_REFERENCES)
    | columns_of_type("string", "toss_decision", "match_result"),
    references=MATCH_REFERENCES,
)

DELIVERIES_BY_SQUAD = TableSpec(
    "delivery_fact_by_squad",
    MART_LAYER,
    columns_of_type("bigint", *DELIVERY_FACT.references)
    | columns_of_type("int", "innings_no", "delivery_no")
    | DELIVERY_FACT.columns,
    references=DELIVERY_FACT.references,
)

CONSTRAINT_REPORT = TableSpec(
    "constraint_report",
    MART_LAYER,
    columns_of_type("string", "table_name", "rule", "column_name")
    | columns_of_type("bigint", "checked_rows", "violations"),
)

MATCH_KEY_VIOLATIONS = TableSpec(
    "match_key_violations",
    MART_LAYER,
    columns_of_type("bigint", MATCH_KEY, "row_count", "documents", "versions")
    | columns_of_type("timestamp_ntz", "first_arrival", "last_arrival"),
)

TOO_WIDE_MEASURES = TableSpec(
    "too_wide_measures",
    MART_LAYER,
    {
        "match_id": "bigint",
        "measure": "string",
        "measure_value": "bigint",
        "max_digits": "int",
    },
)

MARTS = (
    BALL_BY_BALL,
    DASHBOARD_EXTRACT,
    ALL_MATCHES,
    DELIVERIES_BY_SQUAD,
    CONSTRAINT_REPORT,
    MATCH_KEY_VIOLATIONS,
    TOO_WIDE_MEASURES,
)
