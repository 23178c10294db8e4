"""Flatten raw documents into typed rows: headers, squads, officials, innings, overs and balls.

All transformations are narrow, so they need no shuffle and work on streaming DataFrames. Rows with
missing values are not dropped here; that is left to the target table's not-null constraints.
``null_tokens`` are the strings that the feed uses to represent a missing value.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dayofmonth,
    explode,
    explode_outer,
    initcap,
    inline,
    lit,
    month,
    posexplode,
    struct,
    to_json,
    try_add,
    try_variant_get,
    when,
    year,
)

from scorebook.functions.cricket import NOT_AVAILABLE
from scorebook.functions.json_values import (
    NULL_TOKENS,
    nullify_tokens,
    extract_date,
    extract_integer,
    parse_with_schema,
    parse_verbatim,
    extract_text,
)
from scorebook.schemas import DELIVERY_CLEAN, LINEAGE, MATCH_KEY, MATCH_CLEAN

# Scalars are read as strings and cast afterwards, because the source files quote some numbers.
BALL_SCHEMA = (
    "struct<bowler:string, batter:string, non_striker:string,"
    " runs:struct<batter:string, extras:string, total:string>, extras:map<string,string>,"
    " wickets:array<struct<player_out:string, kind:string, fielders:variant>>>"
)

# Maps each JSON path in the officials block to the official's role.
OFFICIAL_ROLES = {
    "match_referees[0]": "referee",
    "reserve_umpires[0]": "reserve",
    "tv_umpires[0]": "tv",
    "umpires[0]": "umpire",
    "umpires[1]": "umpire",
}

# Labels for matches without a winner; any other outcome is passed through unchanged.
RESULT_LABELS = {"tie": "Tie", "no result": "No Result"}
RESULT_DECLARED = "Result Declared"


def with_parsed_info(raw: DataFrame) -> DataFrame:
    """Parse ``info`` into a variant and extract the match number from it."""
    return raw.withColumn("info", parse_verbatim("info")).withColumn(
        MATCH_KEY, extract_integer(col("info"), f"$.{MATCH_KEY}")
    )


def info_text(path: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return extract_text(col("info"), f"$.{path}", null_tokens)


def revision() -> Column:
    return extract_integer(parse_verbatim("meta"), "$.revision")


def event_date() -> Column:
    """Return the start date of the match."""
    return extract_date(col("info"), "$.dates[0]")


def winner(null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return coalesce(info_text("outcome.winner", null_tokens), lit(NOT_AVAILABLE))


def match_headers(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one typed match header per raw row."""
    get_text = partial(info_text, null_tokens=null_tokens)
    outcome = get_text("outcome.result")
    result = when(get_text("outcome.winner").isNotNull(), RESULT_DECLARED)
    for raw_value, label in RESULT_LABELS.items():
        result = result.when(outcome == raw_value, label)
    passthrough_fields = (
        "match_type",
        "season",
        "team_type",
        "overs",
        "city",
        "venue",
        "gender",
    )
    columns = {name: get_text(name) for name in passthrough_fields} | {
        "event_name": get_text("event.name"),
        "match_stage": coalesce(
            get_text("event.match_number"), get_text("event.stage"), lit(NOT_AVAILABLE)
        ),
        "event_date": event_date(),
        "first_team": get_text("teams[0]"),
        "second_team": get_text("teams[1]"),
        "match_result": result.otherwise(outcome),
        "winner": winner(null_tokens),
        "toss_winner": get_text("toss.winner"),
        "toss_decision": initcap(get_text("toss.decision")),
        "match_referee": get_text("officials.match_referees[0]"),
    }
    date_parts = {
        "event_year": year("event_date"),
        "event_month": month("event_date"),
        "event_day": dayofmonth("event_date"),
    }
    return (
        with_parsed_info(raw)
        .withColumns(columns)
        .withColumns(date_parts)
        .select(*MATCH_CLEAN.columns)
    )


def squad_entries(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one row per player listed in each squad; ``country`` holds the team name."""
    squads = try_variant_get("info", "$.players", "map<string,array<string>>")
    return (
        with_parsed_info(raw)
        .select(MATCH_KEY, *LINEAGE, explode(squads).alias("country", "names"))
        .select(MATCH_KEY, *LINEAGE, "country", explode("names").alias("name"))
        .select(
            MATCH_KEY,
            "country",
            nullify_tokens(col("name"), null_tokens).alias("player_name"),
            *LINEAGE,
        )
    )


def explode_officials(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one row per named official in each raw row, with their role and the match number and date."""
    official_structs = [
        struct(
            info_text(f"officials.{path}", null_tokens).alias("official_name"),
            lit(role).alias("role"),
        )
        for path, role in OFFICIAL_ROLES.items()
    ]
    officials = with_parsed_info(raw).select(
        MATCH_KEY, event_date().alias("event_date"), inline(array(*official_structs))
    )
    return officials.filter(col("official_name").isNotNull())


def parse_innings(ball_schema: str) -> Column:
    """Parse a raw row's innings into nested arrays. A ``ball_schema`` with fewer fields parses faster."""
    over_schema = f"struct<over:string, deliveries:array<{ball_schema}>>"
    return parse_with_schema(
        "innings", f"array<struct<team:string, overs:array<{over_schema}>>>"
    )


def explode_innings(
    raw: DataFrame,
    ball_schema: str = BALL_SCHEMA,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Return one row per innings, with its ``overs`` array."""
    return (
        with_parsed_info(raw)
        .select(
            MATCH_KEY,
            *LINEAGE,
            posexplode(parse_innings(ball_schema)).alias("index", "item"),
        )
        .select(
            MATCH_KEY,
            *LINEAGE,
            (col("index") + 1).alias("innings_no"),
            nullify_tokens(col("item.team"), null_tokens).alias("team_name"),
            "item.overs",
        )
    )


def overs(
    raw: DataFrame,
    ball_schema: str = BALL_SCHEMA,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Return one row per over, with its ``deliveries`` array. Overs are 0-based in files and 1-based in tables."""
    return (
        explode_innings(raw, ball_schema, null_tokens)
        .select("*", posexplode("overs").alias("index", "item"))
        .withColumns(
            {
                "over_position": col("index") + 1,
                "over_no": try_add(col("item.over").try_cast("int"), lit(1)),
                "deliveries": col("item.deliveries"),
            }
        )
        .drop("overs", "index", "item")
    )


def explode_balls_with_extras(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one row per ball and extra type, or a single row for a ball without extras."""
    ball = col("ball")
    player_columns = {
        name: nullify_tokens(ball[name], null_tokens)
        for name in ("bowler", "batter", "non_striker")
    }
    run_fields = {"runs": "batter", "extras": "extras", "total": "total"}
    return (
        overs(raw, BALL_SCHEMA, null_tokens)
        .select("*", posexplode("deliveries").alias("index", "ball"))
        .withColumns(
            player_columns
            | {
                name: ball["runs"][key].try_cast("int")
                for name, key in run_fields.items()
            }
            | {"delivery_no": col("index") + 1, "wickets": ball["wickets"]}
        )
        .select("*", explode_outer("ball.extras").alias("extra_type", "extra_runs"))
        .withColumn("extra_runs", col("extra_runs").try_cast("int"))
        .drop("deliveries", "index", "ball")
    )


def delivery_rows(
    raw: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one row per ball, extra type and wicket: two extras and two wickets produce four rows."""
    fielders = col("wicket.fielders")
    return (
        explode_balls_with_extras(raw, null_tokens)
        .select("*", explode_outer("wickets").alias("wicket"))
        .withColumns(
            {
                "player_out": nullify_tokens(col("wicket.player_out"), null_tokens),
                "player_out_kind": nullify_tokens(col("wicket.kind"), null_tokens),
                "player_out_fielders": when(
                    extract_text(fielders, "$", null_tokens).isNotNull(),
                    to_json(fielders),
                ),
            }
        )
        .select(*DELIVERY_CLEAN.columns)
    )
