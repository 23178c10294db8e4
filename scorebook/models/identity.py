"""Entity resolution for players identified only by name: link teams by shared names and map names to people."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    lit,
    mode,
    struct,
    when,
)

from scorebook.operators.graph import connected_components
from scorebook.operators.joins import lookup_join, select_renamed, union_all
from scorebook.operators.ordered import running_sums
from scorebook.operators.versions import get_first_per_key
from scorebook.reports.squads import appearances
from scorebook.schemas import MATCH_KEY, PLAYER_CLEAN
from scorebook.sources.scratch import materialize
from scorebook.sources.warehouse import open_warehouse

# A team is an alias of another if most of its player names, and at least this many, mainly play for that team.
MIN_SHARED_NAMES = 3

# Two careers count as a transfer if they overlap by at most this fraction of their combined span.
HANDOVER_SHARE = 1 / 3

FIRST_CAREER = "first career"
NAMESAKE = "namesake"
CAREER = ("player_name", "known_as")


def team_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of teams linked by shared player names."""
    squads = open_warehouse(spark, folder).read(PLAYER_CLEAN)
    members = select_renamed(
        squads, team_name="country", player_name="player_name"
    ).distinct()
    # Linking each player name's teams to their minimum team name gives the same components as linking all pairs.
    hubs = members.groupBy("player_name").agg(
        F.min("team_name").alias("hub"), (count("*") > 1).alias("is_shared")
    )
    edges = materialize(
        lookup_join(members, hubs, ["player_name"])
        .groupBy("team_name", "hub")
        .agg(count_if("is_shared").alias("names")),
        "ties",
    )
    components = select_renamed(
        connected_components(edges.select("team_name", "hub")),
        team_name="node",
        network_name="root",
    )
    teams = lookup_join(
        edges.groupBy("team_name").agg(F.sum("names").alias("shared_names")),
        components,
        ["team_name"],
        "left",
    )
    sizes = components.groupBy("network_name").agg(
        (count("*") + 1).alias("network_teams")
    )
    teams = teams.withColumn("network_name", coalesce("network_name", "team_name"))
    return lookup_join(teams, sizes, ["network_name"], "left").select(
        "team_name",
        "network_name",
        coalesce("network_teams", lit(1)).alias("network_teams"),
        "shared_names",
    )


def player_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a person key to each (team, player name) pair, the grain of the player dimension.

    ``evidence`` records why a pair was assigned its ``person_key``:

    - 'team spelling': the team is an alias of ``known_as``, and the player is the same;
    - 'transfer': the career follows the previous one with the same name and gender;
    - 'club and country': it overlaps that career, at the other level of the game;
    - 'namesake': it overlaps one of that person's careers at the same level, or shares a match date with any;
    - 'first career': no player with that name and gender played earlier.

    Each career is compared only with its immediate predecessor: overall, at its level, and on each match date.
    This covers all of the person's earlier careers without making common names more expensive than rare ones.
    """
    played = materialize(
        appearances(open_warehouse(spark, folder), "event_date", "gender", "team_type"),
        "played",
    )
    members = played.groupBy("player_name", "team_name").agg(
        count("*").alias("matches"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    members = materialize(
        _with_canonical_team(materialize(members, "members")), "spelt"
    )

    team_counts = members.groupBy("player_name").agg(
        count_distinct("known_as").alias("teams")
    )
    ambiguous_members = lookup_join(
        members, team_counts.filter("teams > 1"), ["player_name"]
    ).select(*CAREER, "team_name")
    persons = _resolve_persons(
        materialize(
            lookup_join(played, ambiguous_members, ["player_name", "team_name"]),
            "in-doubt",
        )
    )

    evidence = when(col("team_name") != col("known_as"), "team spelling").otherwise(
        col("evidence")
    )
    return (
        lookup_join(members, persons, CAREER, "left")
        .fillna({"person_no": 1, "evidence": FIRST_CAREER})
        .withColumns(
            {
                "person_key": format_string("%s #%d", "player_name", "person_no"),
                "evidence": evidence,
            }
        )
        .select(
            "player_name",
            "team_name",
            "person_key",
            "evidence",
            "known_as",
            "matches",
            "first_date",
            "last_date",
        )
    )


def _with_canonical_team(members: DataFrame) -> DataFrame:
    """Add ``known_as``, the canonical team name inferred from squad overlap, defaulting to the team's own name."""
    most_played = get_first_per_key(
        members.withColumn("fewer", -col("matches")),
        ["player_name"],
        ["fewer", "team_name"],
    )
    primary_teams = select_renamed(
        most_played, player_name="player_name", known_as="team_name"
    )
    aliases = (
        lookup_join(members, primary_teams, ["player_name"])
        .groupBy("team_name", "known_as")
        .agg(count("*").alias("names"))
        .groupBy("team_name")
        .agg(
            F.max(struct("names", "known_as")).alias("best"),
            F.sum("names").alias("all_names"),
        )
        .filter(
            (col("best.names") >= MIN_SHARED_NAMES)
            & (2 * col("best.names") > col("all_names"))
        )
        .select("team_name", "best.known_as")
    )
    return lookup_join(members, aliases, ["team_name"], "left").withColumn(
        "known_as", coalesce("known_as", "team_name")
    )


def _resolve_persons(played: DataFrame) -> DataFrame:
    """Assign each career a ``person_no`` within its player name, along with the supporting evidence."""
    careers = played.groupBy(*CAREER).agg(
        mode("gender", deterministic=True).alias("gender"),
        mode("team_type", deterministic=True).alias("level"),
        F.min("event_date").alias("debut"),
        F.max("event_date").alias("farewell"),
    )
    careers = running_sums(
        careers, ["player_name"], ["gender", "debut", "known_as"], career_no=lit(1)
    )
    careers = materialize(careers, "careers")
    compared = lookup_join(
        _with_previous_career(careers),
        _find_conflicting_careers(played, careers),
        ["player_name", "career_no"],
        "left",
    )
    classified = compared.select(
        *CAREER, "career_no", "rival_no", _classify_evidence().alias("evidence")
    )
    is_new_person = col("evidence").isin(FIRST_CAREER, NAMESAKE).cast("int")
    person_cols = ["player_name", "person_no"]
    while True:
        numbered = running_sums(
            classified, ["player_name"], ["career_no"], person_no=is_new_person
        )
        numbered = materialize(numbered, "persons")
        # Start a new person at the first career that conflicts with an earlier one assigned to the same person.
        first_careers = numbered.groupBy(*person_cols).agg(
            F.min("career_no").alias("start")
        )
        conflicts = lookup_join(numbered, first_careers, person_cols).filter(
            col("rival_no") >= col("start")
        )
        splits = conflicts.groupBy(*person_cols).agg(F.min("career_no").alias("split"))
        if splits.isEmpty():
            return numbered.drop("career_no", "rival_no")
        evidence = when(col("career_no") == col("split"), NAMESAKE).otherwise(
            col("evidence")
        )
        classified = (
            lookup_join(numbered, splits, person_cols, "left")
            .withColumn("evidence", evidence)
            .select(*classified.columns)
        )


def _find_conflicting_careers(played: DataFrame, careers: DataFrame) -> DataFrame:
    """For each career, return the latest earlier one that cannot belong to the same person, as ``rival_no``.

    Matches with a null date use the match key in its place.
    """
    day_key = coalesce(col("event_date").cast("string"), col(MATCH_KEY).cast("string"))
    career_appearances = lookup_join(
        played, careers.select(*CAREER, "career_no"), CAREER
    )
    match_days = career_appearances.select(
        "player_name", "career_no", day_key.alias("day")
    )
    same_day = _with_previous_career(match_days.distinct(), "day").dropna(
        subset="before"
    )
    same_level = _with_previous_career(careers.dropna(subset="level"), "level").filter(
        ~_is_handover()
    )
    conflicts = union_all([same_day, same_level]).groupBy("player_name", "career_no")
    return conflicts.agg(F.max("before.career_no").alias("rival_no"))


def _with_previous_career(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add a ``before`` struct holding the previous career with the same player name and ``partition_cols``."""
    keys = ["player_name", *partition_cols]
    if partition_cols:
        df = running_sums(df, keys, ["career_no"], turn=lit(1))
    else:
        df = df.withColumn("turn", col("career_no"))
    return lookup_join(
        df,
        df.selectExpr(*keys, "turn + 1 as turn", "struct(*) as before"),
        [*keys, "turn"],
        "left",
    )


def _is_handover() -> Column:
    overlap = datediff("before.farewell", "debut")
    span = datediff("farewell", "before.debut")
    return (col("farewell") >= col("before.farewell")) & (
        overlap <= HANDOVER_SHARE * span
    )


def _classify_evidence() -> Column:
    return (
        when(
            col("before").isNull() | ~col("gender").eqNullSafe(col("before.gender")),
            FIRST_CAREER,
        )
        .when(col("rival_no") == col("before.career_no"), NAMESAKE)
        .when(_is_handover(), "transfer")
        .when(col("level") != col("before.level"), "club and country")
        .otherwise(NAMESAKE)
    )
