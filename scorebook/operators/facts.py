"""Build the match and delivery facts, with measures from the clean deliveries and keys from the dimensions."""

import datetime
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    when,
    zeroifnull,
)

from scorebook.functions.calendar import UNKNOWN_KEY, date_to_key, key_to_date
from scorebook.functions.cricket import BALLS_PER_OVER, NOT_AVAILABLE, NONE_PLACEHOLDER
from scorebook.operators.joins import (
    can_broadcast,
    hint_shuffle_hash,
    lookup_join,
    select_renamed,
    union_all,
)
from scorebook.operators.repeats import find_duplicate_candidates, deduplicate_rows
from scorebook.operators.versions import (
    get_first_per_key,
    get_first_documents,
    filter_by_documents,
)
from scorebook.schemas import LINEAGE, MATCH_KEY, MATCH_FACT, SIDE_COLUMN_DIGITS
from scorebook.sources.scratch import materialize

# Above this many players with the same name, one delivery can fan out to tens of thousands of rows.
NAME_SKEW_THRESHOLD = 32

# Roster lookups scan a match's names linearly for each delivery. Above this many names, a join is faster.
MATCH_SKEW_THRESHOLD = 256

# The match fact uses this value for every match, regardless of format.
TOTAL_OVERS = 50

# Header columns used to build the match fact.
HEADER_COLUMNS = (
    "event_date",
    "match_referee",
    "first_team",
    "second_team",
    "match_type",
    "venue",
    "city",
    "toss_winner",
    "toss_decision",
    "match_result",
    "winner",
)

# Maps each team foreign key in the match fact to the header column holding the team name.
TEAM_ROLES = {
    "team_a_id": "first_team",
    "team_b_id": "second_team",
    "toss_winner_team_id": "toss_winner",
    "winner_team_id": "winner",
}
PLAYER_ROLES = ("bowler", "batter", "non_striker")

_TEAM_COLUMNS = ("first_team", "second_team")
_BALL_NAME_COLUMNS = ("team_name", *PLAYER_ROLES)


@dataclass(frozen=True)
class MatchDimensions:
    """Dimensions referenced by the match fact. Date keys are computed from ``day_one`` instead of looked up."""

    day_one: datetime.date | None
    referees: DataFrame
    teams: DataFrame
    match_types: DataFrame
    venues: DataFrame


def exclude_loaded_matches(df: DataFrame, fact: DataFrame) -> DataFrame:
    """Drop rows whose match is already in ``fact``, a table with one row per ``match_id``."""
    return lookup_join(
        df, select_renamed(fact, **{MATCH_KEY: "match_id"}), [MATCH_KEY], "left_anti"
    )


def prefilter_new_deliveries(deliveries: DataFrame, loaded: DataFrame) -> DataFrame:
    """Drop deliveries of already ``loaded`` matches if a broadcast join can do so.

    A shuffle join would be repeated on every pass over the result. If both the loaded and the new match keys are
    too large to broadcast, all rows are returned, and :func:`build_delivery_fact` drops the loaded matches in the
    shuffle it already needs.
    """
    if can_broadcast(loaded.select("match_id")):
        return exclude_loaded_matches(deliveries, loaded)
    new_matches = materialize(
        select_renamed(
            exclude_loaded_matches(deliveries.select(MATCH_KEY).distinct(), loaded),
            match_id=MATCH_KEY,
        ),
        "missing",
    )
    if can_broadcast(new_matches):
        return deliveries.join(
            new_matches, col(MATCH_KEY).eqNullSafe(col("match_id")), "left_semi"
        )
    return deliveries


def count_rows_per_match(delivery_fact: DataFrame) -> DataFrame:
    return delivery_fact.groupBy("match_id").agg(count("*").alias("delivery_rows"))


def aggregate_team_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate deduplicated deliveries per document and batting team. A sum over only nulls is null.

    Following the match fact's definitions, counts are of rows rather than balls, and ``extra_bowls_played``
    sums extra runs. See :func:`scorebook.reports.scorecards.match_score_exact` for actual ball counts.
    """
    deduplicated = deduplicate_rows(deliveries, find_duplicate_candidates(deliveries))
    return deduplicated.groupBy(MATCH_KEY, *LINEAGE, "team_name").agg(
        F.max("over_no").cast("bigint").alias("overs_played"),
        count("*").alias("bowls_played"),
        F.sum("extras").alias("extra_bowls_played"),
        F.sum("extra_runs").alias("extra_runs_scored"),
        F.sum("runs").alias("runs_off_bat"),
        count("player_out").alias("wicket_lost"),
    )


def build_match_summaries(headers: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Add both teams' measures to ``headers`` (one row per match), using ``team_totals`` from the same document.

    Headers whose document has no deliveries are dropped. If a team has several totals, the one with the
    highest row count is used.
    """
    measures = _team_measures("a", "first_team") | _team_measures("b", "second_team")
    matched_totals = filter_by_documents(
        team_totals, hint_shuffle_hash(headers)
    ).withColumn("fewer", -col("bowls_played"))
    per_match = get_first_per_key(
        matched_totals, [MATCH_KEY, "team_name"], ["fewer"]
    ).groupBy(*headers.columns)
    return per_match.agg(*(measures[name].alias(name) for name in SIDE_COLUMN_DIGITS))


def build_match_fact(summaries: DataFrame, dimensions: MatchDimensions) -> DataFrame:
    """Build match fact rows, dropping matches that lack a required value or dimension member, such as ties."""
    constants = {"total_overs": lit(TOTAL_OVERS), "balls_per_over": lit(BALLS_PER_OVER)}
    joined = _join_match_dimensions(summaries, dimensions, "inner").withColumns(
        constants
    )
    return joined.dropna(subset=list(MATCH_FACT.not_null)).select(*MATCH_FACT.columns)


def resolve_all_match_keys(
    headers: DataFrame, dimensions: MatchDimensions
) -> DataFrame:
    """Resolve dimension keys for every match with a non-null match key, using ``UNKNOWN_KEY`` for failed lookups."""
    matches = get_first_documents(headers, *HEADER_COLUMNS).fillna(
        NOT_AVAILABLE, ["city"]
    )
    foreign_keys = list(MATCH_FACT.references)
    joined = _join_match_dimensions(matches, dimensions, "left").fillna(
        UNKNOWN_KEY, foreign_keys
    )
    return joined.select("match_id", *foreign_keys, "toss_decision", "match_result")


def denormalize_match_fact(fact: DataFrame, dimensions: MatchDimensions) -> DataFrame:
    """Add dimension attributes to match fact rows. Attributes are null where a key is missing from its dimension."""
    joined = fact.withColumn("event_date", key_to_date("date_id", dimensions.day_one))
    joined = lookup_join(joined, dimensions.referees, ["referee_id"], "left")
    joined = lookup_join(joined, dimensions.match_types, ["match_type_id"], "left")
    joined = lookup_join(
        joined,
        dimensions.venues.select("venue_id", "venue_name", "city"),
        ["venue_id"],
        "left",
    )
    for key in TEAM_ROLES:
        name = key.removesuffix("_id").removesuffix("_team")
        joined = lookup_join(
            joined,
            select_renamed(dimensions.teams, **{key: "team_id", name: "team_name"}),
            [key],
            "left",
        )
    return joined


def build_delivery_fact(
    deliveries: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    chosen_from: DataFrame | None = None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Build delivery fact rows from deduplicated ``deliveries``, looking up players by name only.

    A name shared by several players fans out the row, and an unmatched name drops it;
    :func:`build_delivery_fact_by_squad` avoids both. The output keeps the names alongside the keys, plus each
    player's team (``bowler_team`` etc.) if ``players`` has a ``team_name`` column.

    Names are resolved once per match, so deliveries join to their team and players in a single shuffle, with
    names replaced by compact hashes. If given, ``chosen_from`` is the source that ``deliveries`` was selected
    from; reading the names from it avoids computing that selection twice. Matches with a ``match_id`` in
    ``loaded`` are excluded.
    """
    attributes = {"id": "player_id"} | (
        {"team": "team_name"} if "team_name" in players.columns else {}
    )
    players = select_renamed(players, player_name="player_name", **attributes)
    rosters = _build_rosters(
        deliveries if chosen_from is None else chosen_from, teams, players
    )
    rosters = materialize(
        rosters if loaded is None else exclude_loaded_matches(rosters, loaded),
        "rosters",
    )
    joined = _join_players_by_roster(deliveries, rosters, attributes)
    fallback_matches = rosters.filter("roster is null").select(MATCH_KEY)
    if not fallback_matches.isEmpty():
        fallback_rows = lookup_join(
            deliveries,
            materialize(fallback_matches, "crowded"),
            [MATCH_KEY],
            "left_semi",
        ).union(deliveries.filter(isnull(MATCH_KEY)))
        joined = joined.unionByName(
            _join_players_by_role(
                lookup_join(fallback_rows, teams, ["team_name"]), players
            )
        )
    name_columns = [
        name
        for role in PLAYER_ROLES
        for name in (role, f"{role}_team")
        if name in joined.columns
    ]
    return joined.select(
        *_delivery_keys(), *_delivery_measures(), "team_name", *name_columns
    )


def build_delivery_fact_by_squad(
    deliveries: DataFrame, headers: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Build exactly one fact row per distinct delivery row, looking up players by team and name.

    Names are resolved once per match and team. Deliveries join to their keys in a single shuffle, regardless
    of dimension size.
    """
    match_teams = headers.select(MATCH_KEY, *LINEAGE, *_TEAM_COLUMNS).distinct()
    documents = materialize(
        lookup_join(
            get_first_documents(deliveries), match_teams, [MATCH_KEY, *LINEAGE], "left"
        ),
        "documents",
    )
    key_maps = _build_team_key_maps(
        deliveries, documents.drop(*LINEAGE), teams, players
    ).withColumnRenamed("team_name", "side")
    key_maps = materialize(
        lookup_join(key_maps, documents.drop(*_TEAM_COLUMNS).distinct(), [MATCH_KEY]),
        "sides",
    )
    deduplicated = deduplicate_rows(deliveries, find_duplicate_candidates(deliveries))
    joined = filter_by_documents(deduplicated, hint_shuffle_hash(key_maps)).filter(
        col("team_name").eqNullSafe(col("side"))
    )
    for role in PLAYER_ROLES:
        player_ids_by_name = col("bowlers" if role == "bowler" else "batters")
        joined = joined.withColumn(
            f"{role}_id", explode_outer(player_ids_by_name[col(role)])
        )
    joined = joined.fillna(
        UNKNOWN_KEY, ["team_id", *(f"{role}_id" for role in PLAYER_ROLES)]
    )
    return joined.select(
        *_delivery_keys(), "innings_no", "delivery_no", *_delivery_measures()
    )


def get_referee_corrections(
    fact: DataFrame, headers: DataFrame, referees: DataFrame
) -> DataFrame:
    """Return matches with a placeholder referee key, substituting the actual key where it now resolves."""
    placeholders = lookup_join(
        fact.select("match_id", "referee_id"), referees, ["referee_id"], "left_anti"
    )
    referee_names = select_renamed(
        get_first_documents(headers, "match_referee"),
        match_id=MATCH_KEY,
        referee_name="match_referee",
    )
    resolved = lookup_join(
        referee_names,
        referees.withColumnRenamed("referee_id", "true_id"),
        ["referee_name"],
    )
    return lookup_join(placeholders, resolved, ["match_id"], "left").select(
        "match_id",
        coalesce("true_id", "referee_id").alias("referee_id"),
        col("true_id").isNotNull().alias("updated"),
    )


def _build_rosters(
    deliveries: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Build a ``roster`` per match that maps each name's hash to the name and its matching teams and players.

    The roster is null if the match or one of its names exceeds its skew threshold, two name hashes collide,
    or the match key is null.
    """
    attributes = struct(*players.drop("player_name").columns)
    members = [
        teams.select(col("team_name").alias("name"), struct("team_id").alias("team")),
        players.select(col("player_name").alias("name"), attributes.alias("player")),
    ]
    members_by_name = (
        _limit_rows_per_key(union_all(members), "name", NAME_SKEW_THRESHOLD + 1)
        .groupBy("name")
        .agg(
            *(
                when(count(kind) > 0, collect_list(kind)).alias(f"{kind}s")
                for kind in ("team", "player")
            )
        )
    )
    names = deliveries.select(
        MATCH_KEY, explode(array(*_BALL_NAME_COLUMNS)).alias("name")
    ).distinct()
    # Keep unmatched names, since their hashes can still collide with those of matched names.
    joined = _limit_rows_per_key(
        lookup_join(names, hint_shuffle_hash(members_by_name), ["name"], "left"),
        MATCH_KEY,
        MATCH_SKEW_THRESHOLD + 1,
    )
    member_count = zeroifnull(array_size("teams")) + zeroifnull(array_size("players"))
    is_valid_roster = (
        col(MATCH_KEY).isNotNull()
        & (count("*") <= MATCH_SKEW_THRESHOLD)
        & (F.max(member_count) <= NAME_SKEW_THRESHOLD)
        & (count("*") == size(collect_set(_name_hash("name"))))
    )
    roster = map_from_entries(
        collect_list(struct(_name_hash("name"), struct("name", "teams", "players")))
    )
    return joined.groupBy(MATCH_KEY).agg(when(is_valid_roster, roster).alias("roster"))


def _name_hash(column: str) -> Column:
    return F.hash(column)


def _limit_rows_per_key(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Keep at most ``max_rows`` rows per key, enough to detect skew without sending all of a key's rows to one task."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("name"))
    return (
        df.withColumn("place", row_number)
        .filter(col("place") <= max_rows)
        .drop("place")
    )


def _join_players_by_roster(
    deliveries: DataFrame, rosters: DataFrame, attributes: Iterable[str]
) -> DataFrame:
    """Add the team key and each player role's ``attributes``, keeping only matches that have a roster."""
    hashed = deliveries.withColumns(
        {column: _name_hash(column) for column in _BALL_NAME_COLUMNS}
    )
    entries = {column: col("roster")[col(column)] for column in _BALL_NAME_COLUMNS}
    joined = (
        lookup_join(hashed, hint_shuffle_hash(rosters), [MATCH_KEY])
        .withColumns(entries)
        .drop("roster")
    )
    joined = joined.select("*", inline("team_name.teams"))
    for role in PLAYER_ROLES:
        joined = joined.select(
            "*",
            inline(f"{role}.players").alias(*(f"{role}_{name}" for name in attributes)),
        )
    return joined.withColumns(
        {column: col(column)["name"] for column in _BALL_NAME_COLUMNS}
    )


def _join_players_by_role(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Add player attributes with one join per role. Handles any number of names and players per name."""
    for role in PLAYER_ROLES:
        attributes = {
            f"{role}_{name}": name for name in players.drop("player_name").columns
        }
        # Repartition explicitly: Spark sizes tasks by their input and can't anticipate join fan-out.
        repartitioned = deliveries.repartition(
            4 * deliveries.sparkSession.sparkContext.defaultParallelism
        )
        deliveries = lookup_join(
            repartitioned,
            select_renamed(players, **{role: "player_name"}, **attributes),
            [role],
        )
    return deliveries


def _build_team_key_maps(
    deliveries: DataFrame, match_teams: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the team key and the ``batters`` and ``bowlers`` name-to-keys maps for each match and batting team."""
    join_keys = ["squad", "player_name"]
    squads = lookup_join(
        players,
        select_renamed(teams, team_id="team_id", squad="team_name"),
        ["team_id"],
    )
    members = squads.groupBy(*join_keys).agg(
        collect_list("player_id").alias("player_ids")
    )
    unpivot_expr = "stack(3, true, bowler, false, batter, false, non_striker) as (bowls, player_name)"
    names = lookup_join(
        deliveries.selectExpr(MATCH_KEY, "team_name", unpivot_expr).distinct(),
        hint_shuffle_hash(match_teams),
        [MATCH_KEY],
    )
    fielding_team = expr(
        "case team_name when first_team then second_team when second_team then first_team end"
    )
    names = names.withColumn(
        "squad", when(col("bowls"), fielding_team).otherwise(col("team_name"))
    )

    def build_key_map(condition: Column) -> Column:
        entry = when(
            condition & col("player_ids").isNotNull(),
            struct("player_name", "player_ids"),
        )
        return map_from_entries(collect_list(entry))

    key_maps = (
        lookup_join(names, hint_shuffle_hash(members), join_keys, "left")
        .groupBy(MATCH_KEY, "team_name", *_TEAM_COLUMNS)
        .agg(
            build_key_map(~col("bowls")).alias("batters"),
            build_key_map(col("bowls")).alias("bowlers"),
        )
    )
    return lookup_join(key_maps.drop(*_TEAM_COLUMNS), teams, ["team_name"], "left")


def _team_measures(side: str, team_column: str) -> dict[str, Column]:
    def get_team_value(column: str) -> Column:
        return when(col("team_name") == col(team_column), col(column)).otherwise(0)

    sum_columns = (
        "bowls_played",
        "extra_bowls_played",
        "extra_runs_scored",
        "wicket_lost",
    )
    measures = {name: F.sum(get_team_value(name)) for name in sum_columns} | {
        "overs_played": F.max(get_team_value("overs_played")),
        "total_score": F.sum(get_team_value("runs_off_bat"))
        + F.sum(get_team_value("extra_runs_scored")),
        "fours": lit(0).cast("bigint"),
        "sixes": lit(0).cast("bigint"),
    }
    return {f"{name}_by_team_{side}": measure for name, measure in measures.items()}


def _join_match_dimensions(
    matches: DataFrame, dimensions: MatchDimensions, how: str
) -> DataFrame:
    joined = matches.withColumns(
        {
            "match_id": col(MATCH_KEY),
            "date_id": date_to_key("event_date", dimensions.day_one),
        }
    )
    referees = select_renamed(
        dimensions.referees, match_referee="referee_name", referee_id="referee_id"
    )
    venues = select_renamed(
        dimensions.venues, venue="venue_name", city="city", venue_id="venue_id"
    )
    joined = lookup_join(joined, referees, ["match_referee"], how)
    joined = lookup_join(joined, dimensions.match_types, ["match_type"], how)
    joined = lookup_join(joined, venues, ["venue", "city"], how)
    for key, name in TEAM_ROLES.items():
        joined = lookup_join(
            joined,
            select_renamed(dimensions.teams, **{name: "team_name", key: "team_id"}),
            [name],
            how,
        )
    return joined


def _delivery_keys() -> list[Column | str]:
    return [
        col(MATCH_KEY).alias("match_id"),
        "team_id",
        *(f"{role}_id" for role in PLAYER_ROLES),
    ]


def _delivery_measures() -> list[Column | str]:
    label_columns = ("extra_type", "player_out", "player_out_kind")
    return [
        "over_no",
        "runs",
        coalesce("extra_runs", lit(0)).alias("extra_runs"),
        *(coalesce(name, lit(NONE_PLACEHOLDER)).alias(name) for name in label_columns),
    ]
