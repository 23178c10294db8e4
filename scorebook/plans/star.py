"""Incrementally update the star schema from new batches in the clean tables.

Some input cannot be loaded yet: squads whose team appears in no match header, matches whose winner is
an unknown team, and deliveries whose players are all unknown. These pending rows are stored in three
waiting tables and retried when new input arrives. A pending match is recorded once and retried only
when all its names resolve, so ties and incomplete headers are not reprocessed. A run therefore reads
its new rows, the dimensions and tables with one or two rows per match, but never historical deliveries.

Every step is idempotent and the checkpoint is committed last, so the next run completes a run that was
interrupted at any point. If two runs overlap, one fails rather than writing duplicate rows.
"""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from scorebook.operators import dimensions, facts
from scorebook.operators.joins import (
    hint_shuffle_hash,
    lookup_join,
    select_renamed,
    union_all,
)
from scorebook.operators.repeats import find_duplicate_candidates, deduplicate_rows
from scorebook.operators.versions import get_first_documents, filter_by_documents
from scorebook.plans.dimensions import extend_date_dim, add_members
from scorebook.plans.facts import (
    delivery_counts,
    delivery_tallies,
    read_match_dimensions,
)
from scorebook.schemas import (
    CLEAN_LAYER,
    DELIVERY_CLEAN,
    DELIVERY_FACT,
    DIMENSIONS,
    MATCH_KEY,
    MATCH_CLEAN,
    MATCH_FACT,
    MATCH_TYPE_DIM,
    PLAYER_CLEAN,
    PLAYER_DIM,
    RAW,
    REFEREE_DIM,
    STAR_LAYER,
    TEAM_DIM,
    VENUE_DIM,
    TableSpec,
    columns_of_type,
)
from scorebook.session import run_in_parallel
from scorebook.sources.scratch import materialize
from scorebook.sources.table import Progress
from scorebook.sources.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

WAITING_SQUADS = TableSpec(
    "waiting_squads", STAR_LAYER, columns_of_type("string", "country", "player_name")
)
WAITING_DELIVERIES = TableSpec("waiting_deliveries", STAR_LAYER, DELIVERY_CLEAN.columns)
WAITING_MATCHES = TableSpec("waiting_matches", STAR_LAYER, MATCH_CLEAN.columns)

# Snapshot deliveries first, so the later snapshots include all headers and squads loaded before them.
INPUTS = (DELIVERY_CLEAN, PLAYER_CLEAN, MATCH_CLEAN, RAW)
OUTPUTS = (
    WAITING_MATCHES,
    WAITING_SQUADS,
    WAITING_DELIVERIES,
    MATCH_FACT,
    DELIVERY_FACT,
)


@dataclass(frozen=True)
class StarUpdate:
    """Rows appended to the two fact tables by a single run."""

    matches: DataFrame
    deliveries: DataFrame


def update_star(warehouse: Warehouse) -> StarUpdate | None:
    """Load new dimension members, then the matches missing from each fact table. Return None if no input is new."""
    run = _StarUpdateRun(warehouse)
    if not run.has_new_input():
        log.info("The star is up to date")
        return None
    headers = run.new_rows(MATCH_CLEAN)
    officials = dimensions.extract_officials(run.new_rows(RAW), warehouse.null_tokens)
    officials = officials.union(dimensions.match_referees(headers)).distinct()
    # Finding missing fact rows doesn't depend on the dimensions, so it runs in parallel with the dimension writes.
    matches, documents, duplicate_candidates, *_ = run_in_parallel(
        warehouse.spark,
        run.missing_matches,
        run.missing_documents,
        lambda: find_duplicate_candidates(run.deliveries),
        run.add_teams_and_players,
        lambda: extend_date_dim(warehouse, headers),
        lambda: add_members(warehouse, VENUE_DIM, dimensions.venues(headers)),
        lambda: add_members(warehouse, MATCH_TYPE_DIM, dimensions.match_types(headers)),
        lambda: add_members(warehouse, REFEREE_DIM, officials),
    )
    update = StarUpdate(
        run.add_matches(matches), run.add_deliveries(documents, duplicate_candidates)
    )
    run.finish(
        facts.exclude_loaded_matches(matches, update.matches),
        facts.exclude_loaded_matches(documents, delivery_counts(warehouse)),
    )
    for spec in (*DIMENSIONS, MATCH_FACT, WAITING_MATCHES):
        warehouse.table(spec).compact()
    return update


def star_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Update the star schema from the clean tables and return each match with new rows in either fact table."""
    warehouse = open_warehouse(spark, folder, [CLEAN_LAYER, STAR_LAYER])
    update = update_star(warehouse) or StarUpdate(
        warehouse.read(MATCH_FACT).limit(0), warehouse.read(DELIVERY_FACT).limit(0)
    )
    matches = facts.denormalize_match_fact(
        update.matches, read_match_dimensions(warehouse)
    )
    return matches.join(
        facts.count_rows_per_match(update.deliveries), "match_id", "full"
    ).select(
        "match_id",
        col("date_id").isNotNull().alias("in_match_fact"),
        "team_a",
        "team_b",
        "venue_name",
        col("total_score_by_team_a").alias("score_a"),
        col("total_score_by_team_b").alias("score_b"),
        coalesce("delivery_rows", lit(0)).alias("delivery_rows"),
    )


class _StarUpdateRun:
    """The steps of one incremental update, sharing the same checkpoint and table snapshots."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.seen = warehouse.versions(*OUTPUTS, *INPUTS)
        self.teams_before = warehouse.read(TEAM_DIM)
        self.done = self.seen[WAITING_MATCHES].progress
        self.progress = {spec.name: self.seen[spec].last for spec in INPUTS}

    def has_new_input(self) -> bool:
        has_rows = any(self.progress.values()) or any(
            self.warehouse.table(spec).imported for spec in INPUTS
        )
        return has_rows and self.progress != self.done

    def new_rows(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.table(spec).read(
            self.seen[spec], after=self.done.get(spec.name, -1)
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        """The union of new and pending deliveries."""
        return self.new_rows(DELIVERY_CLEAN).unionByName(
            self._stored(WAITING_DELIVERIES)
        )

    def missing_matches(self) -> DataFrame:
        """Return the earliest header of each unloaded match that has a new header or whose keys now resolve."""
        new_headers = self.new_rows(MATCH_CLEAN)
        pending = self._stored(WAITING_MATCHES).withColumn("is_new", lit(False))
        # A header supplies its own dimension members, but the toss and match winners may be teams from other matches.
        teams = self.teams_before.select("team_name").union(
            dimensions.teams(new_headers)
        )
        retryable = pending.dropna(subset=list(facts.HEADER_COLUMNS))
        for winner_column in ("toss_winner", "winner"):
            retryable = lookup_join(
                retryable,
                select_renamed(teams, **{winner_column: "team_name"}),
                [winner_column],
                "left_semi",
            )
        pending_with_new_header = lookup_join(
            pending, new_headers.select(MATCH_KEY), [MATCH_KEY], "left_semi"
        )
        headers = union_all(
            [
                new_headers.withColumn("is_new", lit(True)),
                pending_with_new_header,
                retryable,
            ]
        )
        first_headers = get_first_documents(headers, *facts.HEADER_COLUMNS, "is_new")
        return materialize(
            facts.exclude_loaded_matches(first_headers, self._stored(MATCH_FACT)),
            "missing-matches",
        )

    def missing_documents(self) -> DataFrame:
        """Return the earliest document of each new or pending match missing from the delivery fact table."""
        match_keys = self.deliveries.select(MATCH_KEY).distinct()
        first_documents = get_first_documents(
            lookup_join(
                delivery_tallies(self.warehouse), match_keys, [MATCH_KEY], "left_semi"
            )
        )
        return materialize(
            facts.exclude_loaded_matches(
                first_documents, delivery_counts(self.warehouse)
            ),
            "missing-documents",
        )

    def add_teams_and_players(self) -> None:
        add_members(
            self.warehouse, TEAM_DIM, dimensions.teams(self.new_rows(MATCH_CLEAN))
        )
        teams = self.warehouse.read(TEAM_DIM)
        squad_entries = (
            self.new_rows(PLAYER_CLEAN)
            .select(*WAITING_SQUADS.columns)
            .union(self._stored(WAITING_SQUADS))
        )
        add_members(
            self.warehouse, PLAYER_DIM, dimensions.extract_players(squad_entries, teams)
        )
        unmatched = lookup_join(
            squad_entries.distinct(),
            select_renamed(teams, country="team_name"),
            ["country"],
            "left_anti",
        )
        self._replace(WAITING_SQUADS, unmatched)

    def add_matches(self, matches: DataFrame) -> DataFrame:
        summaries = facts.build_match_summaries(
            matches, delivery_tallies(self.warehouse)
        )
        return self._append(
            MATCH_FACT,
            facts.build_match_fact(summaries, read_match_dimensions(self.warehouse)),
        )

    def add_deliveries(
        self, documents: DataFrame, duplicate_candidates: DataFrame
    ) -> DataFrame:
        deduplicated = filter_by_documents(
            deduplicate_rows(self.deliveries, duplicate_candidates),
            hint_shuffle_hash(documents),
        )
        teams = self.warehouse.read(TEAM_DIM)
        players = self.warehouse.read(PLAYER_DIM)
        return self._append(
            DELIVERY_FACT,
            facts.build_delivery_fact(
                deduplicated, teams, players, chosen_from=self.deliveries
            ),
        )

    def finish(self, pending_matches: DataFrame, pending_documents: DataFrame) -> None:
        """Save pending rows for the next run and commit the checkpoint."""
        # Materialize first so Spark knows how small this side is and avoids shuffling the deliveries.
        pending_documents = materialize(pending_documents, "waiting-documents")
        self._replace(
            WAITING_DELIVERIES,
            filter_by_documents(self.deliveries, pending_documents).distinct(),
        )
        self._append(WAITING_MATCHES, pending_matches.filter("is_new"), self.progress)

    def _stored(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.table(spec).read(self.seen[spec])

    def _append(
        self, spec: TableSpec, df: DataFrame, progress: Progress | None = None
    ) -> DataFrame:
        return self.warehouse.table(spec).append(df, progress, self.seen[spec])

    def _replace(self, spec: TableSpec, df: DataFrame) -> None:
        self.warehouse.table(spec).replace(df, seen=self.seen[spec])
