"""Tests for shuffles, sorts and partitioning when tables are too large to broadcast."""

import pytest
from pyspark.sql.functions import collect_list, spark_partition_id, xxhash64

from scorebook.models import forecasts, ratings
from scorebook.operators import equilibrium, facts, ordered
from scorebook.operators.repeats import deduplicate_first_document_rows
from scorebook.plans.facts import delivery_fact_increment
from scorebook.quality.clean import check_ball_totals
from scorebook.reports import scorecards, standings
from scorebook.schemas import (
    DELIVERY_CLEAN,
    DELIVERY_FACT,
    MATCH_KEY,
    MATCH_CLEAN,
    PLAYER_DIM,
    TEAM_DIM,
)
from scorebook.session import configure
from scorebook.sources.scratch import materialize, materialize_buckets
from scorebook.sources.table import Table
from scorebook.sources.warehouse import open_warehouse
from tests.samples import delivery_fact_row, delivery_row, header_row
from tests.support import (
    create_df,
    get_plan_node_inputs,
    get_physical_plan,
    session_settings,
    find_plan_nodes,
    values,
    write_tables,
)

KEYS = ("team_id", "bowler_id", "batter_id", "non_striker_id")


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session configured with the library's cluster defaults."""
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    with monkeypatch.context() as patch:
        patch.setattr(spark.sparkContext, "master", "yarn")
        return configure(session)


@pytest.fixture
def teams(spark):
    return create_df(spark, TEAM_DIM.columns, [(1, "Larks"), (2, "Wrens")])


@pytest.fixture
def players(spark):
    return create_df(
        spark,
        PLAYER_DIM.columns,
        [(11, 1, "Ann"), (12, 1, "Bea"), (21, 2, "Cat"), (22, 2, "Ann")],
    )


def find_ball_shuffles_by_player(df):
    shuffles = [
        node
        for node, columns in get_plan_node_inputs(df, "Exchange")
        if "runs" in columns
    ]
    return [
        node
        for node in shuffles
        if MATCH_KEY not in node and any(role in node for role in facts.PLAYER_ROLES)
    ]


def test_squad_key_lookup_avoids_shuffle_per_role(spark, no_broadcasts, teams, players):
    deliveries = [
        delivery_row(1),
        delivery_row(1),
        delivery_row(1, 2, bowler="Ann", non_striker="Cat"),
        delivery_row(1, 3, team_name=None),
        delivery_row(1, 4, "later.json", day=1),
        delivery_row(2, non_striker=None),
    ]
    headers_df = create_df(spark, MATCH_CLEAN.columns, [header_row(1)])
    fact_df = facts.build_delivery_fact_by_squad(
        create_df(spark, DELIVERY_CLEAN.columns, deliveries), headers_df, teams, players
    )
    assert find_ball_shuffles_by_player(fact_df) == []
    assert values(fact_df, *KEYS) == [
        (-1, -1, -1, -1),
        (1, -1, 11, -1),
        (1, 21, 11, 12),
        (1, 22, 11, -1),
    ]


def find_full_delivery_sorts(df):
    return [
        node
        for node, columns in get_plan_node_inputs(df, "Sort")
        if {"over_no", "stg_file_hashkey"} <= set(columns)
    ]


def test_standings_do_not_sort_deliveries(
    spark, no_broadcasts, rough_tables, monkeypatch
):
    monkeypatch.setattr(
        standings, "running_sums", lambda df, *_, **sums: df.withColumns(sums)
    )
    assert (
        find_full_delivery_sorts(standings.league_standings(spark, rough_tables)) == []
    )


def test_partitions_stay_under_one_million_rows_with_low_parallelism(spark, tmp_path):
    session = configure(spark.newSession())
    path = str(tmp_path / "rows")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.range(3_000_000, numPartitions=24).select(
        xxhash64("id").alias("key")
    ).write.parquet(path)
    scanned_df = session.read.parquet(path)
    for df in (scanned_df, scanned_df.repartition("key")):
        assert (
            max(values(df.groupBy(spark_partition_id()).count(), "count")) < 1_000_000
        )


def test_join_to_players_with_same_name_avoids_shuffle_per_role(
    spark, no_broadcasts, teams, players
):
    deliveries_df = create_df(
        spark,
        DELIVERY_CLEAN.columns,
        [delivery_row(1), delivery_row(1, 2, bowler="Dot")],
    )
    fact_df = facts.build_delivery_fact(deliveries_df, teams, players)
    assert find_ball_shuffles_by_player(fact_df) == []
    assert values(fact_df, *KEYS) == [(1, 21, 11, 12), (1, 21, 22, 12)]


def get_shuffled_string_columns(df):
    """Return the string column names in each shuffle of delivery rows."""
    schemas = [
        node.schema()
        for node in find_plan_nodes(df, "Exchange")
        if "runs" in node.schema().fieldNames()
    ]
    return [
        {
            field.name()
            for field in schema.fields()
            if field.dataType().typeName() == "string"
        }
        for schema in schemas
    ]


def test_delivery_fact_uses_one_shuffle_without_name_columns(
    spark, no_broadcasts, teams, players
):
    fact_df = facts.build_delivery_fact(
        create_df(spark, DELIVERY_CLEAN.columns, [delivery_row(1, batter="Bea")]),
        teams,
        players,
    )
    assert get_shuffled_string_columns(fact_df) == [
        {"extra_type", "player_out", "player_out_kind"}
    ]
    assert values(fact_df, *KEYS, "team_name", *facts.PLAYER_ROLES) == [
        (1, 21, 12, 12, "Larks", "Cat", "Bea", "Bea")
    ]


def test_dropping_later_documents_does_not_shuffle_full_delivery_rows(spark):
    deliveries = [
        delivery_row(number, name=f"{day}.json", day=day)
        for number in range(20)
        for day in (0, 1)
    ]
    deduplicated_df = deduplicate_first_document_rows(
        create_df(spark, DELIVERY_CLEAN.columns, deliveries)
    )
    assert [row.stg_file_name for row in deduplicated_df.collect()] == ["0.json"] * 20
    final_plan = get_physical_plan(deduplicated_df).partition("== Initial Plan ==")[0]
    assert "hashpartitioning" not in final_plan


def test_delivery_fact_resolves_name_hash_collisions(spark, teams, players):
    names_df = spark.range(300_000).selectExpr(
        "concat('Player ', md5(string(id))) as name"
    )
    names_by_hash_df = names_df.groupBy(facts._name_hash("name")).agg(
        collect_list("name").alias("names")
    )
    name_a, name_b = names_by_hash_df.filter("size(names) = 2").first().names
    deliveries_df = create_df(
        spark,
        DELIVERY_CLEAN.columns,
        [delivery_row(1, bowler=name, batter="Bea") for name in (name_a, name_b)],
    )
    for bowlers in ([(31, 2, name_a)], [(31, 2, name_a), (32, 2, name_b)]):
        fact_df = facts.build_delivery_fact(
            deliveries_df,
            teams,
            players.union(create_df(spark, PLAYER_DIM.columns, bowlers)),
        )
        assert values(fact_df, "bowler_id", "bowler") == [
            (key, name) for key, _, name in bowlers
        ]


def test_team_and_player_names_resolve_against_their_own_dimensions(
    spark, teams, players
):
    deliveries = [
        delivery_row(1, team_name=name, batter="Bea")
        for name in ("Larks", "Larks", "Wrens", "Cat", "", None)
    ]
    deliveries += [
        delivery_row(2, batter="Bea", non_striker=name)
        for name in ("Larks", "Wrens", "", None)
    ]
    fact_df = facts.build_delivery_fact(
        create_df(spark, DELIVERY_CLEAN.columns, deliveries),
        teams.union(create_df(spark, TEAM_DIM.columns, [(3, "Wrens"), (4, None)])),
        players.union(
            create_df(spark, PLAYER_DIM.columns, [(31, 1, "Larks"), (32, 1, None)])
        ),
    )
    expected = [(1, 1, 12), (1, 1, 12), (1, 2, 12), (1, 3, 12), (2, 1, 31)]
    assert values(fact_df, "match_id", "team_id", "non_striker_id") == expected


def test_skewed_and_null_match_keys_preserve_all_deliveries(spark, teams, players):
    bowler_ids = range(1000, 1010 + facts.MATCH_SKEW_THRESHOLD)
    same_name_ids = range(100, 110 + facts.NAME_SKEW_THRESHOLD)
    extra_players = [(key, 2, f"Bowler {key}") for key in bowler_ids] + [
        (key, key, "Eve") for key in same_name_ids
    ]
    deliveries = [
        delivery_row(None),
        delivery_row(1),
        delivery_row(2),
        delivery_row(2, 2, bowler="Eve"),
    ]
    deliveries += [delivery_row(3, key, bowler=f"Bowler {key}") for key in bowler_ids]
    all_players_df = players.union(create_df(spark, PLAYER_DIM.columns, extra_players))
    fact_df = facts.build_delivery_fact(
        create_df(spark, DELIVERY_CLEAN.columns, deliveries), teams, all_players_df
    )
    match_bowler_pairs = [
        (None, 21),
        (1, 21),
        (2, 21),
        *((2, key) for key in same_name_ids),
        *((3, key) for key in bowler_ids),
    ]
    assert values(fact_df, "match_id", "bowler_id", "batter_id") == [
        (*pair, key) for pair in match_bowler_pairs for key in (11, 22)
    ]


@pytest.mark.parametrize("n_loaded, n_new", [(2, 3000), (3000, 2), (3000, 3000)])
def test_incremental_load_shuffles_deliveries_once_regardless_of_match_count(
    spark, tmp_path, monkeypatch, n_loaded, n_new
):
    match_ids = [n * n * 7919 for n in range(n_loaded + n_new)]
    loaded_ids = match_ids[:n_loaded]
    new_ids = match_ids[n_loaded:]
    deliveries = [
        delivery_row(match_id)
        for match_id in (*match_ids, None, None, loaded_ids[0], new_ids[0])
    ]
    deliveries += [
        delivery_row(new_ids[1], 2, non_striker=None),
        delivery_row(new_ids[1], 3, "later.json", day=1),
    ]
    tables = write_tables(
        tmp_path,
        deliveries=deliveries,
        stored_delivery_facts=[delivery_fact_row(match_id) for match_id in loaded_ids],
        stored_teams=[(1, "Larks")],
        stored_players=[(1, 1, "Ann"), (2, 1, "Bea"), (3, 2, "Cat")],
    )
    shuffles, original_append = [], Table.append

    def spy_append(table, df, *args, **kwargs):
        if table.spec == DELIVERY_FACT:
            shuffles.extend(
                node
                for node, columns in get_plan_node_inputs(df, "Exchange")
                if "runs" in columns
            )
        return original_append(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "append", spy_append)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        assert values(delivery_fact_increment(spark, tables), "match_id") == [
            None,
            None,
            *new_ids,
        ]
    # Ignore the keyless repartition of rows with a null match key and the all-column shuffle of matches with duplicates.
    assert (
        len(
            [
                node
                for node in shuffles
                if "hashpartitioning" in node and "delivery_no" not in node
            ]
        )
        == 1
    )


def test_small_increment_to_large_fact_filters_loaded_deliveries_without_shuffle(spark):
    loaded_df = materialize(spark.range(5000).toDF("match_id"), "loaded")
    deliveries_df = create_df(
        spark,
        DELIVERY_CLEAN.columns,
        [delivery_row(number) for number in (None, 1, 5000, 5000)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        new_df = facts.prefilter_new_deliveries(deliveries_df, loaded_df)
        assert get_plan_node_inputs(new_df, "Exchange") == []
        assert values(new_df, MATCH_KEY) == [None, 5000, 5000]
        assert (
            values(facts.prefilter_new_deliveries(deliveries_df.limit(0), loaded_df))
            == []
        )


@pytest.mark.parametrize(
    "job",
    [
        check_ball_totals,
        scorecards.innings_progress,
        scorecards.match_score_exact,
        scorecards.batting_scorecard,
        scorecards.bowling_scorecard,
        scorecards.partnerships,
    ],
)
def test_first_document_selection_does_not_sort_deliveries(
    spark, no_broadcasts, rough_tables, job
):
    assert find_full_delivery_sorts(job(spark, rough_tables)) == []


def test_chase_features_do_not_sort_deliveries(spark, no_broadcasts, rough_tables):
    sorts = get_plan_node_inputs(
        forecasts.build_chase_features(open_warehouse(spark, rough_tables)), "Sort"
    )
    inputs_with_lineage = [
        columns for _, columns in sorts if "stg_file_hashkey" in columns
    ]
    assert [
        columns
        for columns in inputs_with_lineage
        if "team_name" in columns or "over_no" in columns
    ] == []


def test_player_rating_iteration_does_not_shuffle_edges_or_history(
    spark, no_broadcasts, tmp_path, monkeypatch
):
    deliveries = [
        delivery_fact_row(1, batter_id=n % 3, bowler_id=n % 2, runs=n % 6)
        for n in range(60)
    ]
    tables = write_tables(tmp_path, stored_delivery_facts=deliveries)
    shuffled_columns = set()

    def spy_materialize_buckets(df, name, *args):
        if name == "values":
            shuffled_columns.update(
                *(columns for _, columns in get_plan_node_inputs(df, "Exchange"))
            )
        return materialize_buckets(df, name, *args)

    monkeypatch.setattr(equilibrium, "materialize_buckets", spy_materialize_buckets)
    monkeypatch.setattr(equilibrium, "MAX_BUCKET_EDGES", 4)
    actual_ratings = [
        row[-1] for row in values(ratings.batter_bowler_ratings(spark, tables))
    ]
    assert actual_ratings == pytest.approx(
        [2.5 - 20 / 70, 2.5, 2.5 + 20 / 70, 2.5 - 15 / 80, 2.5 + 15 / 80], abs=0.005
    )
    assert "player_id" in shuffled_columns and not shuffled_columns & {
        "opponent_id",
        "steps",
        "targets",
    }
    assert spark.catalog.listTables(pattern="scorebook_scratch_*") == []


def test_union_of_dimension_members_uses_few_partitions_on_cluster(cluster):
    officials_df, referees_df = (
        cluster.range(size, numPartitions=2)
        .selectExpr("sha2(string(id), 256) as name")
        .distinct()
        for size in (80_000, 100)
    )
    assert officials_df.union(referees_df).distinct().rdd.getNumPartitions() < 100


def test_match_headers_are_not_broadcast(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        match_details=[header_row(1)],
        deliveries=[delivery_row(1), delivery_row(1, 2)],
    )
    warehouse = open_warehouse(spark, tables)
    summaries_df = facts.build_match_summaries(
        warehouse.read(MATCH_CLEAN),
        facts.aggregate_team_totals(warehouse.read(DELIVERY_CLEAN)),
    )
    assert [
        columns
        for _, columns in get_plan_node_inputs(summaries_df, "BroadcastExchange")
        if len(columns) > 1
    ] == []
    assert values(summaries_df, MATCH_KEY, "bowls_played_by_team_a") == [(1, 2)]


def max_sort_sample_size(session):
    """Return the maximum number of keys sampled for range partitioning. Spark oversamples 3x in case of uneven partitions."""
    samples_per_partition = int(
        session.conf.get("spark.sql.execution.rangeExchange.sampleSizePerPartition")
    )
    return (
        3
        * samples_per_partition
        * int(
            session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
    )


def test_row_numbering_limits_sort_sample_size_on_cluster(cluster):
    numbered_df = ordered.add_row_numbers(
        cluster.range(100_000, numPartitions=2), ["id"], "number"
    )
    assert max_sort_sample_size(cluster) < 100_000
    assert numbered_df.filter("number = id + 1").count() == 100_000


def test_batter_runs_limits_sort_sample_size_on_cluster(cluster, rough_tables):
    rows = [
        tuple(row[:3])
        for row in scorecards.batter_runs(cluster, rough_tables).collect()
    ]
    assert max_sort_sample_size(cluster) < 100_000
    assert rows and rows == sorted(rows)


def test_halfway_features_do_not_sort_deliveries(spark, no_broadcasts, rough_tables):
    assert (
        find_full_delivery_sorts(
            forecasts.build_halfway_features(open_warehouse(spark, rough_tables))
        )
        == []
    )
