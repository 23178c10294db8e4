"""Test the line similarity join against a brute-force comparison of each line with all preceding lines."""

import random
from fractions import Fraction

import pytest

from scorebook.llm import queries
from scorebook.llm.lines import (
    _build_frequency_masks,
    _meet,
    _bloom_prefilter,
    remove_similar_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    apply_random_edits,
    create_df,
    sort_rows,
    generate_words,
    get_physical_plan,
    collect_sorted,
)


def reference_deduplicate_lines(rows: list[tuple], threshold: str) -> list[tuple]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen, results = [], []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            if tokens := set(line.lower().encode().split()):
                if any(
                    denominator * (overlap := len(tokens & other))
                    >= numerator * (len(tokens) + len(other) - overlap)
                    for other in seen
                ):
                    removed.append(index)
                seen.append(tokens)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for index, line in enumerate(lines) if index not in removed
                ),
                removed,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_matches_reference_near_threshold_across_line_lengths(spark, threshold):
    rng, lines = random.Random(11), []
    for length in (1, 2, 4, 5, 9, 17, 26, 40, 58, 80, 90, 135, 190, 210, 700):
        original = variant = generate_words(rng, length, 9000)
        max_edits = 2 + int(2.5 * length * (1 - float(threshold)))
        for _ in range(14):
            truncated = original[
                : max(round(length * float(threshold)) + rng.randrange(-1, 2), 0)
            ]
            lines += [
                apply_random_edits(rng, original, rng.randrange(max_edits)),
                variant := apply_random_edits(rng, variant, max_edits // 2),
                truncated,
            ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(map(" ".join, lines[n::40]))) for n in range(40)]
    result_df = remove_similar_lines(
        create_df(spark, rows).repartition(3), float(threshold)
    )
    assert collect_sorted(
        result_df, "doc_id", "text", "removed_lines"
    ) == reference_deduplicate_lines(rows, threshold)


def test_oversized_cluster_fallback_matches_reference(
    spark, monkeypatch, scratch_tables
):
    monkeypatch.setattr("scorebook.llm.lines.CROWD", 16)
    rng = random.Random(15)
    original = generate_words(rng, 30, 9000)
    rows = [
        (n, " ".join(apply_random_edits(rng, original, rng.choice([1, 2, 9, 99]))))
        for n in range(600)
    ]
    result_df = remove_similar_lines(create_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "text", "removed_lines"
    ) == reference_deduplicate_lines(rows, "0.8")
    assert [
        table.isEmpty() for name, _, table in scratch_tables if name == "crowded"
    ] == [False]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_line = [f"token{n}" for n in range(40_000)]
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, "a b c d e"),
        (1, "a b c d e"),
        (1, "other words"),
        (5, " ".join(long_line)),
    ]
    changed = [
        (2, "first\n\nE\td  C b\n\nlast", "first\n\n\nlast"),
        (None, "first", ""),
        (3, "again\n" * 30_000 + "again", "again"),
        (6, "start\n" + " ".join(long_line[4000:]), "start"),
    ]
    result_df = remove_similar_lines(
        add_conflicting_columns(
            create_df(spark, unchanged + changed), "n_lines", "commonness"
        )
    )
    assert collect_sorted(result_df, "doc_id", "text") == sort_rows(
        unchanged + [(doc_id, text) for doc_id, _, text in changed]
    )
    actual = collect_sorted(
        result_df.filter("doc_id in (2, 100)"), "n_lines", "removed_lines", "line"
    )
    assert actual == [(0, [], "clutter"), (5, [2], "clutter")]


def test_handles_empty_input(spark):
    assert remove_similar_lines(create_df(spark, [])).collect() == []


def test_line_dedup_query_avoids_python_udfs_and_per_line_frequency_table_copies(
    spark, data_dir, scratch_tables
):
    folder = str(data_dir / "sf0.001")
    result_df = queries.line_dedup(spark, folder)
    rows = collect_sorted(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    assert collect_sorted(
        result_df, "doc_id", "text", "removed_lines"
    ) == reference_deduplicate_lines(rows, "0.8")
    for plan in (
        get_physical_plan(result_df),
        *(plan for name, plan, _ in scratch_tables if name != "commonness"),
    ):
        assert not any(
            fragment in plan
            for fragment in (
                "Python",
                "Arrow",
                "Cartesian",
                "NestedLoop",
                "AS commonness",
            )
        )


def test_texts_are_split_once_and_short_lines_are_joined_on_narrow_rows(
    spark, scratch_tables
):
    rows = [(1, "a b c d e\nf g"), (2, "a b c d\nh"), (3, "i j")]
    num_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    result_df = remove_similar_lines(create_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "text", "removed_lines"
    ) == reference_deduplicate_lines(rows, "0.8")
    plans = {name: plan for name, plan, _ in scratch_tables}
    assert (
        "InMemoryTableScan" in plans["commonness"]
        and "InMemoryTableScan" in plans["lines"]
    )
    assert [
        len(table.columns) for name, _, table in scratch_tables if name == "suspects"
    ] == [4, 5, 7]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_before
    assert spark.conf.get("parquet.enable.dictionary", None) is None


@pytest.mark.parametrize(("bits", "most"), [(18, 210), (1, 2000)])
def test_bloom_filter_has_no_false_negatives_at_any_load(
    spark, monkeypatch, bits, most
):
    monkeypatch.setattr("scorebook.llm.lines._SIEVE_BITS", bits)
    docs_df = spark.range(2000).selectExpr("id as doc", "xxhash64(id) as version")
    candidate_ids = [
        row.doc
        for row in _bloom_prefilter(docs_df, docs_df.filter("doc < 200")).collect()
    ]
    assert sorted(candidate_ids)[:200] == list(range(200)) and len(candidate_ids) < most


def make_cluster_with_outlier_first(cluster_size: int) -> list[tuple]:
    """Build a cluster of near-duplicate lines. The first has its rarest tokens but matches only its last line."""
    core_tokens = [f"core{n}" for n in range(40)]
    extra_tokens = [f"other{n}" for n in range(20)]
    lines = [
        core_tokens + extra_tokens[:10],
        *(core_tokens + [f"own{n}"] for n in range(cluster_size)),
        core_tokens + extra_tokens[:5],
    ]
    lines += [extra_tokens] * (4 * cluster_size)
    return [(doc_id, " ".join(line)) for doc_id, line in enumerate(lines)]


def test_large_cluster_avoids_all_pairs_join(spark, monkeypatch):
    joins = []
    rows = make_cluster_with_outlier_first(300)

    def join_spy(*args):
        joins.append(_meet(*args))
        return joins[-1]

    monkeypatch.setattr("scorebook.llm.lines._meet", join_spy)
    result_df = remove_similar_lines(create_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "text", "removed_lines"
    ) == reference_deduplicate_lines(rows, "0.8")
    assert max(join.count() for join in joins) < 20 * 300


def test_multi_block_cluster_detects_lines_with_a_single_match(
    spark, monkeypatch, scratch_tables
):
    monkeypatch.setattr("scorebook.llm.lines.BLOCK_TOKENS", 200)
    rng, lines = random.Random(19), []
    original = generate_words(rng, 50, 9000)
    for _ in range(150):
        lines += [
            variant := apply_random_edits(rng, original, rng.choice([2, 12, 16])),
            apply_random_edits(rng, variant, 8),
        ]
    rows = [(doc_id, " ".join(line)) for doc_id, line in enumerate(lines)]
    result_df = remove_similar_lines(create_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "text", "removed_lines"
    ) == reference_deduplicate_lines(rows, "0.8")
    assert any(
        [not table.isEmpty() for name, _, table in scratch_tables if name == "found"][
            1:
        ]
    )


@pytest.mark.parametrize(("bits", "most"), [(18, 45), (1, 540)])
def test_groups_only_candidate_duplicate_token_sets(
    spark, monkeypatch, scratch_tables, bits, most
):
    monkeypatch.setattr("scorebook.llm.lines._SIEVE_BITS", bits)
    rows = [(n, f"a{n} b{n} c{n} d{n}\nfooter{n % 40}") for n in range(500)] + [
        (500, "d7 c7 b7 a7 more")
    ]
    result_df = remove_similar_lines(create_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "text", "removed_lines"
    ) == reference_deduplicate_lines(rows, "0.8")
    (num_groups,) = [
        table.count() for name, _, table in scratch_tables if name == "originals"
    ]
    assert 40 <= num_groups < most


def test_dissimilar_line_sharing_rare_token_does_not_trigger_second_search(
    spark, scratch_tables
):
    rng, common_tokens, lines = (
        random.Random(23),
        [f"common{n}" for n in range(200)],
        [],
    )
    for n in range(200):
        original = [f"shared{n // 2}", f"own{n}", *rng.sample(common_tokens, 18)]
        lines += [original, [*original, f"added{n}"]]
    rows = [(doc_id, " ".join(line)) for doc_id, line in enumerate(lines)]
    result_df = remove_similar_lines(create_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "text", "removed_lines"
    ) == reference_deduplicate_lines(rows, "0.8")
    assert [
        table.count() for name, _, table in scratch_tables if name == "settled"
    ] == [200]


def test_tokens_are_counted_before_the_unused_slots_are_added(spark, scratch_tables):
    _build_frequency_masks(spark.range(7).selectExpr("array(id) as tokens"), 10)
    ((_, plan, table),) = scratch_tables
    assert plan.index("Union") < plan.index("partial_count")
    assert [
        (mask >> 56 & 255) ^ slot >> 2
        for slot, mask in enumerate(table.first().commonness)
    ] == [6] + [0] * 1023
