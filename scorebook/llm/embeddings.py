"""Group near-duplicate embeddings with an exact similarity search over pairs of cover trees.

Identical vectors are deduplicated into one node. Each label's nodes are sorted by orthant and split into blocks
of bounded size, however large the label is, and a cover tree is built per block. Spark performs the first step of
the dual-tree traversal by pruning tree pairs whose bounding balls are too far apart. Each remaining pair is
traversed in a task, which returns a link count per vector and a spanning forest instead of every link.

Pruning effectiveness depends on the data. No exact index helps with unclustered high-dimensional vectors,
for which the cost is quadratic in the number of vectors per label.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from scorebook.llm import cover_tree
from scorebook.llm.cover_tree import CoverTree
from scorebook.llm.runtime import configure_workers, materialize_table
from scorebook.operators.graph import connected_components
from scorebook.operators.joins import lookup_join
from scorebook.operators.ordered import add_row_numbers

BLOCK_VECTORS = 1024

_ORTHANT_AXES = 48
_DIGEST = ["digest", "check"]


def find_embedding_groups(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Group near-duplicate vectors and return the id, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if they have the same label and dimension, and a cosine similarity of at least
    ``threshold`` in double precision. ``n_links`` counts the other directly linked rows, including duplicates.
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true if that is the row's
    own id. A null id is the minimum only if the component has no other id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Other columns are dropped.
    """
    prepared = _prepare_vectors(vectors, id_col, vector_col, label_col)
    trees = _build_block_trees(prepared, block_vectors)
    link_summaries = materialize_table(
        _compare_blocks(
            trees, threshold, _tallies, "node long, n_links long, root long"
        ),
        "tallies",
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = lookup_join(
        trees.select("node", "least_id", *_DIGEST), link_counts, ["node"]
    )
    nodes = lookup_join(
        nodes,
        connected_components(link_summaries.select("node", "root")),
        ["node"],
        "left",
    )
    nodes = nodes.withColumn("root", coalesce("root", "node"))
    nodes = lookup_join(
        nodes,
        nodes.groupBy("root").agg(F.min("least_id").alias("component_id")),
        ["root"],
    )
    component_id = coalesce("component_id", "id")
    return lookup_join(prepared.select("id", *_DIGEST), nodes, _DIGEST, "left").select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def find_embedding_pairs(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return the pairs of distinct vectors linked by :func:`find_embedding_groups`, as ``one`` and ``other``.

    Each vector is identified by the minimum id among its duplicates. Large clusters produce very many pairs.
    """
    trees = _build_block_trees(
        _prepare_vectors(vectors, id_col, vector_col, label_col), block_vectors
    )
    pairs = _compare_blocks(trees, threshold, _extract_pairs, "first long, second long")
    for node_col, output_col in (("first", "one"), ("second", "other")):
        pairs = lookup_join(
            pairs,
            trees.select(
                col("node").alias(node_col), col("least_id").alias(output_col)
            ),
            [node_col],
        )
    return pairs.select("one", "other")


def _prepare_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    """Select ``id``, ``vector``, the digest columns and ``space`` (a hash of label and dimension, null if invalid)."""
    vector = col(vector_col)
    label = col(label_col)
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    space = when(is_valid, xxhash64(label, size(vector)))
    df = vectors.select(
        col(id_col).cast("long").alias("id"),
        vector.alias("vector"),
        space.alias("space"),
    )
    return df.withColumns(
        {"digest": xxhash64("space", "vector"), "check": F.hash("space", "vector")}
    )


def _build_block_trees(df: DataFrame, block_vectors: int) -> DataFrame:
    """Return one row per distinct vector with its index (``place``) in its block's tree. The root row stores the tree."""
    configure_workers(df.sparkSession)
    leading_dims = F.slice("vector", 1, _ORTHANT_AXES)
    orthant = aggregate(
        leading_dims, lit(0).cast("long"), lambda acc, x: 2 * acc + (x > 0).cast("int")
    )
    distinct_vectors = (
        df.filter(col("space").isNotNull())
        .groupBy("space", *_DIGEST, "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("least_id"))
        .withColumn("orthant", orthant)
    )
    blocks = add_row_numbers(
        distinct_vectors, ["space", "orthant", *_DIGEST], "node", after=-1
    ).drop("orthant")
    blocks = blocks.withColumn(
        "block", call_function("div", col("node"), lit(block_vectors))
    )
    schema = f"{blocks.schema.toDDL()}, place long, tree binary, centre array<double>, radius double"
    return materialize_table(
        blocks.groupBy("space", "block").applyInArrow(_build_block_tree, schema),
        "trees",
    )


def _build_block_tree(block: pa.Table) -> pa.Table:
    block = block.sort_by("node")
    tree, order = cover_tree.build_tree(_to_matrix(block))
    centre, radius = cover_tree.get_bounding_ball(tree)
    indexed_block = block.take(order).append_column(
        "place", pa.array(np.arange(len(block)))
    )
    for name, value in (
        ("tree", tree.nodes.tobytes()),
        ("centre", centre),
        ("radius", radius),
    ):
        indexed_block = indexed_block.append_column(
            name, pa.array([value] + [None] * (len(block) - 1))
        )
    return indexed_block


def _compare_blocks(
    trees: DataFrame,
    threshold: float,
    build_output: Callable[[pa.Table, pa.Table, np.ndarray], pa.Table],
    columns: str,
) -> DataFrame:
    """Apply ``build_output`` to each pair of blocks that could contain a link, along with its adjacency matrix."""
    left_roots, right_roots = (
        trees.filter(col("place") == 0).select(
            "space", struct("block", "centre", "radius").alias(side)
        )
        for side in ("one", "other")
    )
    squared_diffs = zip_with(
        "one.centre", "other.centre", lambda x, y: (x - y) * (x - y)
    )
    centre_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    is_candidate = centre_distance <= col("one.radius") + col(
        "other.radius"
    ) + cover_tree.cosine_to_distance(threshold)
    candidate_pairs = (
        lookup_join(left_roots, right_roots, ["space"], also="one.block <= other.block")
        .filter(is_candidate)
        .select(
            "space", col("one.block").alias("low"), col("other.block").alias("high")
        )
        .withColumn("block", explode(array_distinct(array("low", "high"))))
    )

    def compare_block_pair(pair: pa.Table) -> pa.Table:
        low, high = (
            pair.filter(pc.field("block") == pair[side][0]).sort_by("place")
            for side in ("low", "high")
        )
        links = cover_tree.compute_adjacency(
            _deserialize_tree(low), _deserialize_tree(high), threshold
        )
        if pair["low"][0] != pair["high"][0]:
            return build_output(low, high, links)
        np.fill_diagonal(links, True)
        return build_output(low, low, links)

    members = trees.select(
        "space", "block", "place", "node", "copies", "vector", "tree"
    )
    return (
        lookup_join(members, candidate_pairs, ["space", "block"])
        .groupBy("space", "low", "high")
        .applyInArrow(compare_block_pair, columns)
    )


def _tallies(low: pa.Table, high: pa.Table, links: np.ndarray) -> pa.Table:
    """Return each linked node's count of linked rows and its connected component ``root`` within this block pair."""
    nodes = low["node"].to_numpy()
    low_root = np.full(len(low), -1)
    high_root = np.full(len(high), -1)
    for seed in sorted(np.flatnonzero(links.any(axis=1)), key=nodes.__getitem__):
        low_frontier = [seed] if low_root[seed] < 0 else []
        while len(low_frontier):
            high_frontier = np.flatnonzero(
                links[low_frontier].any(axis=0) & (high_root < 0)
            )
            low_root[low_frontier] = high_root[high_frontier] = nodes[seed]
            low_frontier = np.flatnonzero(
                links[:, high_frontier].any(axis=1) & (low_root < 0)
            )
    # When a block is compared with itself, subtract the self-link. The low side covers both ends of every link.
    sides = [(nodes, links @ high["copies"].to_numpy() - (low is high), low_root)]
    if low is not high:
        sides.append(
            (high["node"].to_numpy(), low["copies"].to_numpy() @ links, high_root)
        )
    link_summaries = pa.concat_tables(
        pa.table(side, ["node", "n_links", "root"]) for side in map(list, sides)
    )
    return link_summaries.filter(pc.field("n_links") > 0)


def _extract_pairs(low: pa.Table, high: pa.Table, links: np.ndarray) -> pa.Table:
    low_indices, high_indices = np.nonzero(np.triu(links, 1) if low is high else links)
    return pa.table(
        {
            "first": low["node"].take(low_indices),
            "second": high["node"].take(high_indices),
        }
    )


def _deserialize_tree(block: pa.Table) -> CoverTree:
    return CoverTree(
        _to_matrix(block), np.frombuffer(block["tree"][0].as_py(), cover_tree.NODE)
    )


def _to_matrix(block: pa.Table) -> np.ndarray:
    return block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
