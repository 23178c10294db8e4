"""Group near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Documents with the same shingle set are collapsed into one node. Nodes that share an LSH bucket are candidates.
Their signatures are compared batch by batch until the posterior rules the pair out. Texts are joined in only
for the remaining pairs, which are verified on their full shingle sets.

A large group of near duplicates produces many candidate pairs, but a star graph is enough to connect it. Each
bucket is therefore first compared with a single pivot. After that, only members outside the bucket's largest
component are compared with all others, which preserves connectivity. Both steps run in tiles of bounded size.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from scorebook.llm.buffers import flatten_bytes
from scorebook.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    build_document_key,
    select_texts,
    get_unused_column_name,
)
from scorebook.llm.runtime import configure_workers, materialize_table
from scorebook.llm.signatures import SimilarityConfig
from scorebook.operators.graph import connected_components
from scorebook.operators.joins import lookup_join

# Approximate number of shingles on each side of a tile. Each node adds a fixed overhead to its shingle count.
TILE_SHINGLES = 60_000
_NODE_OVERHEAD = 100

# A bucket with more than this many members outside its largest component gets another pivot before the full comparison.
CROWD = 200

_TILE_KEY = ["bucket", "row", "column"]
_ANY_BAND = -1


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and ``kept`` is true if
    it equals the row's id. Null texts and texts without words have no shingles and match nothing. ``component_id`` is
    null only if the component has no non-null id. Duplicate rows get identical results. Other columns are dropped.
    """
    doc_id, component_id = (
        nullif(name, lit(NULL_ID_SENTINEL)) for name in ("doc", "leader.doc")
    )
    return _assign_representatives(
        select_texts(docs, id_col, text_col), similarity
    ).select(
        doc_id.alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first document of each group, with all its columns. It is returned once even if its row is duplicated."""
    representatives = _assign_representatives(
        select_texts(docs, id_col, text_col), similarity
    ).filter(struct(*DOCUMENT_KEY) == col("leader"))
    key_cols = [get_unused_column_name(docs, name) for name in DOCUMENT_KEY]
    keyed_docs = docs.withColumns(
        dict(zip(key_cols, build_document_key(id_col, text_col)))
    )
    return (
        lookup_join(
            keyed_docs,
            representatives.select(*DOCUMENT_KEY).toDF(*key_cols),
            key_cols,
            "left_semi",
        )
        .dropDuplicates(key_cols)
        .drop(*key_cols)
    )


def _assign_representatives(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's document key, ``n_shingles``, and the key of its group's first document as ``leader``."""
    configure_workers(documents.sparkSession)

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY}
                | similarity.sign(batch["text"])
            )

    schema = "doc long, version long, n_shingles long, digest binary, buckets array<long>, sketch binary"
    signatures = materialize_table(
        documents.mapInArrow(compute_signatures, schema), "signatures"
    )
    nodes = materialize_table(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(struct(*DOCUMENT_KEY, "n_shingles", "buckets", "sketch")).alias(
                "first"
            ),
            count("*").alias("copies"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        ),
        "nodes",
    )
    node_components = _with_component(
        nodes, _find_components(nodes, documents, similarity)
    )
    first_doc = F.min(struct(*DOCUMENT_KEY))
    representatives = node_components.groupBy("component").agg(
        first_doc.alias("leader"), F.sum("copies").alias("rows")
    )
    representative_by_digest = lookup_join(
        node_components, representatives.filter(col("rows") > 1), ["component"]
    ).select("digest", "leader")
    return lookup_join(signatures, representative_by_digest, ["digest"], "left").select(
        *DOCUMENT_KEY,
        "n_shingles",
        coalesce("leader", struct(*DOCUMENT_KEY)).alias("leader"),
    )


def _find_components(
    nodes: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a node with a smaller id."""
    entries = nodes.select(
        "node",
        "copies",
        (col("n_shingles") + _NODE_OVERHEAD).alias("weight"),
        posexplode("buckets").alias("band", "bucket"),
    )
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    members = materialize_table(
        lookup_join(entries, shared_buckets, ["bucket"], "left_semi"), "buckets"
    )
    candidates = lookup_join(
        nodes, members.select("node").distinct(), ["node"], "left_semi"
    )
    with_texts = lookup_join(
        documents,
        candidates.select(*DOCUMENT_KEY, "node", "buckets", "sketch"),
        DOCUMENT_KEY,
    )
    candidates = materialize_table(
        with_texts.drop(*DOCUMENT_KEY).dropDuplicates(["node"]), "candidates"
    )

    edges = _find_verified_edges(
        _merge_buckets_by_pivot(members.withColumn("component", col("node"))),
        candidates,
        similarity,
    )
    prev_hot_probe_count = float("inf")
    while True:
        roots = connected_components(edges)
        unresolved = materialize_table(
            _find_unresolved_buckets(_with_component(members, roots)), "unsettled"
        )
        is_hot_bucket_probe = col("probes") & (col("outsiders") > CROWD)
        unresolved_count, hot_probe_count = unresolved.agg(
            count("*"), count_if(is_hot_bucket_probe)
        ).first()
        if not unresolved_count:
            return roots
        if not hot_probe_count or hot_probe_count > prev_hot_probe_count / 2:
            return connected_components(
                roots.union(_find_verified_edges(unresolved, candidates, similarity))
            )
        edges = roots.union(
            _find_verified_edges(
                _merge_buckets_by_pivot(unresolved.filter(is_hot_bucket_probe)),
                candidates,
                similarity,
            )
        )
        prev_hot_probe_count = hot_probe_count


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup_join(df, roots, ["node"], "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _merge_buckets_by_pivot(members: DataFrame) -> DataFrame:
    """Merge the buckets that share a pivot. The pivot is the most duplicated node, which is likely the original."""
    pivots = members.groupBy("bucket").agg(
        max_by("node", struct("copies", F.hash("node"), "node")).alias("pivot")
    )
    return (
        lookup_join(members, pivots, ["bucket"])
        .select(col("pivot").alias("bucket"), "node", "component", "weight")
        .distinct()
        .withColumns({"band": lit(_ANY_BAND), "probes": col("node") == col("bucket")})
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging those outside the largest as ``probes``."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    unresolved = lookup_join(
        members, bucket_stats.filter(col("outsiders") > 0), ["bucket"]
    )
    return unresolved.withColumn("probes", col("component") != col("largest")).drop(
        "largest"
    )


def _find_verified_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each bucket's probes with all its members, and return edges between the components that match."""

    def prune(tile: pa.Table) -> pa.Table:
        return _prune_candidates(tile, similarity)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, similarity)

    with_sketches = lookup_join(
        _assign_tiles(members), candidates.select("node", "buckets", "sketch"), ["node"]
    )
    remaining_candidates = with_sketches.groupBy(*_TILE_KEY).applyInArrow(
        prune,
        "bucket long, row long, column long, node long, component long, partners array<long>",
    )
    with_texts = lookup_join(
        remaining_candidates,
        candidates.select("node", col("text").cast("binary")),
        ["node"],
    )
    return with_texts.groupBy(*_TILE_KEY).applyInArrow(verify, "node long, root long")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each bucket into a grid of tiles, replicating probes across their row and all members down their column."""
    grids = members.groupBy("bucket").agg(
        ceil(F.sum(when(col("probes"), col("weight"))) / TILE_SHINGLES).alias("rows"),
        ceil(F.sum("weight") / TILE_SHINGLES).alias("columns"),
    )
    node_row, node_column = (
        pmod(xxhash64("node"), col(dimension)) for dimension in ("rows", "columns")
    )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda row: make_tile(row, node_column)
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda column: make_tile(node_row, column)
    )
    return (
        lookup_join(members, grids, ["bucket"])
        .select(
            "*",
            inline(
                when(col("probes"), array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .select(
            *(*_TILE_KEY, "band", "node", "component", "probes"),
            (col("probes") & (col("row") == node_row)).alias("asks"),
            (col("column") == node_column).alias("answers"),
        )
    )


def _prune_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the tile's nodes that are in a pair that passes pruning, each with the ``partners`` to verify it against."""
    nodes, components, is_probe, is_query, is_target = (
        tile[name].to_numpy()
        for name in ("node", "component", "probes", "asks", "answers")
    )
    sketches = flatten_bytes(tile["sketch"].combine_chunks())[0].reshape(len(tile), -1)
    # Compare each pair only in the first band in which it shares a bucket.
    earlier_buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    earlier_buckets = earlier_buckets[:, : max(tile["band"][0].as_py(), 0)]
    partners = [nodes[:0]] * len(tile)
    keep_mask = np.zeros(len(tile), bool)
    for query in np.flatnonzero(is_query):
        targets = np.flatnonzero(
            is_target
            & (components != components[query])
            & (~is_probe | (nodes > nodes[query]))
        )
        targets = targets[
            ~(earlier_buckets[targets] == earlier_buckets[query]).any(axis=1)
        ]
        targets = similarity.survivors(sketches[query], sketches, targets)
        partners[query] = nodes[targets]
        keep_mask[targets] = True
        keep_mask[query] |= len(targets) > 0
    result = tile.select([*_TILE_KEY, "node", "component"])
    return result.append_column(
        "partners", pa.array(partners, pa.list_(pa.int64()))
    ).filter(keep_mask)


def _verify_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify the remaining pairs on their full shingle sets, using union-find to skip those already connected."""
    nodes = tile["node"].to_pylist()
    index_by_node = dict(zip(nodes, itertools.count()))
    component_by_node = dict(zip(nodes, tile["component"].to_pylist()))
    shingle_ids = {}
    id_counter = itertools.count()
    parent = {}

    @cache
    def get_shingle_set(node: int) -> frozenset[int]:
        return frozenset(
            map(
                shingle_ids.setdefault,
                similarity.shingles(tile["text"][index_by_node[node]].as_py()),
                id_counter,
            )
        )

    def find_root(component: int) -> int:
        while (ancestor := parent.get(component)) is not None:
            parent[component] = component = parent.get(ancestor, ancestor)
        return component

    for node, partners in zip(nodes, tile["partners"]):
        for partner in partners.values.to_numpy().tolist():
            min_root, max_root = sorted(
                (
                    find_root(component_by_node[node]),
                    find_root(component_by_node[partner]),
                )
            )
            if min_root != max_root and similarity.holds(
                get_shingle_set(node), get_shingle_set(partner)
            ):
                parent[max_root] = min_root
    merged_components = list(parent)
    return pa.table(
        {
            "node": pa.array(merged_components, pa.int64()),
            "root": pa.array(map(find_root, merged_components), pa.int64()),
        }
    )
