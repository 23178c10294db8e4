"""Remove near-duplicate lines with an exact set-similarity join that uses only built-in functions.

Each line is represented as its token set, sorted by ascending frequency. Two similar lines must share a token in
their short prefixes, so only prefixes are joined, and length and positional filters prune most candidate pairs
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A parity bitmap filter prunes nearly
all the rest: the Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
The remaining candidates are verified on the actual tokens. None of the filters produces false negatives.

One earlier match is enough to remove a line. Identical sets are therefore deduplicated first, the main join is a
semi join, and the members of a large group (lines that share a join key) are compared with its first line. Those
that don't match it search the rest of the group and stop at the first match, without materializing pairs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import add, or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_size,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    lower,
    ltrim,
    min_by,
    nullifzero,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scorebook.llm.documents import (
    DOCUMENT_KEY,
    select_texts,
    with_struct_fields,
    join_document_results,
)
from scorebook.llm.expressions import let
from scorebook.llm.runtime import materialize_table
from scorebook.operators.joins import hint_shuffle_hash, lookup_join, union_all
from scorebook.operators.ordered import add_row_numbers

# Tokens are counted in 2^17 hash slots by default. The table is sent to every task, and at 1 MB it fits in CPU cache.
RARITY_BITS, MAX_RARITY_BITS = 17, 23

# Approximate entry count at which a join key is hot. Detection uses a sample in which such a key would occur eight times.
CROWD = 50_000
_MIN_SAMPLE_OCCURRENCES = 8

# Only the hottest keys are broadcast. Keys beyond this limit go through the regular join.
_MAX_HOT_KEYS = 1_000_000

# A key's group is large if its line count exceeds the prefix length of its longest line by more than this.
_SMALL_GROUP_LINES = 16

# Approximate tokens per block when searching a large group. A task holds one block at a time.
BLOCK_TOKENS = 1_000_000

# The broadcast Bloom filters for documents and sets have at most 2^18 64-bit words.
_SIEVE_BITS = 18

# Lines are only joined within a size band. Each band is wider than the previous one by this factor.
_BAND_RATIO = 1.5

# Bitmap width in 64-bit words -> (first band, last band). The wider bitmaps start at 87 and 195 tokens.
_BANDS_BY_BITMAP_WIDTH = {1: (0, 10), 2: (11, 12), 4: (13, 63)}

# Boundaries that split the token hash space into four equal ranges, one per word of the widest bitmap.
_HASH_BOUNDARIES = (-(2**62), 0, 2**62)

# Capacity of the aggregation fast hash map, which is twice as fast as the fallback map.
_FAST_HASH_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

# Hashes have high cardinality, so Parquet would build dictionaries only to discard them.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}

_SET_KEY = ["tag", "check"]
_PARITY_COLUMNS = ["parity_0", "parity_1", "parity_2", "parity_3"]
_BITMAP_COLUMNS = ["bits_0", "bits_1", "bits_2", "bits_3"]


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Remove every line whose tokens have a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Lines are lowercased and tokenized on ASCII whitespace. A line is earlier if it is in a document with a
    smaller id, or comes first in the same text, even if it is itself removed. The result contains the filtered
    text, the original line count ``n_lines``, and the zero-based indices ``removed_lines``.

    Token frequencies are counted in ``2 ** rarity_bits`` hash slots, so collisions overestimate them.
    This adds comparisons but never loses matches; a large corpus benefits from more slots.

    Lines without tokens are kept, as are null and empty texts; a null text has no lines. Null ids sort last.
    Rows with the same id and text count as one document and get identical results. Other columns pass through,
    unless their names collide with the output columns.
    """
    if not 10 <= rarity_bits <= MAX_RARITY_BITS:
        raise ValueError(
            f"The rarity table must have between 10 and {MAX_RARITY_BITS} bits."
        )
    jaccard = _Jaccard.at_least(threshold)
    documents = select_texts(docs, id_col, text_col)
    # Tokens are read twice, to count and to sort them. Rereading the hashes is much cheaper than retokenizing.
    tokenized = _hash_line_tokens(documents).persist(StorageLevel.DISK_ONLY)
    try:
        lines = materialize_table(
            _build_line_signatures(tokenized, jaccard, rarity_bits),
            "lines",
            _NO_DICTIONARY_ENCODING,
        )
    finally:
        tokenized.unpersist(blocking=True)
    token_sets, exact_duplicates = _split_exact_duplicates(lines)
    candidates = _find_candidates(token_sets.drop("place"), jaccard)

    # From here on, only sets with a candidate match are needed.
    candidate_tags = materialize_table(
        candidates.select("tag").distinct(), "tags", _NO_DICTIONARY_ENCODING
    )
    first_lines = lookup_join(
        _bloom_prefilter(token_sets.select("tag", "place.*"), candidate_tags, "tag"),
        hint_shuffle_hash(candidate_tags),
        ["tag"],
    )
    near_duplicates = _verify_candidates(
        candidates,
        materialize_table(first_lines, "firsts", _NO_DICTIONARY_ENCODING),
        documents,
        jaccard,
    )

    removed = exact_duplicates.select("place.*").union(near_duplicates)
    removed_by_doc = removed.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line")).alias("finding")
    )
    removed_by_doc = hint_shuffle_hash(materialize_table(removed_by_doc, "removed"))
    return join_document_results(
        docs,
        id_col,
        text_col,
        removed_by_doc,
        lambda removed_lines: _remove_lines(text_col, removed_lines),
    )


@dataclass(frozen=True)
class _Jaccard:
    """Bounds and filters for a Jaccard threshold of ``shared / of``, in integer arithmetic."""

    shared: int
    of: int

    @classmethod
    def at_least(cls, threshold: float) -> "_Jaccard":
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def prefix_length(self, size: Column) -> Column:
        return (
            _int_div(size.cast("long") * (self.of - self.shared), self.of) + 1
        ).cast("int")

    def longer_line(self, size: Column, remaining: Column) -> Column:
        """Return the maximum set size in a matching pair, given one line's ``remaining`` tokens from the first shared one on."""
        return greatest(
            size,
            _int_div(remaining.cast("long") * (self.shared + self.of), self.shared)
            - size,
        )

    def suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` shared tokens meet the threshold for two sets whose sizes sum to ``total_size``."""
        return (
            overlap.cast("long") * (self.shared + self.of)
            >= total_size.cast("long") * self.shared
        )

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two sets meet the threshold. Each is a struct of ``size`` and distinct, space-separated ``tokens``."""
        left_only = array_except(
            split(left["tokens"], " "), split(right["tokens"], " ")
        )
        return self.suffices(
            left["size"] - F.size(left_only), left["size"] + right["size"]
        )

    def may_match(self, bitmap_cols: Sequence[str]) -> Column:
        """Apply the length, positional and bitmap filters to the prefix entries aliased ``one`` and ``other``."""
        extents = _left_col("extent"), _right_col("extent")
        total_size = add(*(shiftright(extent, 32) for extent in extents))
        remaining = least(*(extent.bitwiseAND(2**32 - 1) for extent in extents))
        hamming_distance = sum(
            bit_count(_left_col(name).bitwiseXOR(_right_col(name)))
            for name in bitmap_cols
        )
        return self.suffices(
            total_size - hamming_distance, 2 * total_size
        ) & self.suffices(remaining, total_size)


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace whitespace within lines with spaces, so that splitting needs no regex matching."""
    # Searching bytes is faster than searching strings.
    has_other_whitespace = reduce(
        or_, (contains(text.cast("binary"), lit(char.encode())) for char in "\t\v\f\r")
    )
    return lower(
        when(
            has_other_whitespace, regexp_replace(text, r"[\t\x0b\f\r]", " ")
        ).otherwise(text)
    )


def _hash_line_tokens(documents: DataFrame) -> DataFrame:
    """Return the location (``place``) and distinct token hashes (``tokens``) of each non-blank line."""
    hashes = transform(split("text", " "), lambda token: xxhash64(token))
    tokens = array_remove(array_distinct(hashes), xxhash64(lit("")))
    return (
        documents.select(
            *DOCUMENT_KEY,
            posexplode(split(_normalize_text(col("text")), "\n")).alias("line", "text"),
        )
        .filter(ltrim("text") != "")
        .select(struct(*DOCUMENT_KEY, "line").alias("place"), tokens.alias("tokens"))
    )


def _build_frequency_masks(tokenized: DataFrame, bits: int) -> Column:
    """Build one XOR mask per hash slot that replaces the top byte of its hashes with the slot's log frequency."""
    slots = tokenized.select(explode("tokens").alias("token")).select(
        _hash_slot(col("token"), bits).alias("slot")
    )
    # Add unused slots after counting. A union before the count would make Spark copy a row for every token.
    all_slots = tokenized.sparkSession.range(2**bits).withColumn("count", lit(1))
    counts = (
        slots.groupBy("slot")
        .count()
        .union(all_slots)
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
    )
    mask = floor(2 * log2("count")).bitwiseXOR(shiftright("slot", bits - 8))
    sorted_masks = sort_array(collect_list(col("slot") * 256 + mask))
    mask_table = counts.agg(
        transform(sorted_masks, lambda entry: shiftleft(entry, 56)).alias("commonness")
    )
    return materialize_table(
        mask_table, "commonness", {_FAST_HASH_MAP_BITS_CONF: str(min(bits, 20))}
    ).scalar()


def _hash_slot(token_hash: Column, bits: int) -> Column:
    return shiftrightunsigned(token_hash, 64 - bits)


def _build_line_signatures(
    tokenized: DataFrame, jaccard: _Jaccard, rarity_bits: int
) -> DataFrame:
    """Return the ``place``, token set digest, ``size``, ``prefix`` and parity words of each non-blank line."""

    def frequency_sort_key(token_hash: Column) -> Column:
        # With non-nullable elements, Spark sorts the primitives in place instead of boxing them.
        return token_hash.bitwiseXOR(
            coalesce(col("commonness")[_hash_slot(token_hash, rarity_bits)], lit(0))
        )

    def toggle_token_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), F.hash(token))
        )

    # Sorting with the boundaries splits the tokens by hash range. If one bitmap word is enough, all stay in the first slice.
    size = F.size("tokens")
    with_boundaries = concat("tokens", array(*map(lit, _HASH_BOUNDARIES)))
    needs_wide_bitmap = _size_band(jaccard.longer_line(size, size)) > max(
        _BANDS_BY_BITMAP_WIDTH[1]
    )
    sorted_tokens = (
        # A lambda can't contain a subquery, so bind the table to a column, which the optimizer then inlines.
        tokenized.withColumn(
            "commonness", _build_frequency_masks(tokenized, rarity_bits)
        ).select(
            "place",
            size.alias("size"),
            sort_array(transform("tokens", frequency_sort_key)).alias("ordered"),
            when(needs_wide_bitmap, sort_array(with_boundaries))
            .otherwise(with_boundaries)
            .alias("fenced"),
        )
    )
    boundary_positions = [
        lit(0),
        *(array_position("fenced", boundary) for boundary in _HASH_BOUNDARIES),
        F.size("fenced") + 1,
    ]
    token_slices = (
        F.slice("fenced", start + 1, end - start - 1)
        for start, end in pairwise(boundary_positions)
    )
    # Inputs to higher-order functions are interpreted, so slice the arrays in a separate projection.
    signature_fields = struct(
        xxhash64("ordered").alias("tag"),
        F.hash("ordered").alias("check"),
        F.slice("ordered", 1, jaccard.prefix_length(col("size"))).alias("prefix"),
        *(
            token_slice.alias(name)
            for name, token_slice in zip(_PARITY_COLUMNS, token_slices)
        ),
    )
    return with_struct_fields(sorted_tokens, signature_fields).select(
        *("place", *_SET_KEY, "size"),
        transform("prefix", lambda token: F.hash(token)).alias("prefix"),
        *(
            aggregate(name, lit(0).cast("long"), toggle_token_bit).alias(name)
            for name in _PARITY_COLUMNS
        ),
    )


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first line of each distinct token set, and the ``place`` of every duplicate.

    Most sets occur only once. Counting the tags identifies them, so their lines can skip the shuffle.
    """
    duplicate_tags = lines.groupBy("tag").count().filter(col("count") > 1)
    bloom_filter = materialize_table(
        _build_bloom_filter(duplicate_tags, "tag"), "sieve", _NO_DICTIONARY_ENCODING
    )
    unique_lines, possible_duplicates = (
        _apply_bloom_filter(lines, bloom_filter, "tag", how)
        for how in ("left_anti", "left_semi")
    )
    first = F.min(struct("place", "size", "prefix", *_PARITY_COLUMNS)).alias("first")
    first_lines = materialize_table(
        possible_duplicates.groupBy(*_SET_KEY).agg(first).select(*_SET_KEY, "first.*"),
        "originals",
        _NO_DICTIONARY_ENCODING,
    )
    first_locations = hint_shuffle_hash(
        first_lines.select(*_SET_KEY, col("place").alias("first"))
    )
    return unique_lines.unionByName(first_lines), lookup_join(
        possible_duplicates, first_locations, _SET_KEY, also="place > first"
    ).select("place")


def _build_prefix_index(
    token_sets: DataFrame, jaccard: _Jaccard, bitmap_width: int
) -> DataFrame:
    """Return a row per prefix token and size band, for the ``bitmap_width`` bands that could hold a pair's longer line.

    Every column takes 8 bytes, so ``extent`` packs both the set size and the token count from this token on.
    """
    size, remaining, (min_band, max_band) = (
        col("size"),
        col("rest"),
        _BANDS_BY_BITMAP_WIDTH[bitmap_width],
    )
    # The parity words cover four disjoint token subsets. Narrower bands XOR them into fewer words.
    bitmap = [
        reduce(
            lambda a, b: a.bitwiseXOR(b), map(col, _PARITY_COLUMNS[word::bitmap_width])
        )
        for word in range(bitmap_width)
    ]
    # Logarithms and powers are slow, so compute the bands and their minimum sizes before exploding the prefix.
    first_band = greatest(_size_band(size), lit(min_band))
    last_band = least(_size_band(jaccard.longer_line(size, size)), lit(max_band))
    return (
        token_sets.filter(first_band <= last_band)
        .withColumn("band", explode(sequence(first_band, last_band)))
        .withColumn("least", ceil(F.pow(lit(_BAND_RATIO), "band")))
        .select(
            "tag",
            "size",
            "band",
            "least",
            *_PARITY_COLUMNS,
            posexplode("prefix").alias("position", "token"),
        )
        .withColumn("rest", size - col("position"))
        .filter(jaccard.longer_line(size, remaining) >= col("least"))
        .select(
            (col("band") * 2**32 + col("token")).alias("key"),
            "tag",
            (size * 2**32 + remaining).alias("extent"),
            *(bits.alias(name) for name, bits in zip(_BITMAP_COLUMNS, bitmap)),
        )
    )


def _size_band(size: Column) -> Column:
    return floor(log(size) / math.log(_BAND_RATIO))


def _meet(
    left: DataFrame,
    right: DataFrame,
    jaccard: _Jaccard,
    extra_condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join the prefix entries that share a token and pass the filters. A self-join reuses one shuffle for both sides."""
    bitmap_cols = [name for name in _BITMAP_COLUMNS if name in left.columns]
    condition = (
        (_left_col("key") == _right_col("key"))
        & jaccard.may_match(bitmap_cols)
        & extra_condition
    )
    return left.alias("one").join(right.alias("other").hint("merge"), condition, how)


def _find_candidates(token_sets: DataFrame, jaccard: _Jaccard) -> DataFrame:
    """Return the prefix entries that may match another set.

    Each bitmap width is joined separately, so that the entries of short lines carry no empty bitmap words.

    A semi join holds all entries of a key in one task. Entries with hot keys therefore become candidates directly
    and are compared in the later joins, where Spark can split skewed partitions on both sides.
    """
    sample = materialize_table(
        token_sets.filter(col("tag") % max(CROWD // _MIN_SAMPLE_OCCURRENCES, 1) == 0),
        "sample",
    )
    key_counts = (
        union_all(
            [
                _build_prefix_index(sample, jaccard, width)
                for width in _BANDS_BY_BITMAP_WIDTH
            ]
        )
        .groupBy("key")
        .count()
    )
    hot_keys = materialize_table(
        key_counts.filter(col("count") >= _MIN_SAMPLE_OCCURRENCES), "crowded"
    )
    no_hot_keys = hot_keys.isEmpty()
    is_different_set = _left_col("tag") != _right_col("tag")
    hot_keys = broadcast(
        hot_keys.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS).select("key")
    )

    def filter_candidates(entries: DataFrame) -> DataFrame:
        if no_hot_keys:
            return _meet(entries, entries, jaccard, is_different_set, "left_semi")
        regular_entries = lookup_join(entries, hot_keys, ["key"], "left_anti")
        return _meet(
            regular_entries, regular_entries, jaccard, is_different_set, "left_semi"
        ).union(lookup_join(entries, hot_keys, ["key"], "left_semi"))

    candidates = [
        materialize_table(
            filter_candidates(_build_prefix_index(token_sets, jaccard, width)),
            "suspects",
            _NO_DICTIONARY_ENCODING,
        )
        for width in _BANDS_BY_BITMAP_WIDTH
    ]
    return union_all(candidates).fillna(0, _BITMAP_COLUMNS)


def _verify_candidates(
    candidates: DataFrame,
    first_lines: DataFrame,
    documents: DataFrame,
    jaccard: _Jaccard,
) -> DataFrame:
    """Return the location of each candidate set's first line if it matches an earlier line."""
    numbered_lines = add_row_numbers(first_lines, [*DOCUMENT_KEY, "line"], "later")
    entries = lookup_join(
        candidates, hint_shuffle_hash(numbered_lines.select("tag", "later")), ["tag"]
    ).drop("tag")
    entries = materialize_table(
        _with_first_lines(
            materialize_table(entries, "entries", _NO_DICTIONARY_ENCODING), jaccard
        ),
        "led",
        _NO_DICTIONARY_ENCODING,
    )
    contents = materialize_table(
        _load_token_sets(numbered_lines, documents), "contents", _NO_DICTIONARY_ENCODING
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        with_contents = lookup_join(
            lookup_join(pairs, contents, ["later"]),
            contents.toDF("earlier", "other_content"),
            ["earlier"],
        )
        return with_contents.filter(
            jaccard.holds(col("content"), col("other_content"))
        ).select("later")

    first_line_pairs = (
        entries.filter("is_like_first")
        .groupBy("later")
        .agg(F.min("first").alias("earlier"))
    )
    first_line_matches = materialize_table(verify_pairs(first_line_pairs), "settled")
    unresolved = lookup_join(
        entries.filter("later > first"),
        hint_shuffle_hash(first_line_matches),
        ["later"],
        "left_anti",
    )
    unresolved = materialize_table(unresolved, "unsettled", _NO_DICTIONARY_ENCODING)

    pairs = _meet(
        unresolved.filter("blocks = 0"),
        entries.filter("blocks = 0"),
        jaccard,
        _left_col("later") > _right_col("later"),
    )
    small_group_matches = verify_pairs(
        pairs.select(
            _left_col("later"), _right_col("later").alias("earlier")
        ).distinct()
    )
    matches = union_all(
        [
            first_line_matches,
            small_group_matches,
            *_find_matches_in_groups(unresolved, entries, contents, jaccard),
        ]
    )
    return lookup_join(numbered_lines, matches, ["later"], "left_semi").select(
        *DOCUMENT_KEY, "line"
    )


def _with_first_lines(entries: DataFrame, jaccard: _Jaccard) -> DataFrame:
    """Add each key's ``first`` line, and flag later entries that pass the filters against it as ``is_like_first``.

    ``blocks`` is the number of blocks the key's group is split into. It is 0 for groups so small that enumerating
    their pairs is cheaper than shuffling a line's tokens with each of its entries.
    """
    line_count = count("*")
    max_size = shiftright(F.max("extent"), 32)
    is_large_group = line_count > _SMALL_GROUP_LINES + jaccard.prefix_length(max_size)
    num_blocks = when(
        is_large_group, ceil(line_count * max_size / BLOCK_TOKENS)
    ).otherwise(0)
    filter_cols = ["extent", *_BITMAP_COLUMNS]
    first_entry = struct(*(min_by(name, "later").alias(name) for name in filter_cols))
    key_stats = entries.groupBy("key").agg(
        F.min("later").alias("first"),
        first_entry.alias("other"),
        num_blocks.alias("blocks"),
    )
    with_first = lookup_join(entries, hint_shuffle_hash(key_stats), ["key"]).withColumn(
        "one", struct(*filter_cols)
    )
    may_match_first = (col("later") > col("first")) & jaccard.may_match(_BITMAP_COLUMNS)
    return with_first.withColumn("is_like_first", may_match_first).drop("one", "other")


def _find_matches_in_groups(
    unresolved: DataFrame, entries: DataFrame, contents: DataFrame, jaccard: _Jaccard
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass with the ``unresolved`` lines that match an earlier line in their large group.

    Tokens are compared in a semi join, which short-circuits at a line's first match. The first pass searches one block
    per group. Each later pass takes only the unmatched lines and searches seven times as many blocks as covered so far.
    """
    pending = unresolved.filter("blocks > 0")
    start_block = 0
    pending_keys = hint_shuffle_hash(
        pending.groupBy("key").agg(F.max("later").alias("last_open"))
    )
    members = lookup_join(
        entries.filter("blocks > 0"),
        pending_keys,
        ["key"],
        "left_semi",
        "later < last_open",
    )
    members = members.withColumn(
        "block", pmod(xxhash64("key", "later"), nullifzero("blocks"))
    )
    is_match = (_left_col("later") > _right_col("later")) & jaccard.holds(
        _left_col("content"), _right_col("content")
    )
    while not pending.isEmpty():
        end_block = max(8 * start_block, 1)
        probes = lookup_join(pending, contents, ["later"])
        probes = probes.withColumn(
            "block",
            explode(sequence(lit(start_block), least("blocks", lit(end_block)) - 1)),
        )
        targets = lookup_join(
            members.filter(col("block").between(start_block, end_block - 1)),
            contents,
            ["later"],
        )
        matches = _meet(
            probes,
            targets,
            jaccard,
            (_left_col("block") == _right_col("block")) & is_match,
            "left_semi",
        )
        yield (
            matches := materialize_table(matches.select("later").distinct(), "found")
        )
        pending = lookup_join(
            pending.filter(col("blocks") > end_block), matches, ["later"], "left_anti"
        )
        start_block = end_block


def _load_token_sets(numbered_lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each line's row number (``later``) and a ``content`` struct with its set's ``size`` and ``tokens``."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line_ref: struct(line_ref["later"], lines[line_ref["line"]]),
        )

    line_refs = numbered_lines.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("line", "later")).alias("wanted")
    )
    selected = inline(let(split("text", "\n"), select_lines)).alias("later", "text")
    lines = (
        lookup_join(
            _bloom_prefilter(documents, numbered_lines),
            hint_shuffle_hash(line_refs),
            DOCUMENT_KEY,
        )
        .select(selected)
        .distinct()
    )
    token_sets = lines.select(
        "later", array_distinct(_tokenize_line(col("text"))).alias("set")
    )
    content = struct(F.size("set").alias("size"), concat_ws(" ", "set").alias("tokens"))
    return token_sets.select("later", content.alias("content"))


def _bloom_prefilter(
    df: DataFrame, keys: DataFrame, hash_col: str = "version"
) -> DataFrame:
    """Keep the rows whose ``hash_col`` occurs in ``keys``, plus a few false positives, without shuffling ``df``."""
    return _apply_bloom_filter(
        df, _build_bloom_filter(keys, hash_col), hash_col, "left_semi"
    )


def _build_bloom_filter(keys: DataFrame, hash_col: str) -> DataFrame:
    """Build a bounded-size Bloom filter that sets one bit per ``hash_col`` value. False positives rise as it fills."""
    word = _hash_slot(col(hash_col), _SIEVE_BITS).alias("word")
    return keys.groupBy(word).agg(bit_or(expr(_bloom_bit_sql(hash_col))).alias("bits"))


def _apply_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, hash_col: str, how: str
) -> DataFrame:
    """Semi or anti join ``df`` against the bits set in ``bloom_filter``."""
    with_word = df.withColumn("word", _hash_slot(col(hash_col), _SIEVE_BITS))
    return lookup_join(
        with_word,
        broadcast(bloom_filter),
        ["word"],
        how,
        f"(bits & {_bloom_bit_sql(hash_col)}) != 0",
    ).drop("word")


def _bloom_bit_sql(hash_col: str) -> str:
    return f"shiftleft(1L, hash({hash_col}))"


def _tokenize_line(line: Column) -> Column:
    return array_remove(split(_normalize_text(line), " "), "")


def _remove_lines(text_col: str, removed_lines: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_lines
        )
        filtered_text = array_join(
            transform(retained_indices, lambda i: lines[i]), "\n"
        )
        return struct(
            when(removed_lines.isNull(), col(text_col))
            .otherwise(filtered_text)
            .alias(text_col),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            coalesce(removed_lines, array().cast("array<int>")).alias("removed_lines"),
        )

    return let(split(text_col, "\n"), build_result)


def _left_col(name: str) -> Column:
    return col(f"one.{name}")


def _right_col(name: str) -> Column:
    return col(f"other.{name}")


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
