"""Detect PII with rules and bootstrap further patterns from the corpus, using only built-in Spark functions.

Every token that looks like an identifier is a mention. Its patterns are its context words, such as
``write to _``, plus its shape if it is long. Mentions that match a rule are the seeds. On the graph of
patterns and mentions, each iteration then scores

- a pattern by the confidence of the distinct entities that match it, weighed against how often ordinary
  words match it anywhere in the corpus;
- a mention by the trusted patterns it matches, treated as independent evidence (noisy-OR).

New entities contribute new patterns to the next iteration (based on Agichtein and Gravano, "Snowball", 2000).
Each entity is counted once, so duplicate documents do not inflate confidence.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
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
from scorebook.llm.pii_rules import (
    DIGITS,
    PHONE_PATTERN,
    SPANS_SCHEMA,
    mask_spans,
    matches,
    rule_spans,
)
from scorebook.llm.runtime import materialize_table
from scorebook.operators.joins import lookup_join

LEARNED_KIND = "identifier"

# Maximum number of pattern hashes to broadcast (8 MB). Larger sets use a shuffle join.
BROADCAST_PATTERNS = 1_000_000

_MARK = f"[{DIGITS}@_]"
_INNER = r"[\p{L}\p{N}@_.%+/-]"
_DIGIT_GROUPS = r"[0-9]{2,6}+(?:\x20[0-9]{2,6}+(?![\p{L}\p{N}]|[.@-][0-9])){2,}+"
_MARKED_TOKEN = rf"(?={_INNER}*?{_MARK}){_INNER}{{5,}}[\p{{L}}\p{{N}}]"
_MENTION = rf"{PHONE_PATTERN}|(?<!{_INNER})(?:{_DIGIT_GROUPS}|{_MARKED_TOKEN})"
# Nothing follows the greedy quantifier, so it never backtracks, and Java runs it faster than a possessive one.
_CONTEXT_WORD = r"\p{L}+|[:=]"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern. ``cues`` are always trusted; ``iterations`` limits drift from the seeds."""

    min_confidence: float = 0.8
    min_entities: int = 4
    min_shape_length: int = 12
    iterations: int = 5
    cues: tuple[str, ...] = ("password = _", "password : _", "secret = _", "token = _")


class BootstrapResult(NamedTuple):
    """Each trusted ``pattern`` and known entity ``value`` with its ``confidence``, and the position of every mention."""

    patterns: DataFrame
    entities: DataFrame
    mentions: DataFrame


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``rule_spans``, ``spans`` (rule spans followed by learned entity spans) and ``masked_text``.

    ``seeds`` can supply additional known entities in a ``value`` column. Every mention of these or of a
    learned entity is tagged with the kind ``identifier``.

    Null or empty text has no spans and is unchanged. Null ids and duplicate rows need no special handling,
    since a text's spans don't depend on its id. Other columns pass through unless their names collide with
    the output columns.
    """
    _, entities, mentions = learn_entities(docs, config, seeds, id_col, text_col)
    span = struct(lit(LEARNED_KIND).alias("kind"), "start", "end")
    learned_spans = (
        lookup_join(mentions.filter(~col("by_rule")), entities, ["value"], "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(span)).alias("finding"))
    )

    def combine_spans(learned: Column) -> Column:
        return struct(
            concat("rule_spans", coalesce(learned, array().cast(SPANS_SCHEMA))).alias(
                "spans"
            )
        )

    # Apply the rules before the join so the text is not shuffled unless the caller needs it.
    with_rule_spans = with_struct_fields(
        docs, struct(rule_spans(col(text_col)).alias("rule_spans"))
    )
    annotated = join_document_results(
        with_rule_spans,
        id_col,
        text_col,
        materialize_table(learned_spans, "learned"),
        combine_spans,
    )
    return annotated.withColumn("masked_text", mask_spans(col(text_col), col("spans")))


def learn_entities(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> BootstrapResult:
    """Bootstrap entities from the corpus pattern graph until no new ones are found or the iteration limit is reached."""
    documents = select_texts(docs, id_col, text_col)
    mentions = materialize_table(_extract_mentions(documents, config), "mentions")
    graph = materialize_table(
        _build_pattern_graph(mentions, documents, config), "graph"
    )
    seed_values = mentions.filter("by_rule").select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value").dropna())
    entities = materialize_table(
        seed_values.distinct().withColumn("confidence", lit(1.0)), "entities"
    )
    entity_count = entities.count()
    for _ in range(config.iterations):
        trusted_edges = lookup_join(
            graph, _select_trusted_patterns(graph, entities, config), ["pattern"]
        )
        scored_entities = trusted_edges.groupBy("value").agg(
            F.round(1 - product(1 - col("confidence")), 9)
        )
        merged_entities = (
            entities.union(scored_entities)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        entities = materialize_table(merged_entities, "entities")
        entity_count, previous_count = entities.count(), entity_count
        if entity_count == previous_count:
            break
    return BootstrapResult(
        _select_trusted_patterns(graph, entities, config), entities, mentions
    )


def _extract_mentions(documents: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each mention's document key, ``value``, ``start``, ``end``, ``patterns`` and ``by_rule`` match flag."""

    def attach_contexts(mentions: Column, gap_words: Column) -> Column:
        def with_patterns(mention: Column, index: Column) -> Column:
            before = gap_words[index]
            after = gap_words[index + 1]
            last, second_last = (
                try_element_at(before, lit(offset)) for offset in (-1, -2)
            )
            contexts = _build_context_patterns(
                second_last, last, get(after, 0), partial(concat_ws, " ")
            )
            return mention.withField("patterns", contexts)

        return transform(mentions, with_patterns)

    def build_mentions(gaps: Column) -> Column:
        mentions = matches(col("text"), _MENTION, gaps)
        return when(
            size(gaps) > 1,
            let(
                transform(gaps, _extract_context_words),
                partial(attach_contexts, mentions),
            ),
        )

    value = col("value")
    shape = concat(
        lit("shape "),
        regexp_replace(regexp_replace(value, r"\p{L}", "a"), r"\p{N}", "9"),
    )
    patterns = array_append(
        "patterns", when(length(value) >= config.min_shape_length, shape)
    )
    return (
        documents.filter(col("text").rlike(_MARK))
        .select(*DOCUMENT_KEY, inline(let(split("text", _MENTION), build_mentions)))
        .withColumns(
            {
                "patterns": array_compact(patterns),
                "by_rule": size(rule_spans(value)) > 0,
            }
        )
    )


def _build_pattern_graph(
    mentions: DataFrame, documents: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct (``value``, ``pattern``) edges with each pattern's background frequency in ``ordinary``.

    Patterns with too few values to ever be trusted are dropped.
    """
    edges = materialize_table(
        mentions.select("value", explode("patterns").alias("pattern")).distinct(),
        "edges",
    )
    is_candidate = (col("count") >= config.min_entities) | col("pattern").isin(
        *config.cues
    )
    key = xxhash64(split("pattern", " "))
    keys = materialize_table(
        edges.groupBy("pattern").count().filter(is_candidate).select(key.alias("key")),
        "keys",
    )
    lookup_keys = broadcast(keys) if keys.count() <= BROADCAST_PATTERNS else keys
    background = (
        lookup_join(
            _extract_background_contexts(documents), lookup_keys, ["key"], "left_semi"
        )
        .groupBy("key")
        .count()
    )
    counts = lookup_join(keys, background, ["key"], "left").select(
        "key", coalesce("count", lit(0)).alias("ordinary")
    )
    return lookup_join(edges.withColumn("key", key), counts, ["key"]).drop("key")


def _extract_background_contexts(documents: DataFrame) -> DataFrame:
    """Return the ``key`` of every context pattern for each word outside a mention.

    Keys hash the pattern's parts directly to avoid string concatenation. Lambdas are avoided because Spark
    interprets them; this keeps everything from the scan to the count in one whole-stage codegen stage.
    """
    text = col("text")
    gaps = when(text.rlike(_MARK), split(text, _MENTION)).otherwise(array(text))
    # The first word of a gap has no preceding word, so it matches no pattern.
    n_contexts = greatest(size("padded") - 2, lit(0))
    neighbours = arrays_zip(
        *(F.slice("padded", start, n_contexts) for start in (1, 2, 4))
    )
    keys = _build_context_patterns(
        col("second_last"), col("last"), col("following"), xxhash64
    )
    return (
        documents.select(explode(gaps).alias("gap"))
        .select(
            array_prepend(_extract_context_words(col("gap")), lit(None)).alias("padded")
        )
        .select(inline(neighbours).alias("second_last", "last", "following"))
        .select(explode(keys).alias("key"))
    )


def _select_trusted_patterns(
    graph: DataFrame, entities: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score patterns against known entities and return the trusted ones. Unlabeled mentions don't affect the score."""
    pattern_stats = (
        lookup_join(graph, entities, ["value"], "left")
        .groupBy("pattern", "ordinary")
        .agg(
            count("confidence").alias("entities"), F.sum("confidence").alias("evidence")
        )
    )
    evidence_score = F.round(
        col("evidence") / (col("entities") + col("ordinary") + 1), 9
    )
    confidence = greatest(
        when(col("entities") >= config.min_entities, evidence_score),
        when(col("pattern").isin(*config.cues), config.min_confidence),
    )
    return pattern_stats.filter(confidence >= config.min_confidence).select(
        "pattern", confidence.alias("confidence")
    )


def _extract_context_words(gap: Column) -> Column:
    return regexp_extract_all(lower(gap), lit(_CONTEXT_WORD), 0)


def _build_context_patterns(
    second_last: Column, last: Column, following: Column, combine: Callable[..., Column]
) -> Column:
    """Build a token's context patterns by applying ``combine`` to their parts. Patterns missing a word are null."""
    placeholder = lit("_")
    return array(
        when(last.isNotNull(), combine(last, placeholder)),
        when(
            second_last.isNotNull() & last.isNotNull(),
            combine(second_last, last, placeholder),
        ),
        when(
            last.isNotNull() & following.isNotNull(),
            combine(last, placeholder, following),
        ),
    )
