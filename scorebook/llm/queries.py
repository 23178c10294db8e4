"""Queries that run each corpus operator with its production parameters on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, crc32, length, sha2, size

from scorebook.llm import (
    bpe,
    embeddings,
    language,
    lines,
    main_text,
    minhash,
    packing,
    passages,
    pii,
    quality,
)
from scorebook.llm.chunks import TOKEN_ID_BYTES
from scorebook.llm.pii_rules import RULES, format_spans
from scorebook.llm.signatures import SimilarityConfig
from scorebook.session import configure

# Tokenizer file names, relative to TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), WORD_TOKENIZER
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine similarity threshold of 0.93."""
    return embeddings.find_embedding_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its cleaned text, and whether it passes the quality filter."""
    return quality.clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_share",
            "clean_text",
        ),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of every piece."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return one row per piece with its position and a checksum of its token ids. The ids are never shuffled."""
    pieces = packing.split_into_pieces(
        packing.tokenize(docs, BYTE_TOKENIZER, END_OF_DOCUMENT), SEQUENCE_TOKENS
    )
    piece_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_sequences(
        piece_checksums, SEQUENCE_TOKENS, order=("doc_id", "piece", "ids_crc32")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, along with the removed ranges."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that share at least 80% of their words with an earlier line."""
    deduplicated = lines.remove_similar_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", "n_lines", n_removed, "removed_lines")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~col("held_out")))
    )
    is_accepted = col("accepted").alias("kept")
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte", is_accepted
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the rule matches, plus all spans, including learned ones."""
    kinds = col("rule_spans")["kind"]
    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            (size(kinds) - size(array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in RULES
        ),
        sha2(format_spans(col("rule_spans")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
