"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last return the ``documents`` schema, recomputing ``n_chars`` where the text changed and
dropping any other columns. Empty input produces empty output. Null ids and sources pass through.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif, size, when

from scorebook.llm.expressions import has_word
from scorebook.llm.language import UNDETERMINED, fit_language_model, identify_language
from scorebook.llm.lines import remove_similar_lines
from scorebook.llm.minhash import drop_near_duplicates
from scorebook.llm.pii import find_personal_data
from scorebook.llm.queries import build_packing_manifest, read_table
from scorebook.llm.runtime import materialize_table
from scorebook.llm.signatures import SimilarityConfig
from scorebook.session import build_session
from scorebook.sources.scratch import scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that match no known language.

    Texts that are null, empty or contain no letters are dropped. Null labels are filled with the
    predicted language. Duplicate rows are preserved.
    """
    docs = docs.select(*COLUMNS)
    accepted_df = identify_language(docs, fit_language_model(docs)).filter("accepted")
    return accepted_df.withColumn(
        "lang", coalesce("lang", nullif("lang_pred", lit(UNDETERMINED)))
    ).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    Unchanged texts are kept, including null and empty ones. Duplicate rows have the same lines removed.
    """
    text_changed = size("removed_lines") > 0
    return _recompute_n_chars(
        remove_similar_lines(docs.select(*COLUMNS)).filter(
            ~text_changed | has_word(col("text"))
        ),
        text_changed,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles).

    Null ids sort last, and duplicate rows are reduced to one. Null and empty texts never match
    another document and are kept.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, numbers and learned identifiers with their PII type.

    No rows are dropped, and null text remains null.
    """
    pii_df = find_personal_data(docs.select(*COLUMNS))
    return _recompute_n_chars(
        pii_df.withColumn("text", col("masked_text")), size("spans") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 1,024-token sequences. Null or empty text yields only an EOS token."""
    return build_packing_manifest(docs.select("doc_id", "text"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame, text_changed: Column) -> DataFrame:
    n_chars = when(text_changed, length("text").cast("long")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*COLUMNS)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the place of every piece, as Parquet"
    )
    arguments = parser.parse_args()
    with build_session() as spark, scratch_scope(spark):
        run_pipeline(spark, arguments.folder).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
