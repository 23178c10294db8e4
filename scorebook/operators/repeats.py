"""Dropping identical delivery rows without comparing them all.

Rows repeat where a file was loaded twice, which is rare, while a plain ``distinct`` hashes and
shuffles every column of every row. So the matches in question are found first, from a few numbers
per innings, and only their rows are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    xxhash64,
)

from scorebook.operators.joins import lookup_join, union_all
from scorebook.operators.versions import LOAD_ORDER, filter_by_documents
from scorebook.schemas import LINEAGE, MATCH_KEY
from scorebook.sources.scratch import materialize
from scorebook.sources.table import any_null


def find_duplicate_candidates(deliveries: DataFrame) -> DataFrame:
    """The numbers of all matches that have identical rows, and of hardly any others."""
    return materialize(_find_candidate_groups(deliveries).distinct(), "suspects")


def deduplicate_rows(rows: DataFrame, suspects: DataFrame) -> DataFrame:
    """The distinct ``rows``, given the :func:`suspect_matches` of the deliveries that they are from."""
    compared = lookup_join(rows, suspects, [MATCH_KEY], "left_semi").distinct()
    return lookup_join(rows, suspects, [MATCH_KEY], "left_anti").unionByName(compared)


def deduplicate_first_document_rows(deliveries: DataFrame) -> DataFrame:
    """The distinct rows of each match's first document.

    Only the rows of doubtful matches are compared. Elsewhere a row's document is told by a short code, so that
    the lineage crosses no shuffle, however many matches have several documents.
    """
    irregular = materialize(_find_matches_to_deduplicate(deliveries), "irregular")
    # Written apart, each of the two is joined according to its own size.
    doubtful = materialize(
        irregular.filter("is_doubtful").select(MATCH_KEY, *LINEAGE), "doubtful"
    )
    first_codes = materialize(
        irregular.select(MATCH_KEY, _document_code().alias("first_code")), "first-codes"
    )
    compared = filter_by_documents(deliveries, doubtful).distinct()
    rows = lookup_join(
        deliveries, doubtful.select(MATCH_KEY), [MATCH_KEY], "left_anti"
    ).unionByName(compared)
    coded = lookup_join(
        rows.withColumn("code", _document_code()), first_codes, [MATCH_KEY], "left"
    )
    return coded.filter("first_code is null or code = first_code").drop(
        "code", "first_code"
    )


def _find_matches_to_deduplicate(deliveries: DataFrame) -> DataFrame:
    """The first document of each match that has several, or that may have repeats.

    A match ``is_doubtful`` if it may have repeats, or if codes can't stand for the lineage of its documents.
    """
    documents = deliveries.select(MATCH_KEY, *LINEAGE).distinct()
    signs = [
        documents.select(
            MATCH_KEY,
            struct(*LOAD_ORDER).alias("document"),
            _document_code().alias("code"),
        ),
        _find_candidate_groups(deliveries).withColumn("suspicion", lit(True)),
    ]
    matches = (
        union_all(signs)
        .groupBy(MATCH_KEY)
        .agg(
            F.min("document").alias("first"),
            count("document").alias("documents"),
            count_distinct("code").alias("codes"),
            (count("suspicion") > 0).alias("is_suspect"),
        )
    )
    irregular = matches.filter("documents > 1 or is_suspect").select("*", "first.*")
    is_doubtful = (
        col("is_suspect") | (col("codes") < col("documents")) | any_null(LINEAGE)
    )
    return irregular.select(MATCH_KEY, *LINEAGE, is_doubtful.alias("is_doubtful"))


def _document_code() -> Column:
    return F.hash(*LINEAGE)


def _find_candidate_groups(deliveries: DataFrame) -> DataFrame:
    """A match's number for each group of its rows that can hold identical ones.

    A group has the balls of an innings that have the same place in their over. Where a ball has several rows, these
    go to different groups: by the type of an extra that is only a part of its extras, and by which batter was out.
    """
    shared_extra = expr("if(extra_runs = extras, null, extra_type)")
    non_striker_out = expr("(player_out = non_striker) is true")
    place = ("innings_no", expr("over_no div 64"), "delivery_no")
    groups = deliveries.groupBy(
        MATCH_KEY, xxhash64(*LINEAGE, *place, shared_extra, non_striker_out)
    )
    return (
        groups.agg(_may_contain_duplicates().alias("is_crowded"))
        .filter("is_crowded")
        .select(MATCH_KEY)
    )


def _may_contain_duplicates() -> Column:
    """Whether the rows of a group, from up to 64 overs, can hold identical ones.

    Each row sets the bit of its over in a mask. Identical rows set the same bit, which leaves fewer bits than rows.
    """
    return count("*") > bit_count(bit_or(expr("shiftleft(1L, coalesce(over_no, 0))")))
