"""Quality rules that filter individual lines before evaluating the whole document.

A good article is kept, with lines such as menus and cookie notices removed. A page made up mostly of such
lines is rejected. All rules are row-level built-in expressions, so no shuffle is needed.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from scorebook.llm.documents import with_struct_fields
from scorebook.llm.expressions import has_word, let, split_words

# Phrases found in notices and placeholder text, in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "politique de confidentialité",
    "tous droits réservés",
    "utilise des cookies",
    "política de privacidad",
    "todos los derechos reservados",
    "utiliza cookies",
)

# Common prefixes of link and button labels.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "follow us",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share on",
    "share this",
    "sign in",
    "sign up",
    "skip to",
    "weiterlesen",
    "lire la suite",
    "leer más",
)

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

_SENTENCE_END = r"""[.!?…。！？।؟]["'”’»)\]]{0,3}"""
_PUNCTUATION_RUN = r"[!?#*$%&~^=<>]{2,}+"
_MENU_SEPARATOR = r"[|›•·]|\s[>»/]\s"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_punctuation_runs_per_word: float = 0.2
    max_words_per_sentence: int = 60
    max_words_per_menu_item: int = 4
    max_caption_words: int = 6
    max_notice_words: int = 40
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5


def clean_lines(
    docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that violate a rule and flag each document based on how much was removed.

    A line is attributed to the first rule it violates:

    - navigation: short items between separators, or a link label;
    - boilerplate: a short line containing a boilerplate phrase;
    - punctuation: too many runs such as ``!!`` or ``$$$``; or no terminal punctuation and too few sentence
      endings within the line to qualify as truncated prose.

    The result contains ``clean_text``, removed line counts per rule (``n_navigation_lines`` etc.) and
    ``lost_share``, the fraction of characters removed from lines with words. It also has metrics for the original
    text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with words that duplicate an earlier
    line) and ``n_repeat_words`` (words in a repeated 5-gram). ``base_failed`` is true if the original text is
    too short or too repetitive; ``kept`` is true if it is neither and ``lost_share`` is within the limit.

    Null text is treated as empty and fails the length check. Blank lines are kept. Rows are processed independently,
    so duplicates are preserved. Other columns pass through unless their names collide with the output columns.
    """
    text = coalesce(col(text_col), lit(""))
    with_metrics = with_struct_fields(
        docs, let(split(text, "\n"), lambda lines: _compute_metrics(text, lines, rules))
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
        }
    )


def get_first_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that ``line`` violates, or null if there is none."""

    def classify_line(n_words: Column) -> Column:
        n_items = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
        is_menu = n_items >= greatest(n_words / rules.max_words_per_menu_item, lit(2))
        is_caption = (n_words <= rules.max_caption_words) & line.rlike(
            rf"(?iu)^\W*+{_build_phrase_pattern(rules.navigation_phrases)}"
        )
        is_notice = (n_words <= rules.max_notice_words) & lower(line).rlike(
            rf"\b{_build_phrase_pattern(rules.boilerplate_phrases)}"
        )
        is_noisy = (
            regexp_count(line, lit(_PUNCTUATION_RUN))
            > rules.max_punctuation_runs_per_word * n_words
        )
        ends_sentence = right(rtrim(line, lit(" \t\r")), lit(4)).rlike(
            rf"{_SENTENCE_END}\z"
        )
        is_prose = (
            regexp_count(line, lit(rf"{_SENTENCE_END}\s"))
            * rules.max_words_per_sentence
            >= n_words
        )
        return (
            when(n_words == 0, lit(None))
            .when(is_menu | is_caption, "navigation")
            .when(is_notice, "boilerplate")
            .when(
                is_noisy | ~(ends_sentence | ((n_words >= rules.min_words) & is_prose)),
                "punctuation",
            )
        )

    return let(size(split_words(line)), classify_line)


def count_repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by n-grams of length ``window`` that occur more than once."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["run"].isin(
                get(sorted_ngrams, index - 1)["run"],
                get(sorted_ngrams, index + 1)["run"],
            )

        return let(
            sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            compute_union_length,
        )

    def compute_union_length(starts: Column) -> Column:
        # Each n-gram contributes only the words that don't overlap the previous one.
        increments = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(window)),
        )
        return _array_sum(increments)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("run"), start.alias("start")),
        )
        return when(
            size(array_distinct(ngrams)) < size(ngrams),
            let(sort_array(indexed), count_covered_words),
        )

    starts = sequence(lit(1), size(words) - window + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, window), " ")
    )
    return coalesce(when(size(words) > window, let(ngrams, count_from_ngrams)), lit(0))


def _compute_metrics(text: Column, lines: Column, rules: QualityRules) -> Column:
    def build_metrics(inputs: Column) -> Column:
        words = inputs["words"]
        lines_with_words = inputs["worded"]
        violations = inputs["broken"]
        n_removed_chars = _array_sum(
            zip_with(
                lines,
                violations,
                lambda line, rule: when(rule.isNull(), 0).otherwise(length(line)),
            )
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": size(lines_with_words)
            - size(array_distinct(lines_with_words)),
            "n_repeat_words": count_repeated_words(words),
            **{
                f"n_{rule}_lines": size(violations)
                - size(array_remove(violations, rule))
                for rule in ("navigation", "boilerplate", "punctuation")
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            (
                n_removed_chars
                / greatest(length(array_join(lines_with_words, "")), lit(1))
            ).alias("lost_share"),
            array_join(
                F.filter(lines, lambda _, index: violations[index].isNull()), "\n"
            ).alias("clean_text"),
        )

    inputs = struct(
        split_words(text).alias("words"),
        F.filter(lines, has_word).alias("worded"),
        transform(lines, lambda line: get_first_violation(line, rules)).alias("broken"),
    )
    return let(inputs, build_metrics)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return rf"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})(?!\p{{L}})"
