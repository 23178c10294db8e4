"""Text and array column expressions that run in near-linear time in the size of a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    greatest,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body references it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def has_word(text: Column) -> Column:
    return coalesce(text.rlike(r"\S"), lit(False))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative integers.

    Uses a Hillis-Steele scan, which doubles the offset at each step. Appending to an accumulator instead
    would copy it for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2, step).cast("int")), acc)
        return zip_with(acc, F.slice(shifted, 1, size(acc)), combine)

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(steps, initial, scan_step)

    return let(values.cast("array<int>"), scan)
