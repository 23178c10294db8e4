"""Array expressions that treat null arrays as empty."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_size, coalesce, from_json, lit


def length_or_zero(array_col: Column | str) -> Column:
    return coalesce(array_size(array_col), lit(0))


def array_sum(
    array_col: Column | str,
    value_fn: Callable[[Column], Column],
    data_type: str = "bigint",
) -> Column:
    """Sum ``value_fn`` over the elements of an array, treating nulls as 0."""
    zero = lit(0).cast(data_type)
    return coalesce(
        aggregate(array_col, zero, lambda acc, x: acc + coalesce(value_fn(x), zero)),
        zero,
    )


def array_literal(values: list, element_type: str) -> Column:
    """Return ``values`` as a single literal, so the generated code does not depend on its contents."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
