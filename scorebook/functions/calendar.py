"""Date dimension keys. Keys are day offsets, so converting to and from dates needs no join."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, datediff, lit

# The date with key 1 in an imported star schema, which does not store its own calendar.
DEFAULT_START_DATE = datetime.date(2015, 1, 1)

# Surrogate key for unknown or missing dimension members. Skipped when the calendar extends to earlier dates.
UNKNOWN_KEY = -1


def date_to_key(date_col: Column | str, start_date: datetime.date | None) -> Column:
    day_number = datediff(date_col, lit(start_date).cast("date")).cast("bigint") + 1
    return day_number - (day_number <= UNKNOWN_KEY).cast("int")


def key_to_date(key_col: str, start_date: datetime.date | None) -> Column:
    day_number = col(key_col) + (col(key_col) < UNKNOWN_KEY).cast("int")
    return date_add(lit(start_date).cast("date"), (day_number - 1).cast("int"))
