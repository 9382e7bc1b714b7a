"""Pane timing relative to the watermark. A pane is a single firing of a window."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit

# Labels for timing codes 0, 1 and 2, plus the fallback for any other code.
EARLY = "EARLY"
ON_TIME = "ON TIME"
LATE = "LATE"
UNKNOWN = "UNKNOWN"


def timing_label(code: Column) -> Column:
    """Map a pane's timing code to its label."""
    labels = lit([EARLY, ON_TIME, LATE])
    return coalesce(get(labels, code.try_cast("int")), lit(UNKNOWN))
