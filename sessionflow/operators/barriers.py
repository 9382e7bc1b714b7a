"""Optimization barriers that prevent Catalyst from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters on it do not recompute it.

    Catalyst pushes a predicate below a projection by inlining the projected expression. It cannot
    push one below a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(output_col, explode_outer(array(expr)))
