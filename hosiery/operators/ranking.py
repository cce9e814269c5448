"""Top-k over aggregated totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_column: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (deterministic tie-breaks belong in ``order``).

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each task keeps its
    own k best rows and only those reach the final merge, so no task sorts
    the whole input. The optional rank is numbered over the k kept rows only.
    """
    best = df.orderBy(*order).limit(k)
    if rank_column:
        best = best.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))
    return best


def top_one(df: DataFrame, value: str, tie_key: str) -> DataFrame:
    """The row with the largest ``value``; ties go to the smallest ``tie_key``
    in code point order. Negative values compete like any other."""
    return top_k(df, 1, [F.col(value).desc_nulls_last(), F.col(tie_key).asc_nulls_last()])
