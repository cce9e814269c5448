"""Latest row per key (keyed upsert semantics)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: list[str | Column],
                  columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order`` (last write wins).

    Implemented as a ``max_by`` aggregate, so it combines map-side before the
    shuffle and a hot key costs one partial row per task, never a sort of all
    its rows in one task.
    """
    cols = columns or [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")

