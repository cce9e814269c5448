"""Tumbling event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts`` (UTC,
    independent of the session time zone)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def tumbling_totals(facts: DataFrame, seconds: int, measures: dict[str, Column],
                    keys: list[str] | None = None, ts: str = "ts") -> DataFrame:
    """Sums per tumbling window [start, start + size), one row per window (and
    keys) holding at least one row; empty windows have no row.

    Columns: window_start, window_end, *keys, then the named measures.
    """
    keys = keys or []
    start = window_start(ts, seconds).alias("window_start")
    agg = facts.groupBy(start, *keys).agg(*[m.alias(name) for name, m in measures.items()])
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000))
    return agg.select("window_start", end.alias("window_end"), *keys, *measures.keys())


def latest_window(windowed: DataFrame) -> DataFrame:
    """The row of the window with the latest start (the newest window that has
    data, finished or not); the wall clock is never read."""
    return windowed.orderBy(F.col("window_start").desc()).limit(1)
